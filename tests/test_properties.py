"""Property checks of the text functions against plain-Python definitions, on random
text (including non-ASCII and characters beyond U+FFFF)."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyroll.functions.parse import lenient_int
from skyroll.functions.text import event_date_text, java_string_hash

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Text that often looks like numbers or times, mixed with arbitrary characters.
numberish = st.one_of(
    st.text(),
    st.from_regex(r"\A\s{0,2}[+-]?[0-9]{1,12}(\.[0-9]{0,3})?\s{0,2}\Z"),
)
timeish = st.one_of(
    st.text(max_size=25),
    st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\Z"),
)


def _python_int(s):
    m = re.fullmatch(r"\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*", s, flags=re.ASCII)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def _python_hash(s):
    data = s.encode("utf-16-be", "surrogatepass")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return str(h - (1 << 32) if h >= (1 << 31) else h)


def _python_date_text(s):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        return None
    try:
        dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return s[:10]


def _spark_values(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    return [r[1] for r in df.select("i", fn(F.col("x"))).orderBy("i").collect()]


@SETTINGS
@given(st.lists(numberish, min_size=1, max_size=40))
def test_lenient_int_property(spark, values):
    assert _spark_values(spark, lenient_int, values) == [_python_int(v) for v in values]


@SETTINGS
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",))), min_size=1, max_size=40))
def test_java_hash_property(spark, values):
    assert _spark_values(spark, java_string_hash, values) == [_python_hash(v) for v in values]


@SETTINGS
@given(st.lists(timeish, min_size=1, max_size=40))
def test_event_date_text_property(spark, values):
    assert _spark_values(spark, event_date_text, values) == [_python_date_text(v) for v in values]
