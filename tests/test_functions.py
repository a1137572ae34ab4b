"""Column functions on small rows built by the test, including malformed text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skyroll.functions.delays import in_band
from skyroll.functions.parse import lenient_flag, lenient_int, utc_time
from skyroll.functions.text import event_date_text, java_string_hash, report_line, utc_date, utc_day_start


def _one(spark, expr, values, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def java_hash(s: str) -> int:
    """Java's String.hashCode, written out over UTF-16 code units."""
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_lenient_int(spark):
    values = ["12", " 12 ", "12.0", "12.7", "-3", "+4", "", "abc", "1e3", "2147483647", "2147483648", "12.", ".5", None, "\t7\t"]
    want = [12, 12, 12, 12, -3, 4, None, None, None, 2147483647, None, 12, None, None, 7]
    assert _one(spark, lenient_int, values) == want


def test_utc_time_accepts_datetimes_only(spark):
    values = ["2025-06-01 10:00:00", "2025-06-01T10:00:00", "2025-06-01 10:00:00Z", "2025-06-01 10:00:00+02:00",
              "2025-02-30 10:00:00", "2025-06-01", "14", "TBD", "n/a", "", None, "2025-06-01 25:00:00"]
    got = _one(spark, utc_time, values)
    assert got[:4] == [dt.datetime(2025, 6, 1, 10), dt.datetime(2025, 6, 1, 10), dt.datetime(2025, 6, 1, 10),
                       dt.datetime(2025, 6, 1, 8)]
    assert got[4:] == [None] * 8


def test_lenient_flag(spark):
    assert _one(spark, lenient_flag, ["true", "FALSE", "True", " true", "1", "", None]) == [True, False, True, None, None, None, None]


def test_java_string_hash_matches_brute_force(spark):
    # Made-up lines: ASCII, empty, CR, non-ASCII and a character beyond U+FFFF.
    values = ["hello world", "", "a\r", "Zürich,ÅÄÖ", "plane ✈ and 🛫 emoji", "x" * 500, "airline,flightNumber"]
    got = _one(spark, java_string_hash, values)
    assert got == [str(java_hash(v)) for v in values]
    assert got[0] == "1794106052" and got[1] == "0"


def test_event_date_text(spark):
    values = ["2025-06-01 10:00:00", "2025-06-01T10:00:00", "2025-02-30 10:00:00", "2025-06-01 10:00:00 ", "orderColumn", None]
    assert _one(spark, event_date_text, values) == ["2025-06-01", None, None, None, None, None]


def test_in_band_edges(spark):
    values = [30.0, 30.0001, 90.0, 90.0001, None]
    got = _one(spark, lambda c: in_band(c, 60), values, "x double")
    assert got == [False, True, True, False, None]


def test_utc_days(spark):
    ts = [dt.datetime(2025, 6, 1, 23, 59, 59), dt.datetime(2025, 6, 2, 0, 0, 0), None]
    df = spark.createDataFrame([(t,) for t in ts], "x timestamp")
    rows = df.select(utc_day_start(F.col("x")), utc_date(F.col("x"))).collect()
    assert [tuple(r) for r in rows] == [
        (dt.datetime(2025, 6, 1), dt.date(2025, 6, 1)),
        (dt.datetime(2025, 6, 2), dt.date(2025, 6, 2)),
        (None, None),
    ]


def test_report_line_prints_nulls(spark):
    df = spark.createDataFrame([(dt.datetime(2015, 1, 4), "CA", None, 1, 0, 0)],
                               "day timestamp, state string, dd int, dc int, ac int, ad int")
    line = df.select(report_line(*[F.col(c) for c in df.columns])).first()[0]
    assert line == "2015-01-04 \t CA \t null \t 1 \t 0 \t 0"


def test_line_keys_match_brute_force_on_every_line(spark, sf01):
    from skyroll.plans import feeds

    lines = {(r.file_path, r.line_no): r.line for r in spark.read.parquet(f"{sf01}/flight_file_lines.parquet").collect()}
    keys = {(r.file_path, r.line_no): r.key for r in feeds.line_hash_key(spark, sf01).collect()}
    assert keys == {k: str(java_hash(v)) for k, v in lines.items()}
