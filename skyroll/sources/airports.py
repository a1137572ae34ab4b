"""Airport dimension files: comma-separated, 14 fields by position, strings may be quoted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroll.functions.parse import decimal_number
from skyroll.schemas import AIRPORT_SCHEMA

# All fields are read as text first: Spark's own number parsing takes '1.5f' and 'NaN'.
_TEXT_FIELDS = ", ".join(f"{f.name} string" for f in AIRPORT_SCHEMA.fields)
# A quote inside a quoted field is written twice.
_CSV = {"mode": "PERMISSIVE", "escape": '"'}


def _typed_fields(row: str = "") -> list[Column]:
    """The 14 fields, numbers decoded from plain decimal text."""
    out = []
    for f in AIRPORT_SCHEMA.fields:
        text, kind = F.col(row + f.name), f.dataType.simpleString()
        out.append((text if kind == "string" else decimal_number(text, kind)).alias(f.name))
    return out


def read_airports_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Read airport files with the declared schema, never inferred.

    Without `header`, a header line becomes a row with null numbers. Bad fields become
    null on their own; '\\N' in a string column stays the text '\\N'.
    """
    return spark.read.schema(_TEXT_FIELDS).options(header=header, **_CSV).csv(path).select(*_typed_fields())


def parse_airport_lines(lines: DataFrame) -> DataFrame:
    """Parse airport-file lines (file_path, line_no, line) with the same CSV rules as the loader.

    One row per non-empty line, keeping line_no; the header line is not skipped.
    """
    parsed = F.from_csv(F.col("line"), _TEXT_FIELDS, _CSV)
    return lines.where(F.col("line") != "").select("line_no", parsed.alias("a")).select("line_no", *_typed_fields("a."))
