"""Lenient decoding of feed text into typed values.

Bad text never raises: every function returns null for input it cannot read, so one
malformed field never costs the rest of its record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns are anchored with \A and \z: Java's $ would also match before a final line
# terminator. \s is ASCII white space (space, tab, LF, VT, FF, CR).

# A decimal integer, optionally signed, optionally followed by a fraction that is dropped.
_INT_TEXT = r"\A\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*\z"

# ISO-8601 date-time: date, 'T' or space, hours and minutes, optional seconds and
# fraction, optional zone ('Z' or an offset). Dates alone and bare numbers are rejected.
_DATETIME_TEXT = (
    r"\A\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
    r"(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*\z"
)


def split_items(text: Column | str) -> Column:
    """Split a line on every comma. Quotes carry no meaning; trailing empty items are kept."""
    return F.split(F.col(text) if isinstance(text, str) else text, ",", -1)


def event_item(items: Column, index: int) -> Column:
    """The 0-based item of a split line, null when the line is too short."""
    return F.get(items, index)


def lenient_int(text: Column) -> Column:
    """Text to a 32-bit int: white space ignored, a trailing fraction dropped ('12.7' gives 12).

    Anything else, including values outside 32 bits, gives null. The shape is checked
    first, so the cast only ever sees well-formed digits: a failing cast is far more
    expensive than a pattern match, and blank items are common in the feeds.
    """
    return F.when(text.rlike(_INT_TEXT), F.regexp_extract(text, _INT_TEXT, 1).try_cast("int"))


def utc_time(text: Column) -> Column:
    """ISO-8601 date-time text to a timestamp; text without a zone is read in the session zone.

    Jobs run their sessions in UTC, so zone-less feed times are UTC. Impossible dates,
    bare numbers and other text give null.
    """
    return F.when(text.rlike(_DATETIME_TEXT), text.try_cast("timestamp"))


def decimal_number(text: Column, kind: str) -> Column:
    """Plain decimal text to an int or double; 'NaN', '1.5f', '0x1p3', exponents and other text give null."""
    shape = r"\A[+-]?[0-9]+\z" if kind == "int" else r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
    return F.when(text.rlike(shape), text.try_cast(kind))


# JSON as the standard has it: no single quotes, no bare NaN or Infinity.
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object_text(text: Column) -> Column:
    """The text if it is one whole JSON object and nothing else, otherwise null.

    Spark's JSON readers stop at the end of the first value and ignore what follows. Here
    the text is read as the first item of an array that ends with the text's length, so
    anything after the object either breaks the array or hides that last item. Repeated
    names are allowed.
    """
    size = F.length(text).cast("string")
    items = F.from_json(F.concat(F.lit("["), text, F.lit(","), size, F.lit("]")), "array<string>", STRICT_JSON)
    whole = (F.size(items) == 2) & (F.get(items, 1) == size)
    return F.when(text.rlike(r"\A\s*\{") & whole, text)


def lenient_flag(text: Column) -> Column:
    """'true' or 'false' in any letter case to a boolean, anything else to null."""
    lowered = F.lower(text)
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))
