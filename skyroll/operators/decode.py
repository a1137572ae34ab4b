"""Decoding feeds into typed records.

Comma-separated lines bind the 25 event fields by position; JSON messages bind them by
exact name. Neither rejects a record: bad fields become null one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyroll.functions.parse import STRICT_JSON, event_item, json_object_text, lenient_flag, lenient_int, split_items, utc_time
from skyroll.schemas import AIRPORT_SCHEMA, EVENT_FIELDS, EVENT_HEADER

# Per-kind decoders for one text item.
_FROM_TEXT = {
    "str": lambda c: c,
    "int": lenient_int,
    "time": utc_time,
    "flag": lenient_flag,
}


def event_columns_from_items(items: Column) -> list[Column]:
    """The 25 typed event fields from a line already split on commas, by position."""
    return [_FROM_TEXT[kind](event_item(items, i)).alias(name) for i, (name, kind) in enumerate(EVENT_FIELDS)]


def event_columns_from_text(text: Column) -> list[Column]:
    """The 25 typed event fields of a comma-separated line, by position.

    Quotes mean nothing, so a quoted comma shifts later fields; missing items give null
    and extra items are ignored. String items are kept exactly ('' stays '').
    """
    return event_columns_from_items(split_items(text))


def decode_text_lines(lines: DataFrame, text: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows with a line of text to typed events, keeping the named columns.

    The line is split once into a column of items that every field then reads.
    """
    return lines.select(*keep, split_items(text).alias("_items")).select(
        *keep, *event_columns_from_items(F.col("_items"))
    )


def decode_flight_lines(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Messages whose value is a comma-separated event line to typed events.

    One row per message, null values included (all fields null). `keep` names message
    columns carried in front of the event fields.
    """
    return decode_text_lines(messages, F.col("value").cast("string"), keep)


# How JSON event fields are first parsed: int and flag fields with their own type (a
# wrong JSON type gives null for that field only); text, time and flight-number fields
# as VARIANT so the JSON type can be checked.
_JSON_PARSE_TYPE = {"str": T.VariantType(), "time": T.VariantType(), "int": T.IntegerType(), "flag": T.BooleanType()}


def _json_event_schema() -> T.StructType:
    fields = []
    for name, kind in EVENT_FIELDS:
        dtype = T.VariantType() if name == "flightNumber" else _JSON_PARSE_TYPE[kind]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def json_string(v: Column) -> Column:
    """A VARIANT holding a JSON string to its text; any other JSON type gives null."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def event_columns_from_json(text: Column) -> list[Column]:
    """The 25 typed event fields of a JSON object, by exact, case-sensitive name.

    flightNumber takes a JSON string or number read like a line item ('12.0' gives 12);
    other ints need JSON integers within 32 bits; flags need JSON booleans; times and
    strings need JSON strings. A value that is not a JSON object gives all nulls.
    """
    parsed = F.from_json(json_object_text(text), _json_event_schema(), STRICT_JSON)
    cols = []
    for name, kind in EVENT_FIELDS:
        field = parsed.getField(name)
        if name == "flightNumber":
            value = lenient_int(F.try_variant_get(field, "$", "string"))
        elif kind == "str":
            value = json_string(field)
        elif kind == "time":
            value = utc_time(json_string(field))
        else:
            value = field
        cols.append(value.alias(name))
    return cols


def decode_flight_json(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """JSON event messages to typed, flattened events; one row per message."""
    return messages.select(*keep, *event_columns_from_json(F.col("value").cast("string")))


def _json_airport_schema() -> T.StructType:
    fields = []
    for f in AIRPORT_SCHEMA.fields:
        dtype = T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType
        fields.append(T.StructField(f.name, dtype, True))
    return T.StructType(fields)


def decode_airport_json(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Airport-topic messages to the 14 airport fields, flattened.

    Ints need JSON integers within 32 bits, doubles JSON numbers, strings JSON strings;
    a wrong type nulls that field only. A value that is not a JSON object gives all nulls.
    """
    parsed = F.from_json(json_object_text(F.col("value").cast("string")), _json_airport_schema(), STRICT_JSON)
    cols = []
    for f in AIRPORT_SCHEMA.fields:
        field = parsed.getField(f.name)
        value = json_string(field) if isinstance(f.dataType, T.StringType) else field
        cols.append(value.alias(f.name))
    return messages.select(*keep, *cols)


# The JSON body of an alert message, parsed by name.
_ALERT_JSON_SCHEMA = (
    "window struct<start: string, end: string>, destAirport string, filteredIncomingFlightsCount bigint, "
    "totalIncomingFlightsCount bigint, name string, IATA string, city string, state string"
)


def decode_alert_messages(messages: DataFrame) -> DataFrame:
    """Alert-topic messages to flat alert columns: key text, window bounds as instants, body fields.

    A value that is not a complete JSON object gives all decoded fields null.
    """
    body = F.from_json(json_object_text(F.col("value").cast("string")), _ALERT_JSON_SCHEMA, STRICT_JSON).alias("b")
    return messages.select(
        "partition", "offset", F.col("key").cast("string").alias("key"), F.col("timestamp"), body
    ).select(
        "partition",
        "offset",
        "key",
        utc_time(F.col("b.window.start")).alias("window_start"),
        utc_time(F.col("b.window.end")).alias("window_end"),
        F.col("b.destAirport").alias("destAirport"),
        F.col("b.filteredIncomingFlightsCount").alias("filteredIncomingFlightsCount"),
        F.col("b.totalIncomingFlightsCount").alias("totalIncomingFlightsCount"),
        F.col("b.name").alias("name"),
        F.col("b.IATA").alias("IATA"),
        F.col("b.city").alias("city"),
        F.col("b.state").alias("state"),
        F.col("timestamp"),
    )


def is_event_header(text: Column) -> Column:
    """True for the header line: the 25 field names joined by commas."""
    return text == F.lit(EVENT_HEADER)
