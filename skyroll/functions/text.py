"""Dates, report lines, message keys and alert message bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# Event-time text layout of the feeds, and its exact shape.
EVENT_TIME_LAYOUT = "yyyy-MM-dd HH:mm:ss"
_EVENT_TIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Separator between report items: space, tab, space.
REPORT_SEPARATOR = " \t "

# Window times inside alert messages: ISO-8601 in UTC with milliseconds.
ALERT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_day_start(ts: Column) -> Column:
    """UTC midnight starting the timestamp's day."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)) * F.lit(_MICROS_PER_DAY))


def event_date_text(text: Column) -> Column:
    """'yyyy-MM-dd' of text that is exactly a valid 'yyyy-MM-dd HH:mm:ss' date-time, else null.

    The date is taken from the text itself, so no zone shift applies.
    """
    valid = text.rlike(_EVENT_TIME_SHAPE) & F.try_to_timestamp(text, F.lit(EVENT_TIME_LAYOUT)).isNotNull()
    return F.when(valid, F.substring(text, 1, 10))


def java_string_hash(text: Column) -> Column:
    """Java's String.hashCode of the text as signed decimal text (null for null text).

    h = 31 * h + u over the UTF-16 code units u, wrapped to 32 bits, so characters beyond
    U+FFFF count as their two surrogate units. Evaluated in the JVM by the built-in
    `reflect` call on java.util.Objects.hashCode, which is String.hashCode for text.
    """
    return F.when(text.isNotNull(), F.call_function("reflect", F.lit("java.util.Objects"), F.lit("hashCode"), text))


def report_line(day: Column, state: Column, dep_delay: Column, dep_count: Column,
                arr_count: Column, arr_delay: Column) -> Column:
    """The delay report's line: date, state, departure delay, departure count, arrival count,
    arrival delay joined by space-tab-space; a null item prints as 'null'."""
    items = [
        F.date_format(utc_date(day), "yyyy-MM-dd"),
        state,
        dep_delay.cast("string"),
        dep_count.cast("string"),
        arr_count.cast("string"),
        arr_delay.cast("string"),
    ]
    return F.concat_ws(REPORT_SEPARATOR, *[F.coalesce(i, F.lit("null")) for i in items])


def alert_value_json(window_start: Column, window_end: Column) -> Column:
    """Compact JSON of an alert row; null members are omitted.

    Members: window {start, end}, destAirport, the two counts, name, IATA, city, state.
    Window times are UTC text with milliseconds; the session must run in UTC.
    """
    body = F.struct(
        F.struct(
            F.date_format(window_start, ALERT_TIME_FORMAT).alias("start"),
            F.date_format(window_end, ALERT_TIME_FORMAT).alias("end"),
        ).alias("window"),
        F.col("destAirport"),
        F.col("filteredIncomingFlightsCount"),
        F.col("totalIncomingFlightsCount"),
        F.col("name"),
        F.col("IATA"),
        F.col("city"),
        F.col("state"),
    )
    return F.to_json(body)
