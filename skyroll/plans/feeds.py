"""Queries over the raw feeds: the CSV and JSON event topics, landed event files,
the airport topic and file, and the alert topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroll.functions.parse import event_item, split_items
from skyroll.functions.text import event_date_text as date_text_of, java_string_hash
from skyroll.operators.decode import (
    decode_airport_json,
    decode_alert_messages as alert_rows,
    decode_flight_json as json_events,
    decode_flight_lines as line_events,
)
from skyroll.operators.quality import decode_problems, json_quarantine, late_arrivals
from skyroll.schemas import AIRPORT_SCHEMA, EVENT_FIELDS
from skyroll.session import run_dir, shared_dir, use_utc
from skyroll.sinks.topics import write_topic
from skyroll.sources.airports import parse_airport_lines as airport_line_rows
from skyroll.sources.files import event_file_lines as file_lines_without_header
from skyroll.sources.tables import load_table
from skyroll.sources.topics import payload_text

HEADER_LINES = 1


def _table(spark: SparkSession, tables_dir: str, name: str, spread_rows: bool = False) -> DataFrame:
    use_utc(spark)
    return load_table(spark, tables_dir, name, spread_rows)


def flight_payload_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """partition, offset and each CSV-topic message's value as text, unchanged.

    The topic is subscribed to as a stream from its earliest message (no headers read)
    and captured to a fresh folder, which is read back.
    """
    from skyroll.schemas import MESSAGE_SCHEMA
    from skyroll.sources.tables import table_stream
    from skyroll.streaming.changes import read_log
    from skyroll.streaming.jobs import start_payload_capture

    use_utc(spark)
    work = run_dir(spark, "payload-text")
    messages = table_stream(spark, tables_dir, "flight_messages", MESSAGE_SCHEMA)
    query = start_payload_capture(messages, checkpoint=f"{work}/checkpoint", out_path=f"{work}/payload",
                                  trigger={"availableNow": True})
    query.awaitTermination()
    schema = payload_text(spark.createDataFrame([], MESSAGE_SCHEMA)).schema
    return read_log(spark, f"{work}/payload", schema).select("partition", "offset", "value")


FLIGHT_PAYLOAD_TEXT_SQL = 'SELECT partition, "offset", decode(value) AS value FROM flight_messages'


def decode_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each CSV-topic message decoded by position into the 25 typed event fields; nothing rejected."""
    return line_events(_table(spark, tables_dir, "flight_messages", spread_rows=True))


# DuckDB expressions mirroring the lenient rules, for the statements below.
# ASCII white space as the Spark side reads it (RE2's \\s lacks the vertical tab).
_WS = "[ \\t\\n\\v\\f\\r]"
_WS_CHARS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_SQL_INT = "TRY_CAST(regexp_extract({x}, '^" + _WS + "*([+-]?[0-9]+)(\\.[0-9]*)?" + _WS + "*$', 1) AS INTEGER)"
# Zone-less text is read as UTC whatever the DuckDB session zone; text with a zone keeps it.
_SQL_TIME = (
    "timezone('UTC', CASE WHEN regexp_matches({x}, '^" + _WS + "*[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}"
    "(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)?" + _WS + "*$') THEN "
    "CASE WHEN regexp_matches({x}, '(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)" + _WS + "*$') "
    "THEN TRY_CAST(trim({x}, " + _WS_CHARS + ") AS TIMESTAMPTZ) "
    "ELSE timezone('UTC', TRY_CAST(trim({x}, " + _WS_CHARS + ") AS TIMESTAMP)) END END)"
)
_SQL_FLAG = "CASE lower({x}) WHEN 'true' THEN true WHEN 'false' THEN false END"
_SQL_TEXT_DECODER = {"str": "{x}", "int": _SQL_INT, "time": _SQL_TIME, "flag": _SQL_FLAG}


def _line_fields_sql() -> str:
    cols = []
    for i, (name, kind) in enumerate(EVENT_FIELDS):
        item = f"items[{i + 1}]"
        cols.append(_SQL_TEXT_DECODER[kind].format(x=item) + f' AS "{name}"')
    return ",\n  ".join(cols)


DECODE_FLIGHT_LINES_SQL = f"""
WITH m AS (SELECT partition, "offset", string_split(decode(value), ',') AS items FROM flight_messages)
SELECT partition, "offset",
  {_line_fields_sql()}
FROM m
"""


def decode_flight_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each JSON-topic message decoded by field name into the 25 typed event fields."""
    return json_events(_table(spark, tables_dir, "flight_json", spread_rows=True))


def _json_fields_sql() -> str:
    cols = []
    for name, kind in EVENT_FIELDS:
        t = f"json_type(j, '$.{name}')"
        s = f"json_extract_string(j, '$.{name}')"
        if name == "flightNumber":
            expr = f"CASE WHEN {t} IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN {_SQL_INT.format(x=s)} END"
        elif kind == "str":
            expr = f"CASE WHEN {t} = 'VARCHAR' THEN {s} END"
        elif kind == "time":
            expr = f"CASE WHEN {t} = 'VARCHAR' THEN {_SQL_TIME.format(x=s)} END"
        elif kind == "int":
            expr = f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS INTEGER) END"
        else:
            expr = f"CASE WHEN {t} = 'BOOLEAN' THEN CAST({s} AS BOOLEAN) END"
        cols.append(f'{expr} AS "{name}"')
    return ",\n  ".join(cols)


_JSON_OBJECTS = """
WITH m0 AS (SELECT partition, "offset", decode(value) AS v FROM {table}),
m AS (SELECT partition, "offset", CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v::JSON END AS j FROM m0)
"""

DECODE_FLIGHT_JSON_SQL = (
    _JSON_OBJECTS.format(table="flight_json")
    + f"""SELECT partition, "offset",
  {_json_fields_sql()}
FROM m
"""
)


def decode_airport_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airport-topic message decoded into the 14 airport fields, with its position and timestamp."""
    return decode_airport_json(_table(spark, tables_dir, "airport_updates"))


def _airport_json_fields_sql() -> str:
    cols = []
    for f in AIRPORT_SCHEMA.fields:
        t = f"json_type(j, '$.{f.name}')"
        s = f"json_extract_string(j, '$.{f.name}')"
        kind = f.dataType.simpleString()
        if kind == "int":
            expr = f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS INTEGER) END"
        elif kind == "double":
            expr = f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({s} AS DOUBLE) END"
        else:
            expr = f"CASE WHEN {t} = 'VARCHAR' THEN {s} END"
        cols.append(f'{expr} AS "{f.name}"')
    return ",\n  ".join(cols)


DECODE_AIRPORT_UPDATES_SQL = (
    """
WITH m0 AS (SELECT partition, "offset", "timestamp", decode(value) AS v FROM airport_updates),
m AS (SELECT partition, "offset", "timestamp", CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v::JSON END AS j FROM m0)
"""
    + f"""SELECT partition, "offset", timezone('UTC', "timestamp") AS "timestamp",
  {_airport_json_fields_sql()}
FROM m
"""
)


def decode_alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each alert-topic message as flat columns: key text, window bounds, counts and airport fields."""
    return alert_rows(_table(spark, tables_dir, "alert_messages")).drop("timestamp")


DECODE_ALERT_MESSAGES_SQL = f"""
WITH m0 AS (SELECT partition, "offset", decode(key) AS key, decode(value) AS v FROM alert_messages),
m AS (SELECT partition, "offset", key, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v::JSON END AS j FROM m0)
SELECT partition, "offset", key,
  {_SQL_TIME.format(x="json_extract_string(j, '$.window.start')")} AS window_start,
  {_SQL_TIME.format(x="json_extract_string(j, '$.window.end')")} AS window_end,
  json_extract_string(j, '$.destAirport') AS destAirport,
  CASE WHEN json_type(j, '$.filteredIncomingFlightsCount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.filteredIncomingFlightsCount') AS BIGINT) END AS filteredIncomingFlightsCount,
  CASE WHEN json_type(j, '$.totalIncomingFlightsCount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.totalIncomingFlightsCount') AS BIGINT) END AS totalIncomingFlightsCount,
  json_extract_string(j, '$.name') AS name, json_extract_string(j, '$.IATA') AS IATA,
  json_extract_string(j, '$.city') AS city, json_extract_string(j, '$.state') AS state
FROM m
"""


def parse_airport_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The supplementary airport file parsed with the dimension loader's CSV rules, one row per non-empty line."""
    return airport_line_rows(_table(spark, tables_dir, "airport_lines"))


def event_file_lines(spark: SparkSession, tables_dir: str, header_lines: int = HEADER_LINES) -> DataFrame:
    """Every landed event-file line after each file's header, with one trailing CR removed."""
    return file_lines_without_header(_table(spark, tables_dir, "flight_file_lines"), header_lines)


EVENT_FILE_LINES_SQL = f"""
SELECT file_path, line_no, regexp_replace(line, '\\r$', '') AS value
FROM flight_file_lines WHERE line_no >= {HEADER_LINES}
"""


def line_hash_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed line's message key: its 32-bit Java text hash as signed decimal text."""
    lines = _table(spark, tables_dir, "flight_file_lines", spread_rows=True)
    return lines.select("file_path", "line_no", java_string_hash(F.col("line")).alias("key"))


def resend_lost_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed event lines that never reached the CSV topic, published to it again as keyed messages."""
    lines, messages = event_file_lines(spark, tables_dir), _table(spark, tables_dir, "flight_messages")
    return resend_lost_lines(lines, messages, path=f"{run_dir(spark, 'resent-lines')}/topic")


def resend_lost_lines(lines: DataFrame, messages: DataFrame, **topic) -> DataFrame:
    """Publish each line whose text no message has, and return what was published.

    lines: file_path, line_no, value; messages: value; topic: where to, as sinks.topics.write_topic
    takes it. Texts are compared byte by byte. One copy in the topic is enough for all equal lines,
    so a second run on the grown topic sends nothing.
    """
    shared_dir(lines.sparkSession)
    arrived = messages.select(F.col("value").cast("binary").alias("_text")).where("_text is not null").distinct()
    lost = lines.join(arrived, F.col("value").cast("binary") == F.col("_text"), "left_anti")
    # kept as sent: the result must not change once the lines are in the topic
    lost = lost.select("file_path", "line_no", java_string_hash(F.col("value")).alias("key"), "value").checkpoint()
    write_topic(lost.select("key", "value"), **topic)
    return lost


def event_date_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each CSV message's event-time text (item 23) and its date text when it has the exact layout."""
    text = F.col("value").cast("string")
    order_text = event_item(split_items(text), 23)
    msgs = _table(spark, tables_dir, "flight_messages").where(F.col("value").isNotNull())
    return msgs.select("partition", "offset", order_text.alias("order_text")).select(
        "partition", "offset", "order_text", date_text_of(F.col("order_text")).alias("event_date")
    )


EVENT_DATE_TEXT_SQL = """
WITH m AS (SELECT partition, "offset", string_split(decode(value), ',')[24] AS order_text FROM flight_messages WHERE value IS NOT NULL)
SELECT partition, "offset", order_text,
  CASE WHEN regexp_matches(order_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    AND try_strptime(order_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN substr(order_text, 1, 10) END AS event_date
FROM m
"""


def decode_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per CSV message: its item count and the fields whose text could not be decoded."""
    return decode_problems(_table(spark, tables_dir, "flight_messages", spread_rows=True))


def _problems_sql() -> str:
    checks = ["CASE WHEN len(items) <> 25 THEN 'field_count' END"]
    for i, (name, kind) in enumerate(EVENT_FIELDS):
        if kind == "str":
            continue
        item = f"items[{i + 1}]"
        decoded = _SQL_TEXT_DECODER[kind].format(x=item)
        checks.append(
            f"CASE WHEN {item} IS NOT NULL AND regexp_matches({item}, '[^ \\t\\n\\v\\f\\r]') AND ({decoded}) IS NULL THEN '{name}' END"
        )
    return "list_filter([" + ",\n    ".join(checks) + "], lambda p: p IS NOT NULL)"


DECODE_ERROR_REPORT_SQL = f"""
WITH m AS (SELECT partition, "offset", string_split(decode(value), ',') AS items FROM flight_messages WHERE value IS NOT NULL),
p AS (SELECT partition, "offset", CAST(len(items) AS INTEGER) AS field_count, {_problems_sql()} AS problems FROM m)
SELECT * FROM p WHERE len(problems) > 0
"""


def json_event_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON event messages that cannot feed event-time jobs, with the first reason that applies.

    They are written with their raw value to a side table in a fresh folder, which is read back.
    """
    side_table = f"{run_dir(spark, 'json-quarantine')}/messages.parquet"
    json_quarantine(_table(spark, tables_dir, "flight_json", spread_rows=True)).write.parquet(side_table)
    return spark.read.parquet(side_table).drop("value")


JSON_EVENT_QUARANTINE_SQL = (
    _JSON_OBJECTS.format(table="flight_json")
    + f""", d AS (SELECT partition, "offset", j,
  {_SQL_TIME.format(x="CASE WHEN json_type(j, '$.orderColumn') = 'VARCHAR' THEN json_extract_string(j, '$.orderColumn') END")} AS t,
  CASE WHEN json_type(j, '$.infoType') = 'VARCHAR' THEN json_extract_string(j, '$.infoType') END AS k FROM m),
r AS (SELECT partition, "offset",
  CASE WHEN j IS NULL THEN 'not_object' WHEN t IS NULL THEN 'no_event_time' WHEN k IS NULL THEN 'no_kind' END AS reason FROM d)
SELECT * FROM r WHERE reason IS NOT NULL
"""
)


def late_arrival_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV messages whose event time is behind what their partition already delivered, and by how much."""
    return late_arrivals(_table(spark, tables_dir, "flight_messages"))


LATE_ARRIVAL_AUDIT_SQL = f"""
WITH m AS (SELECT partition, "offset", {_SQL_TIME.format(x="string_split(decode(value), ',')[24]")} AS t FROM flight_messages),
p AS (SELECT partition, "offset", t, max(t) OVER (PARTITION BY partition ORDER BY "offset" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM m),
l AS (SELECT *, CAST(floor((epoch_us(prior_max) - epoch_us(t)) / 1000000) AS BIGINT) AS late_seconds FROM p
      WHERE t IS NOT NULL AND prior_max IS NOT NULL AND t < prior_max)
SELECT partition, "offset", t AS orderColumn, prior_max, late_seconds,
  late_seconds > 86400 AS beyond_rollup_allowance, late_seconds > 300 AS beyond_alert_allowance
FROM l
"""


def java_hash_sql(text: str) -> str:
    """Java's String.hashCode of a text column in DuckDB: UTF-16 units (astral characters as
    surrogate pairs) folded with h = 31 * h + u modulo 2^32, then read as signed."""
    units = (
        f"flatten(list_transform(string_split({text}, ''), lambda c: CASE WHEN unicode(c) >= 65536 "
        "THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)] "
        "ELSE [unicode(c)] END))"
    )
    folded = f"list_reduce(list_prepend(CAST(0 AS BIGINT), {units}), lambda h, u: (h * 31 + u) % 4294967296)"
    return f"CAST(CASE WHEN {folded} >= 2147483648 THEN {folded} - 4294967296 ELSE {folded} END AS VARCHAR)"


RESEND_LOST_LINES_JOB_SQL = f"""
WITH l AS ({EVENT_FILE_LINES_SQL})
SELECT file_path, line_no, {java_hash_sql('value')} AS key, value FROM l
WHERE encode(value) NOT IN (SELECT value FROM flight_messages WHERE value IS NOT NULL)
"""

LINE_HASH_KEY_SQL = f"""
SELECT file_path, line_no, {java_hash_sql('line')} AS key FROM flight_file_lines
"""


def _airport_line_fields_sql() -> str:
    cols = []
    for i, f in enumerate(AIRPORT_SCHEMA.fields):
        raw = f"f[{i + 1}]"
        text = f"CASE WHEN {raw} = '' THEN NULL WHEN {raw} LIKE '\"%\"' THEN {raw}[2:-2] ELSE {raw} END"
        kind = f.dataType.simpleString()
        if kind == "int":
            value = f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"
        elif kind == "double":
            value = f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST({text} AS DOUBLE) END"
        else:
            value = text
        cols.append(f'{value} AS "{f.name}"')
    return ",\n  ".join(cols)


# Fields split on commas outside double quotes; an unquoted empty field is null.
PARSE_AIRPORT_LINES_SQL = f"""
WITH l AS (SELECT line_no, regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1) AS f FROM airport_lines WHERE line <> '')
SELECT line_no,
  {_airport_line_fields_sql()}
FROM l
"""
