"""Queries over the airport dimension and the airport topic, and origin-based views of events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroll.operators.airports import (
    airport_master,
    airport_records,
    airport_history as record_history,
    airport_dimension_issues as dimension_issues,
    airport_preview as preview,
    airport_source_conflicts as source_conflicts,
    latest_airport_records as latest_records,
    unknown_airport_codes as unknown_codes,
)
from skyroll.operators.decode import decode_airport_json
from skyroll.plans.feeds import DECODE_AIRPORT_UPDATES_SQL, PARSE_AIRPORT_LINES_SQL, parse_airport_lines
from skyroll.operators.enrich import enrich_either_endpoint, enrich_origin, enrich_origin_rows
from skyroll.operators.rollup import daily_rollup, with_delays
from skyroll.operators.stats import arrival_delay_quantiles, distinct_tails_per_day
from skyroll.operators.windows import arrivals, inbound_counts
from skyroll.schemas import AIRPORT_COLUMNS
from skyroll.session import run_dir, shared_dir, use_utc
from skyroll.sinks.snapshots import SnapshotTable
from skyroll.sources.tables import load_table

BAND_MINUTES = 60


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, tables_dir, name)


def latest_airport_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record per airport code from the airport topic, the latest update winning."""
    return latest_records(decode_airport_json(_table(spark, tables_dir, "airport_updates")))


LATEST_AIRPORT_RECORDS_SQL = """
WITH d AS (SELECT * FROM ({decoded}) WHERE IATA IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY IATA ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn FROM d)
SELECT airportID, name, city, country, IATA, ICAO, latitude, longitude, altitude, timezone, DST, timezoneName, type, state,
  "timestamp" AS updated_at
FROM r WHERE rn = 1
"""


def airport_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airport code's records over time, with validity times, to read past events with the data of their day."""
    return record_history(decode_airport_json(_table(spark, tables_dir, "airport_updates")))


AIRPORT_HISTORY_SQL = f"""
WITH d AS (SELECT * FROM ({DECODE_AIRPORT_UPDATES_SQL}) WHERE IATA IS NOT NULL),
f AS (SELECT *, row(airportID, name, city, country, ICAO, latitude, longitude, altitude, timezone, DST, timezoneName, type, state) AS fields FROM d),
c AS (
  SELECT *, lag(fields) OVER o IS DISTINCT FROM fields OR row_number() OVER o = 1 AS fresh FROM f
  WINDOW o AS (PARTITION BY IATA ORDER BY "timestamp", partition, "offset"))
SELECT IATA, CAST(row_number() OVER o AS INTEGER) AS version, airportID, name, city, country, ICAO, latitude, longitude, altitude,
  timezone, DST, timezoneName, type, state, "timestamp" AS valid_from, lead("timestamp") OVER o AS valid_to
FROM c WHERE fresh WINDOW o AS (PARTITION BY IATA ORDER BY "timestamp", partition, "offset")
"""


def _current_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current records, worked out once: joins count them before they are broadcast."""
    shared_dir(spark)
    return latest_airport_records(spark, tables_dir).checkpoint()


def enrich_origin_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event with the current airport-topic record of its origin, or nulls."""
    ev = _table(spark, tables_dir, "flight_events").select(
        "airline", "flightNumber", "tailNumber", "startAirport", "destAirport", "orderColumn", "infoType"
    )
    return enrich_origin(ev, _current_airports(spark, tables_dir))


def unknown_airport_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoint codes in events that no airport row carries, with origin and destination counts."""
    ev = _table(spark, tables_dir, "flight_events").select("startAirport", "destAirport")
    return unknown_codes(ev, _table(spark, tables_dir, "airports"))


UNKNOWN_AIRPORT_CODES_SQL = """
WITH e AS (SELECT startAirport AS code, 1 AS o, 0 AS d FROM flight_events UNION ALL SELECT destAirport, 0, 1 FROM flight_events)
SELECT code, CAST(sum(o) AS BIGINT) AS as_origin, CAST(sum(d) AS BIGINT) AS as_destination
FROM e WHERE code IS NOT NULL AND code NOT IN (SELECT IATA FROM airports WHERE IATA IS NOT NULL)
GROUP BY code
"""


def airport_dimension_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of airport rows that make lookups by code ambiguous or silent, one row per row and issue."""
    return dimension_issues(_table(spark, tables_dir, "airports"))


AIRPORT_DIMENSION_ISSUES_SQL = """
WITH a AS (SELECT * FROM airports),
d AS (SELECT IATA, count(DISTINCT (airportID, name, city, country, IATA, ICAO, latitude, longitude, altitude, timezone, DST, timezoneName, type, state)) AS n FROM a WHERE IATA IS NOT NULL GROUP BY IATA),
r AS (SELECT a.*, count(*) OVER (PARTITION BY airportID, name, city, country, IATA, ICAO, latitude, longitude, altitude, timezone, DST, timezoneName, type, state) AS copies FROM a),
i AS (
  SELECT airportID, IATA, name, 'null_code' AS issue FROM r WHERE IATA IS NULL
  UNION ALL SELECT airportID, IATA, name, 'bad_code' FROM r WHERE IATA IS NOT NULL AND NOT regexp_full_match(IATA, '[A-Z]{3}')
  UNION ALL SELECT r.airportID, r.IATA, r.name, 'shared_code' FROM r JOIN d ON r.IATA = d.IATA WHERE d.n > 1
  UNION ALL SELECT airportID, IATA, name, 'repeated_row' FROM r WHERE copies > 1
  UNION ALL SELECT airportID, IATA, name, 'padded_name' FROM r WHERE regexp_matches(name, '^\\s|\\s$')
  UNION ALL SELECT airportID, IATA, name, 'no_state' FROM r WHERE state IS NULL)
SELECT * FROM i
"""


def airport_source_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes whose static name or state disagrees with the airport topic's current record."""
    return source_conflicts(_table(spark, tables_dir, "airports"), _current_airports(spark, tables_dir))


AIRPORT_SOURCE_CONFLICTS_SQL = """
WITH t AS ({latest})
SELECT a.IATA, a.name AS dim_name, t.name AS topic_name, a.state AS dim_state, t.state AS topic_state
FROM airports a JOIN t ON a.IATA = t.IATA
WHERE a.name IS DISTINCT FROM t.name OR a.state IS DISTINCT FROM t.state
"""


def airport_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first n airport rows by airport id, as the start-up check of the loaded dimension."""
    return preview(_table(spark, tables_dir, "airports"), n)


AIRPORT_PREVIEW_SQL = "SELECT * FROM airports ORDER BY airportID NULLS LAST, IATA NULLS LAST, name NULLS LAST LIMIT 10"


def origin_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily per-state totals attributed to the origin airport's state only."""
    ev = _table(spark, tables_dir, "flight_events").select(
        "startAirport", "orderColumn", "infoType",
        "departureTime", "scheduledDepartureTime", "arrivalTime", "scheduledArrivalTime",
    )
    rows = enrich_origin_rows(with_delays(ev), _table(spark, tables_dir, "airports"), columns=("state",))
    return daily_rollup(rows)


ORIGIN_DAILY_ROLLUP_SQL = """
WITH p AS (
  SELECT e.*, a.state,
    CASE WHEN e.infoType = 'D' THEN CAST(abs(epoch(date_trunc('second', e.departureTime)) - epoch(date_trunc('second', e.scheduledDepartureTime))) AS INTEGER) ELSE 0 END AS dd,
    CASE WHEN e.infoType = 'A' THEN CAST(abs(epoch(date_trunc('second', e.arrivalTime)) - epoch(date_trunc('second', e.scheduledArrivalTime))) AS INTEGER) ELSE 0 END AS ad
  FROM flight_events e LEFT JOIN airports a ON a.IATA = e.startAirport WHERE e.orderColumn IS NOT NULL)
SELECT timezone('UTC', time_bucket(INTERVAL 1 DAY, orderColumn, TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS day, state,
  CAST(count(*) FILTER (WHERE infoType = 'D') AS BIGINT) AS departure_count, CAST(sum(dd) AS BIGINT) AS total_departure_delay,
  CAST(count(*) FILTER (WHERE infoType = 'A') AS BIGINT) AS arrival_count, CAST(sum(ad) AS BIGINT) AS total_arrival_delay
FROM p GROUP BY 1, 2
"""


def airport_master_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored record per airport code out of the topic, the dimension and the supplementary file.

    Lookups against it neither miss a code that any source has nor repeat an event. Records
    without a usable code are written to a table beside it.
    """
    work = run_dir(spark, "airport-master")
    records = airport_records(
        latest_airport_records(spark, tables_dir), _table(spark, tables_dir, "airports"), parse_airport_lines(spark, tables_dir)
    )
    records.where("code is null").select("source", *AIRPORT_COLUMNS).write.parquet(f"{work}/rejected")
    merged = airport_master(records)
    table = SnapshotTable(spark, f"{work}/airports", merged.schema)
    table.publish(merged)
    return table.read()


_RECORD_FIELDS = [c for c in AIRPORT_COLUMNS if c != "IATA"]
_TEXT_FIELDS = ["name", "city", "country", "ICAO", "DST", "timezoneName", "type", "state"]

AIRPORT_MASTER_JOB_SQL = """
WITH r AS (
  SELECT 'topic' AS source, 0 AS k, -epoch_us(updated_at) AS o, {columns} FROM ({latest})
  UNION ALL SELECT 'dimension', 1, airportID, {columns} FROM airports
  UNION ALL SELECT 'file', 2, line_no, {columns} FROM ({lines})),
c AS (SELECT * REPLACE (upper(trim(IATA, ' ')) AS IATA, {cleaned}) FROM r WHERE regexp_full_match(trim(IATA, ' '), '[A-Za-z]{{3}}'))
SELECT IATA, source, {fields} FROM c
QUALIFY row_number() OVER (PARTITION BY IATA ORDER BY k, o NULLS LAST, {order}) = 1
"""


def inbound_window_counts_once(spark: SparkSession, tables_dir: str, band_minutes: int = BAND_MINUTES) -> DataFrame:
    """Sliding-window inbound counts with each arrival counted once (no airport join)."""
    ev = arrivals(_table(spark, tables_dir, "flight_events").select(
        "flightNumber", "destAirport", "orderColumn", "scheduledArrivalTime", "infoType"))
    return inbound_counts(ev, band_minutes)


INBOUND_WINDOW_COUNTS_ONCE_SQL = """
WITH w AS (
  SELECT *, abs(epoch(date_trunc('second', orderColumn)) - epoch(date_trunc('second', scheduledArrivalTime))) / 60.0 AS tta,
    time_bucket(INTERVAL 5 MINUTE, orderColumn, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS b
  FROM flight_events WHERE infoType = 'A' AND orderColumn IS NOT NULL),
ww AS (SELECT *, b AS ws FROM w UNION ALL SELECT *, b - INTERVAL 5 MINUTE AS ws FROM w)
SELECT timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 10 MINUTE) AS window_end, destAirport,
  CAST(count(flightNumber) FILTER (WHERE tta > 30 AND tta <= 90) AS BIGINT) AS filteredIncomingFlightsCount,
  CAST(count(flightNumber) AS BIGINT) AS totalIncomingFlightsCount
FROM ww GROUP BY 1, 2, 3
"""


def approx_delay_quantiles_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and state: approximate median, p90 and p99 of absolute arrival delay seconds."""
    ev = _table(spark, tables_dir, "flight_events").select(
        "startAirport", "destAirport", "orderColumn", "infoType", "arrivalTime", "scheduledArrivalTime",
        "departureTime", "scheduledDepartureTime",
    ).where(F.col("infoType") == "A")
    pairs = enrich_either_endpoint(with_delays(ev), _table(spark, tables_dir, "airports"), columns=("state",))
    return arrival_delay_quantiles(pairs)


def approx_distinct_tails_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: approximate number of distinct tail numbers moving, and the exact row count."""
    return distinct_tails_per_day(_table(spark, tables_dir, "flight_events").select("orderColumn", "tailNumber"))


LATEST_AIRPORT_RECORDS_SQL = LATEST_AIRPORT_RECORDS_SQL.format(decoded=DECODE_AIRPORT_UPDATES_SQL)
AIRPORT_MASTER_JOB_SQL = AIRPORT_MASTER_JOB_SQL.format(
    latest=LATEST_AIRPORT_RECORDS_SQL, lines=PARSE_AIRPORT_LINES_SQL, columns=", ".join(AIRPORT_COLUMNS), fields=", ".join(_RECORD_FIELDS),
    cleaned=", ".join(f"nullif({c}, '\\N') AS {c}" for c in _TEXT_FIELDS), order=", ".join(f"{c} NULLS LAST" for c in _RECORD_FIELDS),
)
AIRPORT_SOURCE_CONFLICTS_SQL = AIRPORT_SOURCE_CONFLICTS_SQL.format(latest=LATEST_AIRPORT_RECORDS_SQL)

ENRICH_ORIGIN_AIRPORT_SQL = f"""
WITH t AS ({LATEST_AIRPORT_RECORDS_SQL})
SELECT e.airline, e.flightNumber, e.tailNumber, e.startAirport, e.destAirport, timezone('UTC', e.orderColumn) AS orderColumn,
  e.infoType, t.airportID, t.name, t.city, t.state
FROM flight_events e LEFT JOIN t ON t.IATA = e.startAirport
"""
