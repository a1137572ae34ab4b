"""Queries over typed flight events and the airport dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroll.operators.alerts import alert_messages, alert_threshold_sweep as threshold_sweep, surge_alerts as surge_alert_rows
from skyroll.operators.enrich import either_endpoint_multiplicity, enrich_either_endpoint as either_endpoint
from skyroll.operators.rollup import daily_movement_counts as movement_counts
from skyroll.operators.rollup import daily_rollup, delay_causes, rollup_by_state, with_delays
from skyroll.operators.rollup import route_daily_punctuality as route_punctuality
from skyroll.operators.windows import arrivals, destination_window_counts as dest_window_counts
from skyroll.operators.turnarounds import aircraft_turnarounds as turnarounds
from skyroll.operators.windows import hub_congestion, inbound_counts, with_time_to_arrive
from skyroll.session import use_utc
from skyroll.sources.tables import load_table

BAND_MINUTES = 60
MIN_COUNT = 2
SWEEP_BANDS = [15, 30, 60, 120, 240]
SWEEP_COUNTS = [1, 2, 3, 5, 10, 20]

_EVENT_KEEP = ["airline", "flightNumber", "tailNumber", "startAirport", "destAirport", "orderColumn", "infoType"]


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, tables_dir, "flight_events")


def _airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "airports")


def event_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's absolute departure and arrival delay in seconds (0 for other kinds)."""
    ev = _events(spark, tables_dir)
    return with_delays(ev).select(*_EVENT_KEEP, "departureDelay", "arrivalDelay")


EVENT_DELAYS_SQL = """
SELECT airline, flightNumber, tailNumber, startAirport, destAirport, timezone('UTC', orderColumn) AS orderColumn, infoType,
  CASE WHEN infoType = 'D' THEN CAST(abs(epoch(date_trunc('second', departureTime)) - epoch(date_trunc('second', scheduledDepartureTime))) AS INTEGER) ELSE 0 END AS departureDelay,
  CASE WHEN infoType = 'A' THEN CAST(abs(epoch(date_trunc('second', arrivalTime)) - epoch(date_trunc('second', scheduledArrivalTime))) AS INTEGER) ELSE 0 END AS arrivalDelay
FROM flight_events
"""


def time_to_arrive(spark: SparkSession, tables_dir: str, band_minutes: int = BAND_MINUTES) -> DataFrame:
    """Arrival events with minutes from schedule (timeToArrive) and whether that is in the surge band."""
    ev = _events(spark, tables_dir).where(F.col("infoType") == "A")
    return with_time_to_arrive(ev, band_minutes).select(
        "flightNumber", "destAirport", "orderColumn", "scheduledArrivalTime", "timeToArrive", "in_band"
    )


TIME_TO_ARRIVE_SQL = """
WITH t AS (
  SELECT flightNumber, destAirport, orderColumn, scheduledArrivalTime,
    abs(epoch(date_trunc('second', orderColumn)) - epoch(date_trunc('second', scheduledArrivalTime))) / 60.0 AS timeToArrive
  FROM flight_events WHERE infoType = 'A')
SELECT flightNumber, destAirport, timezone('UTC', orderColumn) AS orderColumn,
  timezone('UTC', scheduledArrivalTime) AS scheduledArrivalTime, CAST(timeToArrive AS DOUBLE) AS timeToArrive,
  timeToArrive > 30 AND timeToArrive <= 90 AS in_band
FROM t
"""


def enrich_either_endpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event once per airport row whose code is its origin or destination; unmatched events once."""
    ev = _events(spark, tables_dir).select(*_EVENT_KEEP)
    return either_endpoint(ev, _airports(spark, tables_dir))


# Written as the plain OR join, to check the hash-join rewrite independently.
ENRICH_EITHER_ENDPOINT_SQL = """
SELECT e.airline, e.flightNumber, e.tailNumber, e.startAirport, e.destAirport, timezone('UTC', e.orderColumn) AS orderColumn,
  e.infoType, a.airportID, a.IATA, a.name, a.city, a.state
FROM flight_events e LEFT JOIN airports a ON a.IATA = e.startAirport OR a.IATA = e.destAirport
"""


def daily_state_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and airport state: departure and arrival counts and absolute delay totals.

    Events count in every state they touch (origin and destination), via the
    either-endpoint enrichment. They are summed per route first, so that the enrichment
    repeats routes and not events.
    """
    return state_rollup(_events(spark, tables_dir), _airports(spark, tables_dir))


def state_rollup(events: DataFrame, airports: DataFrame) -> DataFrame:
    """The daily per-state rollup of any typed events."""
    routes = daily_rollup(with_delays(events), "startAirport", "destAirport")
    return rollup_by_state(either_endpoint(routes, airports, columns=("state",)))


_PAIRS_CTE = """
pairs AS (
  SELECT e.*, a.state,
    CASE WHEN e.infoType = 'D' THEN CAST(abs(epoch(date_trunc('second', e.departureTime)) - epoch(date_trunc('second', e.scheduledDepartureTime))) AS INTEGER) ELSE 0 END AS departureDelay,
    CASE WHEN e.infoType = 'A' THEN CAST(abs(epoch(date_trunc('second', e.arrivalTime)) - epoch(date_trunc('second', e.scheduledArrivalTime))) AS INTEGER) ELSE 0 END AS arrivalDelay
  FROM flight_events e LEFT JOIN airports a ON a.IATA = e.startAirport OR a.IATA = e.destAirport
  WHERE e.orderColumn IS NOT NULL)
"""

DAILY_STATE_ROLLUP_SQL = f"""
WITH {_PAIRS_CTE}
SELECT timezone('UTC', time_bucket(INTERVAL 1 DAY, orderColumn, TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS day, state,
  CAST(count(*) FILTER (WHERE infoType = 'D') AS BIGINT) AS departure_count,
  CAST(sum(departureDelay) AS BIGINT) AS total_departure_delay,
  CAST(count(*) FILTER (WHERE infoType = 'A') AS BIGINT) AS arrival_count,
  CAST(sum(arrivalDelay) AS BIGINT) AS total_arrival_delay
FROM pairs GROUP BY 1, 2
"""


def inbound_window_counts(spark: SparkSession, tables_dir: str, band_minutes: int = BAND_MINUTES) -> DataFrame:
    """Per 10-minute window (every 5 minutes) and destination: arrivals with a flight number,
    in total and in the off-schedule band, counted once per matching airport row."""
    return arrival_window_counts(_events(spark, tables_dir), _airports(spark, tables_dir), band_minutes)


def arrival_window_counts(events: DataFrame, airports: DataFrame, band_minutes: int) -> DataFrame:
    """The inbound window counts of any typed events."""
    ev = arrivals(events.select(
        "flightNumber", "startAirport", "destAirport", "orderColumn", "scheduledArrivalTime", "infoType"))
    return inbound_counts(either_endpoint_multiplicity(ev, airports), band_minutes, weight=F.col("pairs"))


def _inbound_sql(pairs_source: str, band_minutes: int) -> str:
    return f"""
WITH src AS ({pairs_source}),
w AS (
  SELECT *, abs(epoch(date_trunc('second', orderColumn)) - epoch(date_trunc('second', scheduledArrivalTime))) / 60.0 AS tta,
    time_bucket(INTERVAL 5 MINUTE, orderColumn, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS b
  FROM src),
ww AS (
  SELECT *, b AS ws FROM w UNION ALL SELECT *, b - INTERVAL 5 MINUTE AS ws FROM w)
SELECT timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 10 MINUTE) AS window_end, destAirport,
  CAST(count(flightNumber) FILTER (WHERE tta > 30 AND tta <= {30 + band_minutes}) AS BIGINT) AS filteredIncomingFlightsCount,
  CAST(count(flightNumber) AS BIGINT) AS totalIncomingFlightsCount
FROM ww GROUP BY 1, 2, 3
"""


_ARRIVAL_PAIRS = """
SELECT e.flightNumber, e.destAirport, e.orderColumn, e.scheduledArrivalTime
FROM flight_events e LEFT JOIN airports a ON a.IATA = e.startAirport OR a.IATA = e.destAirport
WHERE e.infoType = 'A' AND e.orderColumn IS NOT NULL
"""

INBOUND_WINDOW_COUNTS_SQL = _inbound_sql(_ARRIVAL_PAIRS, BAND_MINUTES)


def surge_alerts(spark: SparkSession, tables_dir: str, band_minutes: int = BAND_MINUTES,
                 min_count: int = MIN_COUNT) -> DataFrame:
    """Destination windows with at least `min_count` off-schedule arrivals, with the airport's name, code, city, state."""
    counts = inbound_window_counts(spark, tables_dir, band_minutes)
    return surge_alert_rows(counts, _airports(spark, tables_dir), min_count)


def _alerts_sql(min_count: int) -> str:
    return f"""
WITH c AS ({INBOUND_WINDOW_COUNTS_SQL})
SELECT c.window_start, c.window_end, c.destAirport, c.filteredIncomingFlightsCount, c.totalIncomingFlightsCount,
  a.name, a.IATA, a.city, a.state
FROM c LEFT JOIN airports a ON a.IATA = c.destAirport
WHERE c.filteredIncomingFlightsCount >= {min_count}
"""


SURGE_ALERTS_SQL = _alerts_sql(MIN_COUNT)


def alert_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many surge alerts each choice of band width and threshold would raise, to help choose both."""
    ev = arrivals(_events(spark, tables_dir).select(
        "flightNumber", "startAirport", "destAirport", "orderColumn", "scheduledArrivalTime", "infoType"))
    return threshold_sweep(either_endpoint_multiplicity(ev, _airports(spark, tables_dir)), SWEEP_BANDS, SWEEP_COUNTS, weight=F.col("pairs"))


_SWEEP_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT {band} AS band_minutes, window_start, destAirport, filteredIncomingFlightsCount AS n FROM ({_inbound_sql(_ARRIVAL_PAIRS, band)})"
    for band in SWEEP_BANDS
)

ALERT_THRESHOLD_SWEEP_SQL = f"""
WITH c AS ({_SWEEP_COUNTS_SQL}),
p AS (SELECT unnest({SWEEP_BANDS}) AS band_minutes), t AS (SELECT unnest({SWEEP_COUNTS}) AS min_count),
a AS (SELECT c.*, min_count FROM c JOIN t ON n >= min_count),
d AS (SELECT band_minutes, min_count, max(n) AS busiest FROM (
  SELECT band_minutes, min_count, count(*) AS n FROM a GROUP BY 1, 2, CAST(window_start AS DATE)) GROUP BY 1, 2),
s AS (SELECT band_minutes, min_count, count(*) AS alerts, count(DISTINCT struct_pack(x := destAirport)) AS destinations FROM a GROUP BY 1, 2)
SELECT band_minutes, min_count, coalesce(alerts, 0) AS alerts, coalesce(destinations, 0) AS destinations, coalesce(busiest, 0) AS busiest_day_alerts
FROM p CROSS JOIN t LEFT JOIN s USING (band_minutes, min_count) LEFT JOIN d USING (band_minutes, min_count)
"""


def alert_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surge alerts (N = 1) as messages: key = IATA, value = compact JSON of the alert row."""
    return alert_messages(surge_alerts(spark, tables_dir, BAND_MINUTES, 1))


def destination_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All enriched events per destination in 10-minute windows sliding by 1 minute.

    Events are counted per minute first, so that the ten windows of each minute repeat
    counts and not events.
    """
    ev = _events(spark, tables_dir).select("startAirport", "destAirport", "orderColumn")
    weighted = either_endpoint_multiplicity(ev, _airports(spark, tables_dir))
    minutes = weighted.groupBy(F.date_trunc("minute", "orderColumn").alias("orderColumn"), "destAirport").agg(
        F.sum("pairs").alias("events")
    )
    return dest_window_counts(minutes, weight=F.col("events"))


DESTINATION_WINDOW_COUNTS_SQL = """
WITH src AS (
  SELECT e.destAirport, e.orderColumn
  FROM flight_events e LEFT JOIN airports a ON a.IATA = e.startAirport OR a.IATA = e.destAirport
  WHERE e.orderColumn IS NOT NULL),
b AS (SELECT *, time_bucket(INTERVAL 1 MINUTE, orderColumn, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS b FROM src),
ww AS (SELECT b.*, b.b - INTERVAL (k) MINUTE AS ws FROM b, range(10) t(k))
SELECT timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 10 MINUTE) AS window_end, destAirport,
  CAST(count(*) AS BIGINT) AS events
FROM ww GROUP BY 1, 2, 3
"""


def daily_movement_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure and arrival events per UTC day, other kinds ignored."""
    return movement_counts(_events(spark, tables_dir).select("orderColumn", "infoType"))


DAILY_MOVEMENT_COUNTS_SQL = """
SELECT timezone('UTC', time_bucket(INTERVAL 1 DAY, orderColumn, TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS day,
  strftime(timezone('UTC', orderColumn), '%Y-%m-%d') AS day_text, CAST(count(*) AS BIGINT) AS events
FROM flight_events WHERE infoType IN ('A', 'D') AND orderColumn IS NOT NULL GROUP BY 1, 2
"""


def route_daily_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, airline and route: events, departures, arrivals, delay totals and mean arrival delay."""
    ev = _events(spark, tables_dir).select(
        "airline", "startAirport", "destAirport", "orderColumn", "infoType",
        "departureTime", "scheduledDepartureTime", "arrivalTime", "scheduledArrivalTime",
    )
    return route_punctuality(ev)


ROUTE_DAILY_PUNCTUALITY_SQL = """
WITH d AS (
  SELECT *,
    CAST(abs(epoch(date_trunc('second', departureTime)) - epoch(date_trunc('second', scheduledDepartureTime))) AS INTEGER) AS dd,
    CAST(abs(epoch(date_trunc('second', arrivalTime)) - epoch(date_trunc('second', scheduledArrivalTime))) AS INTEGER) AS ad
  FROM flight_events WHERE orderColumn IS NOT NULL)
SELECT timezone('UTC', time_bucket(INTERVAL 1 DAY, orderColumn, TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS day,
  airline, startAirport, destAirport, CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE infoType = 'D') AS BIGINT) AS departures,
  CAST(count(*) FILTER (WHERE infoType = 'A') AS BIGINT) AS arrivals,
  CAST(sum(dd) FILTER (WHERE infoType = 'D') AS BIGINT) AS total_departure_delay,
  CAST(sum(ad) FILTER (WHERE infoType = 'A') AS BIGINT) AS total_arrival_delay,
  avg(CAST(ad AS DOUBLE)) FILTER (WHERE infoType = 'A' AND ad IS NOT NULL) AS avg_arrival_delay
FROM d GROUP BY 1, 2, 3, 4
"""


def _json_member(name: str, value_sql: str) -> str:
    """A ',"name":value' fragment, empty when the value is null (null members are omitted)."""
    return f"""CASE WHEN {value_sql} IS NULL THEN '' ELSE ',"{name}":' || {value_sql} END"""


# The alert message value of an alert row, as compact JSON without null members.
ALERT_VALUE_SQL = f"""
  '{{"window":{{"start":"' || strftime(window_start, '%Y-%m-%dT%H:%M:%S.%gZ') || '","end":"'
    || strftime(window_end, '%Y-%m-%dT%H:%M:%S.%gZ') || '"}}'
    || {_json_member("destAirport", "to_json(destAirport)")}
    || {_json_member("filteredIncomingFlightsCount", "CAST(filteredIncomingFlightsCount AS VARCHAR)")}
    || {_json_member("totalIncomingFlightsCount", "CAST(totalIncomingFlightsCount AS VARCHAR)")}
    || {_json_member("name", "to_json(name)")}
    || {_json_member("IATA", "to_json(IATA)")}
    || {_json_member("city", "to_json(city)")}
    || {_json_member("state", "to_json(state)")}
    || '}}'"""

ALERT_JSON_SQL = f"""
WITH a AS ({_alerts_sql(1)})
SELECT IATA AS key, {ALERT_VALUE_SQL} AS value
FROM a
"""


def aircraft_turnarounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each departure with the same aircraft's previous arrival: time on the ground and lateness brought along."""
    return turnarounds(_events(spark, tables_dir))


AIRCRAFT_TURNAROUNDS_SQL = """
WITH d AS MATERIALIZED (
  SELECT *, row_number() OVER () AS id FROM (SELECT DISTINCT * FROM flight_events)
  WHERE tailNumber IS NOT NULL AND infoType = 'D' AND departureTime IS NOT NULL),
a AS (SELECT * FROM flight_events WHERE infoType = 'A' AND arrivalTime IS NOT NULL),
p AS (SELECT d.id, max(a.arrivalTime) AS at FROM d JOIN a ON a.tailNumber = d.tailNumber AND a.arrivalTime <= d.departureTime GROUP BY 1),
m AS (
  SELECT d.id, p.at, max(epoch_us(a.arrivalTime) - epoch_us(a.scheduledArrivalTime)) / 60000000.0 AS late,
    coalesce(bool_or(a.destAirport = d.startAirport), false) AS here
  FROM p JOIN d ON d.id = p.id JOIN a ON a.tailNumber = d.tailNumber AND a.arrivalTime = p.at GROUP BY 1, 2)
SELECT airline, flightNumber, tailNumber, startAirport, timezone('UTC', departureTime) AS departureTime,
  timezone('UTC', m.at) AS previous_arrival, (epoch_us(departureTime) - epoch_us(m.at)) / 60000000.0 AS ground_minutes,
  m.late AS inbound_delay_minutes, m.here AS same_airport
FROM d LEFT JOIN m ON m.id = d.id
"""


def delay_cause_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals, cancellations, diversions and delay minutes by cause, per airline and origin with subtotals."""
    return delay_causes(_events(spark, tables_dir))


DELAY_CAUSE_REPORT_SQL = """
SELECT CAST(2 - grouping(airline) - grouping(startAirport) AS INTEGER) AS level, airline, startAirport,
  count(*) FILTER (WHERE infoType = 'A') AS arrivals, count(*) FILTER (WHERE cancelled) AS cancelled,
  count(*) FILTER (WHERE infoType = 'A' AND diverted) AS diverted,
  CAST(sum(airSystemDelay) FILTER (WHERE infoType = 'A') AS BIGINT) AS airSystemDelay,
  CAST(sum(securityDelay) FILTER (WHERE infoType = 'A') AS BIGINT) AS securityDelay,
  CAST(sum(airlineDelay) FILTER (WHERE infoType = 'A') AS BIGINT) AS airlineDelay,
  CAST(sum(lateAircraftDelay) FILTER (WHERE infoType = 'A') AS BIGINT) AS lateAircraftDelay,
  CAST(sum(weatherDelay) FILTER (WHERE infoType = 'A') AS BIGINT) AS weatherDelay
FROM (SELECT DISTINCT * FROM flight_events) GROUP BY ROLLUP (airline, startAirport)
"""


def hub_congestion_windows(spark: SparkSession, tables_dir: str, band_minutes: int = BAND_MINUTES) -> DataFrame:
    """Off-schedule arrivals per hub and window as a share of the hub's normal hourly arrivals."""
    return hub_congestion(_events(spark, tables_dir), band_minutes)


HUB_CONGESTION_WINDOWS_SQL = """
WITH a AS (
  SELECT destAirport, timezone('UTC', orderColumn) AS t, time_bucket(INTERVAL 5 MINUTE, timezone('UTC', orderColumn), TIMESTAMP '1970-01-01') AS b,
    abs(epoch(date_trunc('second', orderColumn)) - epoch(date_trunc('second', scheduledArrivalTime))) / 60.0 AS tta
  FROM flight_events WHERE infoType = 'A' AND orderColumn IS NOT NULL AND flightNumber IS NOT NULL AND destAirport IS NOT NULL),
h AS (SELECT destAirport FROM a GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM a)),
n AS (SELECT destAirport, hour(t) AS hr, count(*) / (SELECT count(DISTINCT CAST(t AS DATE)) FROM a) AS baseline FROM a GROUP BY 1, 2),
w AS (
  SELECT ws AS window_start, destAirport, count(*) AS arrivals, count(*) FILTER (WHERE tta > 30 AND tta <= 90) AS in_band
  FROM (SELECT *, b AS ws FROM a UNION ALL SELECT *, b - INTERVAL 5 MINUTE FROM a) GROUP BY 1, 2)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, w.destAirport, arrivals, in_band,
  coalesce(baseline, 0.0) AS baseline, in_band / baseline AS share
FROM w JOIN h ON h.destAirport = w.destAirport LEFT JOIN n ON n.destAirport = w.destAirport AND n.hr = hour(window_start)
"""
