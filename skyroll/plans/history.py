"""Queries that follow airports and aircraft over longer periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroll.operators import activity, disruptions, knock_on
from skyroll.session import run_dir, use_utc
from skyroll.sources.tables import load_table

PERIOD_DAYS = [1, 7, 30]


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, tables_dir, "flight_events")


def disruption_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airport's off-schedule arrivals at most 30 minutes apart, joined into periods of disruption."""
    return disruptions.disruption_periods(_events(spark, tables_dir))


DISRUPTION_PERIODS_SQL = """
WITH a AS (
  SELECT destAirport, timezone('UTC', orderColumn) AS t,
    abs(epoch(date_trunc('second', orderColumn)) - epoch(date_trunc('second', scheduledArrivalTime))) / 60.0 AS minutes
  FROM (SELECT DISTINCT * FROM flight_events) WHERE infoType = 'A' AND orderColumn IS NOT NULL AND destAirport IS NOT NULL),
b AS (
  SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM a WHERE minutes > 30 WINDOW w AS (PARTITION BY destAirport ORDER BY t)),
p AS (SELECT *, sum(begins) OVER (PARTITION BY destAirport ORDER BY t ROWS UNBOUNDED PRECEDING) AS period FROM b)
SELECT destAirport, min(t) AS period_start, max(t) AS period_end, count(*) AS arrivals, CAST(max(minutes) AS DOUBLE) AS worst_minutes
FROM p GROUP BY destAirport, period
"""


def knock_on_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each late arrival with the flight of the same aircraft where its delay began."""
    return knock_on.knock_on_delays(_events(spark, tables_dir))


KNOCK_ON_DELAYS_SQL = """
WITH RECURSIVE f AS MATERIALIZED (
  SELECT *, row_number() OVER () AS id, (epoch_us(arrivalTime) - epoch_us(scheduledArrivalTime)) / 60000000.0 AS delay
  FROM (SELECT DISTINCT * FROM flight_events)
  WHERE infoType = 'A' AND tailNumber IS NOT NULL AND scheduledDepartureTime IS NOT NULL AND scheduledArrivalTime IS NOT NULL
    AND departureTime < arrivalTime),
p AS MATERIALIZED (
  SELECT f.id, p.id AS previous FROM f JOIN f p ON p.tailNumber = f.tailNumber AND p.arrivalTime <= f.departureTime
  QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY p.arrivalTime DESC, p.departureTime DESC, p.scheduledDepartureTime DESC,
    p.scheduledArrivalTime DESC, p.airline DESC NULLS LAST, p.flightNumber DESC NULLS LAST) = 1),
link AS MATERIALIZED (
  SELECT f.id, q.id AS previous FROM f JOIN p ON p.id = f.id JOIN f q ON q.id = p.previous
  WHERE f.delay > 0 AND q.delay > 0 AND q.arrivalTime > f.scheduledDepartureTime),
chain AS (
  SELECT id, id AS first, 0 AS legs FROM f WHERE delay > 0
  UNION ALL SELECT c.id, l.previous, c.legs + 1 FROM chain c JOIN link l ON l.id = c.first)
SELECT f.airline, f.flightNumber, f.tailNumber, f.startAirport, f.destAirport,
  timezone('UTC', f.scheduledDepartureTime) AS scheduledDepartureTime, timezone('UTC', f.arrivalTime) AS arrivalTime,
  f.delay AS delay_minutes, c.legs, o.airline AS first_airline, o.flightNumber AS first_flightNumber,
  timezone('UTC', o.scheduledDepartureTime) AS first_scheduledDepartureTime, o.delay AS first_delay_minutes
FROM (SELECT * FROM chain QUALIFY row_number() OVER (PARTITION BY id ORDER BY legs DESC) = 1) c
JOIN f ON f.id = c.id JOIN f o ON o.id = c.first
"""


def active_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct aircraft in the day, week and month up to each day, from stored daily summaries."""
    path = f"{run_dir(spark, 'activity')}/days"
    activity.store_activity(activity.daily_activity(_events(spark, tables_dir)), path)
    summaries = activity.read_activity(spark, path)
    found = activity.active_aircraft(summaries, activity.trailing_periods(summaries, PERIOD_DAYS))
    days = (F.date_diff("last_day", "first_day") + 1).cast("int")
    return found.select("last_day", days.alias("days"), "aircraft", "events")
