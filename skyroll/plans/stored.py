"""Queries over the stored results: the delays table and the alert feed."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroll.functions.delays import in_band, time_to_arrive
from skyroll.operators.alerts import (
    alert_counts_per_airport as per_airport_day,
    alert_lead_times,
    latest_alert_per_window,
    reconcile_alerts,
)
from skyroll.operators.decode import decode_alert_messages, decode_text_lines
from skyroll.operators.delays import (
    dedup_snapshots,
    latest_rows,
    reconcile,
    report_lines,
    table_violations,
)
from skyroll.operators.enrich import either_endpoint_multiplicity
from skyroll.operators.windows import arrivals
from skyroll.plans.feeds import DECODE_ALERT_MESSAGES_SQL, DECODE_FLIGHT_LINES_SQL, EVENT_FILE_LINES_SQL, event_file_lines
from skyroll.plans.flights import (
    BAND_MINUTES,
    DAILY_STATE_ROLLUP_SQL,
    INBOUND_WINDOW_COUNTS_SQL,
    MIN_COUNT,
    arrival_window_counts,
    daily_state_rollup,
    state_rollup,
)
from skyroll.schemas import EVENT_FIELDS, ROLLUP_MEASURES
from skyroll.session import run_dir, use_utc
from skyroll.sinks.delay_table import FileDelayTable
from skyroll.sources.tables import load_table

REPORT_ROWS = 50


def _delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, tables_dir, "delays")


def read_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily rollup in full, measures widened to 64 bits."""
    d = _delays(spark, tables_dir)
    return d.select("day", "state", *[F.col(c).cast("long").alias(c) for c in ROLLUP_MEASURES])


READ_DELAYS_SQL = """
SELECT timezone('UTC', day) AS day, state, CAST(departure_count AS BIGINT) AS departure_count,
  CAST(total_departure_delay AS BIGINT) AS total_departure_delay, CAST(arrival_count AS BIGINT) AS arrival_count,
  CAST(total_arrival_delay AS BIGINT) AS total_arrival_delay
FROM delays
"""


def delay_table_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored delays row that breaks a table rule, once per rule broken."""
    return table_violations(_delays(spark, tables_dir))


DELAY_TABLE_VIOLATIONS_SQL = """
WITH d AS (SELECT *, count(*) OVER (PARTITION BY day, state) AS n FROM delays),
v AS (
  SELECT *, 'null_field' AS violation FROM d WHERE day IS NULL OR state IS NULL OR departure_count IS NULL
    OR total_departure_delay IS NULL OR arrival_count IS NULL OR total_arrival_delay IS NULL
  UNION ALL SELECT *, 'duplicate_key' FROM d WHERE day IS NOT NULL AND state IS NOT NULL AND n > 1
  UNION ALL SELECT *, 'state_too_long' FROM d WHERE length(state) > 200)
SELECT timezone('UTC', day) AS day, state, departure_count, total_departure_delay, arrival_count, total_arrival_delay, violation FROM v
"""


def delays_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored row per (day, state): the one with the greatest running totals, with `copies`."""
    return dedup_snapshots(_delays(spark, tables_dir))


DELAYS_DEDUP_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY day, state ORDER BY departure_count DESC NULLS LAST, arrival_count DESC NULLS LAST,
    total_departure_delay DESC NULLS LAST, total_arrival_delay DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY day, state) AS copies
  FROM delays WHERE day IS NOT NULL)
SELECT timezone('UTC', day) AS day, state, departure_count, total_departure_delay, arrival_count, total_arrival_delay,
  CAST(copies AS BIGINT) AS copies
FROM r WHERE rn = 1
"""


def latest_delay_rows(spark: SparkSession, tables_dir: str, k: int = REPORT_ROWS) -> DataFrame:
    """The k stored rows with the latest day, newest first, ranked."""
    return latest_rows(_delays(spark, tables_dir), k)


LATEST_DELAY_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY day DESC NULLS LAST, state ASC NULLS LAST, departure_count NULLS LAST,
  total_departure_delay NULLS LAST, arrival_count NULLS LAST, total_arrival_delay NULLS LAST) AS INTEGER) AS rank,
  timezone('UTC', day) AS day, state, departure_count, total_departure_delay, arrival_count, total_arrival_delay
FROM delays ORDER BY rank LIMIT 50
"""


def delay_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored row rendered as the report's space-tab-space line."""
    return report_lines(_delays(spark, tables_dir))


def _report_line_sql(src: str, day_is_utc_text: bool = False) -> str:
    day = f"{src}day" if day_is_utc_text else f"timezone('UTC', {src}day)"
    items = [
        f"strftime({day}, '%Y-%m-%d')",
        f"{src}state",
        f"CAST({src}total_departure_delay AS VARCHAR)",
        f"CAST({src}departure_count AS VARCHAR)",
        f"CAST({src}arrival_count AS VARCHAR)",
        f"CAST({src}total_arrival_delay AS VARCHAR)",
    ]
    return " || ' \t ' || ".join(f"coalesce({i}, 'null')" for i in items)


DELAY_REPORT_LINES_SQL = f"SELECT timezone('UTC', day) AS day, state, {_report_line_sql('')} AS line FROM delays"


def refresh_delay_report(read_delays: Callable[[], DataFrame], publish: Callable[[DataFrame], None],
                         k: int = REPORT_ROWS, every_seconds: float = 10, times: int | None = None) -> None:
    """Read the delays table again and publish its report every `every_seconds`, `times` times or for ever."""
    done = 0
    while times is None or done < times:
        if done:
            time.sleep(every_seconds)
        publish(report_lines(latest_rows(read_delays(), k), keep=("rank",)).select("rank", "line"))
        done += 1


def latest_delay_report_job(spark: SparkSession, tables_dir: str, k: int = REPORT_ROWS) -> DataFrame:
    """The report: the k latest stored rows as ranked, space-tab-space lines, refreshed once."""
    path = f"{run_dir(spark, 'delay-report')}/lines.parquet"
    refresh_delay_report(lambda: _delays(spark, tables_dir), lambda lines: lines.write.mode("overwrite").parquet(path), k, times=1)
    return spark.read.parquet(path)


LATEST_DELAY_REPORT_JOB_SQL = f"""
WITH t AS ({LATEST_DELAY_ROWS_SQL})
SELECT rank, {_report_line_sql('t.', day_is_utc_text=True)} AS line FROM t
"""


def rollup_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rollup computed from events against the deduplicated stored table, key by key."""
    computed = daily_state_rollup(spark, tables_dir)
    stored = dedup_snapshots(_delays(spark, tables_dir))
    return reconcile(computed, stored)


def _seeded_table(spark: SparkSession, tables_dir: str, label: str) -> FileDelayTable:
    table = FileDelayTable(spark, run_dir(spark, label))
    table.load(_delays(spark, tables_dir))
    return table


def upsert_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delays table after merging the freshly computed rollup into it on (day, state).

    Works on a copy of the stored table under the session's shared folder: the rollup is
    staged, rule-breaking rows are rejected, and the merge is published atomically.
    """
    table = _seeded_table(spark, tables_dir, "upsert-delays")
    table.upsert(daily_state_rollup(spark, tables_dir))
    return table.read()


def replace_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delays table after replacing its contents with the freshly computed rollup."""
    table = _seeded_table(spark, tables_dir, "replace-delays")
    table.replace(daily_state_rollup(spark, tables_dir))
    return table.read()


def alert_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The at-least-once alert feed reduced to one alert per window and destination."""
    use_utc(spark)
    return latest_alert_per_window(decode_alert_messages(load_table(spark, tables_dir, "alert_messages")))


def alert_counts_per_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per destination and UTC day: distinct alerted windows and the largest in-band count."""
    return per_airport_day(alert_dedup(spark, tables_dir))


def alert_lead_time(spark: SparkSession, tables_dir: str, band_minutes: int = BAND_MINUTES,
                    min_count: int = MIN_COUNT) -> DataFrame:
    """Per published alert, how long before its window closed the surge could have been flagged."""
    late = arrivals(load_table(spark, tables_dir, "inbound_arrivals")).where(
        F.col("flightNumber").isNotNull() & in_band(time_to_arrive(), band_minutes)
    )
    weighted = either_endpoint_multiplicity(late, load_table(spark, tables_dir, "airports"))
    return alert_lead_times(alert_dedup(spark, tables_dir), weighted, min_count)


def alert_reconciliation(spark: SparkSession, tables_dir: str, band_minutes: int = BAND_MINUTES,
                         min_count: int = MIN_COUNT) -> DataFrame:
    """Published alerts against those the arrivals call for: surges missed, invented or miscounted."""
    published = alert_dedup(spark, tables_dir)
    counts = arrival_window_counts(
        load_table(spark, tables_dir, "inbound_arrivals"), load_table(spark, tables_dir, "airports"), band_minutes
    )
    return reconcile_alerts(counts.where(F.col("filteredIncomingFlightsCount") >= min_count), published)


def delays_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that the delays table lacks, computed from the landed event files and added to it.

    Works on a copy of the stored table under the session's shared folder, published whole or
    not at all; rows that break the table rules go to its reject output. Returns the added rows.
    """
    table = _seeded_table(spark, tables_dir, "backfill-delays")
    return backfill_delays(table, event_file_lines(spark, tables_dir), load_table(spark, tables_dir, "airports"))


def backfill_delays(table: FileDelayTable, lines: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the rollup of event-file lines to `table` for days it has no row of; a second run adds nothing."""
    stored = table.read().select("day").distinct()
    table.upsert(state_rollup(decode_text_lines(lines, F.col("value")), airports).join(stored, "day", "left_anti"), "backfill")
    return table.read().where(F.col("day").isNotNull()).join(stored, "day", "left_anti")


_VALID_INCOMING = """
SELECT day, state, CAST(departure_count AS INTEGER) AS departure_count, CAST(total_departure_delay AS INTEGER) AS total_departure_delay,
  CAST(arrival_count AS INTEGER) AS arrival_count, CAST(total_arrival_delay AS INTEGER) AS total_arrival_delay
FROM computed
WHERE day IS NOT NULL AND state IS NOT NULL AND departure_count IS NOT NULL AND total_departure_delay IS NOT NULL
  AND arrival_count IS NOT NULL AND total_arrival_delay IS NOT NULL AND length(state) <= 200
  AND departure_count BETWEEN -2147483648 AND 2147483647 AND total_departure_delay BETWEEN -2147483648 AND 2147483647
  AND arrival_count BETWEEN -2147483648 AND 2147483647 AND total_arrival_delay BETWEEN -2147483648 AND 2147483647
"""

UPSERT_DELAYS_SQL = f"""
WITH computed AS ({DAILY_STATE_ROLLUP_SQL}),
incoming AS ({_VALID_INCOMING}),
stored AS (SELECT timezone('UTC', day) AS day, state, departure_count, total_departure_delay, arrival_count, total_arrival_delay FROM delays)
SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.day = s.day AND i.state = s.state)
UNION ALL SELECT * FROM incoming
"""

REPLACE_DELAYS_SQL = f"""
WITH computed AS ({DAILY_STATE_ROLLUP_SQL})
{_VALID_INCOMING}
"""

ROLLUP_RECONCILIATION_SQL = f"""
WITH c AS ({DAILY_STATE_ROLLUP_SQL}), s AS ({DELAYS_DEDUP_SQL})
SELECT CASE WHEN c.day IS NOT NULL THEN c.day ELSE s.day END AS day,
  CASE WHEN c.day IS NOT NULL THEN c.state ELSE s.state END AS state,
  CASE WHEN s.day IS NULL THEN 'only_computed' WHEN c.day IS NULL THEN 'only_stored'
    WHEN c.departure_count IS NOT DISTINCT FROM s.departure_count AND c.total_departure_delay IS NOT DISTINCT FROM s.total_departure_delay
     AND c.arrival_count IS NOT DISTINCT FROM s.arrival_count AND c.total_arrival_delay IS NOT DISTINCT FROM s.total_arrival_delay
    THEN 'match' ELSE 'differs' END AS status,
  c.departure_count AS computed_departure_count, CAST(s.departure_count AS BIGINT) AS stored_departure_count,
  c.arrival_count AS computed_arrival_count, CAST(s.arrival_count AS BIGINT) AS stored_arrival_count
FROM c FULL OUTER JOIN s ON c.day IS NOT DISTINCT FROM s.day AND c.state IS NOT DISTINCT FROM s.state
"""

ALERT_DEDUP_SQL = f"""
WITH d AS (
  SELECT x.*, m."timestamp" FROM ({DECODE_ALERT_MESSAGES_SQL}) x
  JOIN alert_messages m ON m.partition = x.partition AND m."offset" = x."offset"),
r AS (
  SELECT *, row_number() OVER (PARTITION BY window_start, destAirport ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn,
    count(*) OVER (PARTITION BY window_start, destAirport) AS copies
  FROM d WHERE window_start IS NOT NULL)
SELECT window_start, window_end, destAirport, filteredIncomingFlightsCount, totalIncomingFlightsCount, IATA, state,
  CAST(copies AS BIGINT) AS copies
FROM r WHERE rn = 1
"""

ALERT_COUNTS_PER_AIRPORT_SQL = f"""
WITH a AS ({ALERT_DEDUP_SQL})
SELECT CAST(window_start AS DATE) AS day, destAirport, CAST(count(*) AS BIGINT) AS alert_windows,
  max(filteredIncomingFlightsCount) AS max_filtered, max(state) AS state
FROM a GROUP BY 1, 2
"""

ALERT_LEAD_TIME_SQL = f"""
WITH a AS ({ALERT_DEDUP_SQL}),
i AS (
  SELECT e.destAirport, timezone('UTC', e.orderColumn) AS t,
    abs(epoch(date_trunc('second', e.orderColumn)) - epoch(date_trunc('second', e.scheduledArrivalTime))) / 60.0 AS tta
  FROM inbound_arrivals e LEFT JOIN airports p ON p.IATA = e.startAirport OR p.IATA = e.destAirport
  WHERE e.infoType = 'A' AND e.flightNumber IS NOT NULL),
r AS (
  SELECT a.window_start, a.destAirport, i.t, count(*) OVER (PARTITION BY a.window_start, a.destAirport ORDER BY i.t) AS n
  FROM a JOIN i ON i.destAirport IS NOT DISTINCT FROM a.destAirport AND i.t >= a.window_start AND i.t < a.window_end
  WHERE i.tta > 30 AND i.tta <= 90),
f AS (SELECT window_start, destAirport, min(t) AS reached_at FROM r WHERE n >= 2 GROUP BY 1, 2)
SELECT a.window_start, a.window_end, a.destAirport, f.reached_at,
  (epoch_us(a.window_end) - epoch_us(f.reached_at)) / 60000000.0 AS lead_minutes
FROM a LEFT JOIN f ON f.window_start = a.window_start AND f.destAirport IS NOT DISTINCT FROM a.destAirport
"""

ALERT_RECONCILIATION_SQL = f"""
WITH e AS (
  SELECT * FROM ({INBOUND_WINDOW_COUNTS_SQL.replace('flight_events', 'inbound_arrivals')}) WHERE filteredIncomingFlightsCount >= 2),
p AS ({ALERT_DEDUP_SQL})
SELECT coalesce(e.window_start, p.window_start) AS window_start, coalesce(e.destAirport, p.destAirport) AS destAirport,
  CASE WHEN p.window_start IS NULL THEN 'missing' WHEN e.window_start IS NULL THEN 'unfounded'
    WHEN e.filteredIncomingFlightsCount IS NOT DISTINCT FROM p.filteredIncomingFlightsCount
     AND e.totalIncomingFlightsCount IS NOT DISTINCT FROM p.totalIncomingFlightsCount THEN 'match' ELSE 'differs' END AS status,
  e.filteredIncomingFlightsCount AS expected_filtered, p.filteredIncomingFlightsCount AS published_filtered,
  e.totalIncomingFlightsCount AS expected_total, p.totalIncomingFlightsCount AS published_total
FROM e FULL JOIN p ON e.window_start = p.window_start AND e.destAirport IS NOT DISTINCT FROM p.destAirport
"""

# Events decoded from the files' lines, with times back as instants like the table's.
_FILE_EVENTS = ", ".join(f"timezone('UTC', {n}) AS {n}" if kind == "time" else n for n, kind in EVENT_FIELDS)
_FILE_MESSAGES = f"SELECT 0 AS partition, 0 AS \"offset\", encode(value) AS value FROM ({EVENT_FILE_LINES_SQL})"

DELAYS_BACKFILL_JOB_SQL = f"""
WITH flight_messages AS ({_FILE_MESSAGES}), flight_events AS (SELECT {_FILE_EVENTS} FROM ({DECODE_FLIGHT_LINES_SQL})),
computed AS ({DAILY_STATE_ROLLUP_SQL})
SELECT * FROM ({_VALID_INCOMING}) v WHERE NOT EXISTS (SELECT 1 FROM delays d WHERE timezone('UTC', d.day) = v.day)
"""
