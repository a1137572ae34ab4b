"""Daily per-state punctuality totals.

A day is the UTC day of the event time (an epoch-aligned 1-day window, so the same
expression drives batch jobs and watermarked streams). Counts take rows of kind exactly
'D' or 'A'; totals sum the absolute delay seconds of every row in the group, so other
kinds form groups with zero counts. Partial aggregation runs map-side; only one small
row per (day, state) and task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroll.functions.delays import arrival_delay, departure_delay
from skyroll.functions.text import utc_date, utc_day_start
from skyroll.schemas import ARRIVAL, DEPARTURE, EVENT_TIME, KIND, ROLLUP_MEASURES


def with_delays(events: DataFrame) -> DataFrame:
    """Add departureDelay and arrivalDelay (absolute seconds, 0 for other kinds)."""
    return events.withColumn("departureDelay", departure_delay()).withColumn("arrivalDelay", arrival_delay())


def daily_rollup(rows: DataFrame, *groups: str, day_size: str = "1 day") -> DataFrame:
    """Per UTC day and `groups` (by default, state): departure_count, total_departure_delay, arrival_count, total_arrival_delay.

    rows need orderColumn, infoType, departureDelay, arrivalDelay and `groups`. Rows with
    a null event time are in no day. A null is a group of its own. Totals are
    null only when every delay in the group is null.
    """
    kind = F.col(KIND)
    groups = groups or ("state",)
    return (
        rows.where(F.col(EVENT_TIME).isNotNull())
        .groupBy(F.window(EVENT_TIME, day_size).alias("w"), *groups)
        .agg(
            F.count_if(kind == DEPARTURE).alias("departure_count"),
            F.sum("departureDelay").alias("total_departure_delay"),
            F.count_if(kind == ARRIVAL).alias("arrival_count"),
            F.sum("arrivalDelay").alias("total_arrival_delay"),
        )
        .select(
            F.col("w.start").alias("day"),
            *groups,
            "departure_count",
            "total_departure_delay",
            "arrival_count",
            "total_arrival_delay",
        )
    )


def rollup_by_state(routes: DataFrame) -> DataFrame:
    """Daily totals per route, paired with the states that each route touches, to totals per state."""
    return routes.groupBy("day", "state").agg(*[F.sum(c).alias(c) for c in ROLLUP_MEASURES])


def movements(events: DataFrame) -> DataFrame:
    """Events of kind exactly 'A' or 'D' (case-sensitive, untrimmed)."""
    return events.where(F.col(KIND).isin(ARRIVAL, DEPARTURE))


def delay_columns(events: DataFrame) -> DataFrame:
    """Only the two per-event delay measures, arrivalDelay and departureDelay."""
    return with_delays(events).select("arrivalDelay", "departureDelay")


def daily_movement_counts(events: DataFrame) -> DataFrame:
    """Per UTC day: number of events of kind exactly 'A' or 'D' (day, day_text, events)."""
    moves = movements(events).where(F.col(EVENT_TIME).isNotNull())
    return (
        moves.groupBy(utc_day_start(F.col(EVENT_TIME)).alias("day"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select("day", F.date_format(utc_date(F.col("day")), "yyyy-MM-dd").alias("day_text"), "events")
    )


def route_daily_punctuality(events: DataFrame) -> DataFrame:
    """Per UTC day, airline and route (startAirport, destAirport): movements and delays.

    Each event counts once (no airport join). departures and arrivals count kinds exactly
    'D' and 'A'; the delay totals are absolute seconds; avg_arrival_delay is the mean over
    arrivals with both arrival times. Partial aggregation keeps the busiest route from
    concentrating raw rows in one task.
    """
    rows = with_delays(events.where(F.col(EVENT_TIME).isNotNull()))
    is_arr = (F.col(KIND) == ARRIVAL) & F.col("arrivalDelay").isNotNull()
    return (
        rows.groupBy(
            F.window(EVENT_TIME, "1 day").start.alias("day"), "airline", "startAirport", "destAirport"
        )
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col(KIND) == DEPARTURE).alias("departures"),
            F.count_if(F.col(KIND) == ARRIVAL).alias("arrivals"),
            F.sum(F.when(F.col(KIND) == DEPARTURE, F.col("departureDelay"))).alias("total_departure_delay"),
            F.sum(F.when(F.col(KIND) == ARRIVAL, F.col("arrivalDelay"))).alias("total_arrival_delay"),
            F.avg(F.when(is_arr, F.col("arrivalDelay").cast("double"))).alias("avg_arrival_delay"),
        )
    )


CAUSE_COLUMNS = ["airSystemDelay", "securityDelay", "airlineDelay", "lateAircraftDelay", "weatherDelay"]


def delay_causes(events: DataFrame) -> DataFrame:
    """Arrivals, cancellations, diversions and delay minutes by cause, at three levels.

    level 2 is per airline and origin, 1 per airline, 0 for everything; repeated events
    count once. Subtotals add up the level-2 groups, not the events again.
    """
    arrived = F.col(KIND) == ARRIVAL
    groups = events.distinct().groupBy("airline", "startAirport").agg(
        F.count_if(arrived).alias("arrivals"),
        F.count_if("cancelled").alias("cancelled"),
        F.count_if(arrived & F.col("diverted")).alias("diverted"),
        *[F.sum(F.when(arrived, F.col(c))).alias(c) for c in CAUSE_COLUMNS],
    )
    measures = ["arrivals", "cancelled", "diverted", *CAUSE_COLUMNS]
    level = (F.lit(2) - F.grouping("airline") - F.grouping("startAirport")).cast("int").alias("level")
    return groups.rollup("airline", "startAirport").agg(level, *[F.sum(c).alias(c) for c in measures]).select(
        "level", "airline", "startAirport", *measures
    )
