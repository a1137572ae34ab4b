"""Periods of disruption: runs of off-schedule arrivals at an airport without a long gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyroll.functions.delays import BAND_LOWER_MINUTES, time_to_arrive
from skyroll.operators.windows import arrivals
from skyroll.schemas import EVENT_TIME

#: Arrivals further apart than this belong to different periods.
GAP_MINUTES = 30


def off_schedule_arrivals(events: DataFrame) -> DataFrame:
    """Arrivals with a destination that are more than half an hour off schedule; repeated events count once."""
    rows = arrivals(events).where(F.col("destAirport").isNotNull()).withColumn("minutes", time_to_arrive())
    return rows.where(F.col("minutes") > BAND_LOWER_MINUTES).distinct()


def disruption_periods(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Each airport's off-schedule arrivals as periods: start, end, arrivals and the worst minutes off schedule.

    Arrivals in the same slot of `gap_minutes` always belong together, so they are first reduced
    to one row per airport and slot; only these are put in order, however busy the airport is.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros(EVENT_TIME)
    slots = off_schedule_arrivals(events).groupBy("destAirport", F.floor(at / F.lit(gap)).alias("slot")).agg(
        F.min(EVENT_TIME).alias("first"), F.max(EVENT_TIME).alias("last"),
        F.count(F.lit(1)).alias("arrivals"), F.max("minutes").alias("worst"),
    )
    in_order = Window.partitionBy("destAirport").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(pause <= gap, 0).otherwise(1)
    return _periods(slots.withColumn("begins", begins).withColumn("period", F.sum("begins").over(in_order)), "period")


def disruption_sessions(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """The same periods as session windows, for streams: a period is kept open until the watermark passes its gap.

    events need a watermark on the event time when streamed.
    """
    # a session ends where its gap does, and an arrival exactly then still joins
    session = F.session_window(EVENT_TIME, f"{gap_minutes} minutes")
    rows = off_schedule_arrivals(events).select(
        "destAirport", EVENT_TIME, F.col(EVENT_TIME).alias("first"), F.col(EVENT_TIME).alias("last"),
        F.lit(1).alias("arrivals"), F.col("minutes").alias("worst"),
    )
    return _periods(rows, session)


def _periods(rows: DataFrame, *groups) -> DataFrame:
    return rows.groupBy("destAirport", *groups).agg(
        F.min("first").alias("period_start"), F.max("last").alias("period_end"),
        F.sum("arrivals").alias("arrivals"), F.max("worst").alias("worst_minutes"),
    ).select("destAirport", "period_start", "period_end", "arrivals", "worst_minutes")
