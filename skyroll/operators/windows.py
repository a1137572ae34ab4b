"""Sliding-window counts per destination.

Windows are epoch-aligned: a 10-minute window every 5 minutes puts each event in two
windows. Arrivals can be weighted by `pairs` (see enrich.either_endpoint_multiplicity)
so that one arrival counts once per matching airport row without exploding the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroll.functions.delays import in_band, time_to_arrive
from skyroll.schemas import ARRIVAL, EVENT_TIME, KIND

ALERT_WINDOW = "10 minutes"
ALERT_SLIDE = "5 minutes"


def arrivals(events: DataFrame) -> DataFrame:
    """Events of kind exactly 'A' (case-sensitive, untrimmed) with an event time."""
    return events.where((F.col(KIND) == ARRIVAL) & F.col(EVENT_TIME).isNotNull())


def with_time_to_arrive(events: DataFrame, band_minutes: int) -> DataFrame:
    """Add timeToArrive (minutes from schedule, fraction kept) and in_band."""
    tta = time_to_arrive()
    return events.withColumn("timeToArrive", tta).withColumn("in_band", in_band(F.col("timeToArrive"), band_minutes))


def inbound_counts(
    arrivals_df: DataFrame,
    band_minutes: int,
    weight: Column | None = None,
    size: str = ALERT_WINDOW,
    slide: str = ALERT_SLIDE,
) -> DataFrame:
    """Per sliding window and destAirport: filteredIncomingFlightsCount and totalIncomingFlightsCount.

    total counts rows with a non-null flightNumber (not distinct); filtered counts those
    also inside the off-schedule band. `weight` (default 1) is how many rows each input
    row stands for. A null destAirport is a group of its own.
    """
    w = F.lit(1) if weight is None else weight
    has_number = F.col("flightNumber").isNotNull()
    band = in_band(time_to_arrive(), band_minutes)
    return (
        arrivals_df.groupBy(F.window(EVENT_TIME, size, slide).alias("w"), F.col("destAirport"))
        .agg(
            F.sum(F.when(has_number & band, w).otherwise(F.lit(0))).cast("long").alias("filteredIncomingFlightsCount"),
            F.sum(F.when(has_number, w).otherwise(F.lit(0))).cast("long").alias("totalIncomingFlightsCount"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "destAirport",
            "filteredIncomingFlightsCount",
            "totalIncomingFlightsCount",
        )
    )


def destination_window_counts(rows: DataFrame, size: str = "10 minutes", slide: str = "1 minute",
                              weight: Column | None = None) -> DataFrame:
    """Rows per sliding window and destAirport (window_start, window_end, destAirport, events).

    `weight` (default 1) is how many rows each input row stands for.
    """
    w = F.lit(1) if weight is None else weight
    return (
        rows.where(F.col(EVENT_TIME).isNotNull())
        .groupBy(F.window(EVENT_TIME, size, slide).alias("w"), F.col("destAirport"))
        .agg(F.sum(w).cast("long").alias("events"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "destAirport", "events")
    )


def hub_congestion(events: DataFrame, band_minutes: int, hub_percent: int = 1) -> DataFrame:
    """Per hub and sliding window: arrivals, those in the off-schedule band, and their share of normal load.

    A hub takes at least `hub_percent` percent of all arrivals. Its normal load (`baseline`)
    is its arrivals in the UTC hour of day in which the window starts, per day with any
    arrivals; `share` is null where that is 0. Arrivals need a flight number and a destination.
    Everything is derived from counts per destination and slide, which the events reduce to first.
    """
    band = F.coalesce(in_band(time_to_arrive(), band_minutes), F.lit(False))
    known = arrivals(events).where(F.col("flightNumber").isNotNull() & F.col("destAirport").isNotNull())
    slots = known.groupBy("destAirport", F.window(EVENT_TIME, ALERT_SLIDE)["start"].alias("slot")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_if(band).alias("in_band")
    )
    whole = slots.select(F.sum("arrivals").alias("arrivals"), F.count_distinct(F.to_date("slot")).alias("days"))
    # At most 100 / hub_percent destinations can be hubs, so both small tables may be broadcast.
    hubs = slots.groupBy("destAirport").agg(F.sum("arrivals").alias("_all")).where(
        F.col("_all") * 100 >= whole.select("arrivals").scalar() * hub_percent
    ).select("destAirport")
    at_hubs = slots.join(F.broadcast(hubs), "destAirport")
    normal = at_hubs.groupBy("destAirport", F.hour("slot").alias("_hour")).agg(
        (F.sum("arrivals") / whole.select("days").scalar()).alias("baseline")
    )
    windows = at_hubs.groupBy(F.window("slot", ALERT_WINDOW, ALERT_SLIDE).alias("w"), "destAirport").agg(
        F.sum("arrivals").alias("arrivals"), F.sum("in_band").alias("in_band")
    ).withColumn("_hour", F.hour("w.start"))
    return windows.join(F.broadcast(normal), ["destAirport", "_hour"], "left").select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "destAirport", "arrivals", "in_band",
        F.coalesce("baseline", F.lit(0.0)).alias("baseline"), (F.col("in_band") / F.col("baseline")).alias("share"),
    )
