"""Approximate statistics: mergeable sketches that aggregate map-side and never hold a
group's values in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroll.functions.text import utc_date
from skyroll.schemas import ARRIVAL, EVENT_TIME, KIND

# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def arrival_delay_quantiles(pairs: DataFrame, group: str = "state") -> DataFrame:
    """Per UTC day and `group`: arrivals, and approximate p50, p90, p99 of arrivalDelay.

    Input rows of kind exactly 'A' with a non-null arrivalDelay and event time are used.
    """
    rows = pairs.where((F.col(KIND) == ARRIVAL) & F.col("arrivalDelay").isNotNull() & F.col(EVENT_TIME).isNotNull())
    q = F.percentile_approx("arrivalDelay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        rows.groupBy(F.window(EVENT_TIME, "1 day").alias("w"), F.col(group))
        .agg(F.count(F.lit(1)).alias("arrivals"), q.alias("q"))
        .select(
            F.col("w.start").alias("day"),
            F.col(group),
            "arrivals",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


def distinct_tails_per_day(events: DataFrame) -> DataFrame:
    """Per UTC day: approximate distinct tailNumber values and the exact number of rows."""
    rows = events.where(F.col(EVENT_TIME).isNotNull() & F.col("tailNumber").isNotNull())
    return rows.groupBy(utc_date(F.col(EVENT_TIME)).alias("day")).agg(
        F.approx_count_distinct("tailNumber", DISTINCT_RSD).alias("tails"),
        F.count(F.lit(1)).alias("events"),
    )
