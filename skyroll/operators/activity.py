"""Distinct aircraft over any period, from one small stored summary per day.

A summary holds a sketch of the day's tail numbers and an exact count of its events. Sketches
of several days merge into that of the whole period, where an aircraft counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyroll.schemas import EVENT_TIME
from skyroll.streaming.changes import read_output

SUMMARY_SCHEMA = "tails binary, events long, day date"

#: Binary logarithm of a sketch's registers: 16 KB at most, and a standard error of 0.8 percent.
REGISTERS = 14


def daily_activity(events: DataFrame) -> DataFrame:
    """One summary per UTC day, of the events with a time and a tail number."""
    known = events.where(F.col(EVENT_TIME).isNotNull() & F.col("tailNumber").isNotNull())
    return known.groupBy(F.to_date(EVENT_TIME).alias("day")).agg(
        F.hll_sketch_agg("tailNumber", REGISTERS).alias("tails"), F.count(F.lit(1)).alias("events")
    ).select("tails", "events", "day")


def store_activity(summaries: DataFrame, path: str) -> None:
    """Store summaries by day; those of days that are there already are replaced, all others stay."""
    by_day = summaries.repartition("day").write.partitionBy("day")
    by_day.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def read_activity(spark: SparkSession, path: str) -> DataFrame:
    return read_output(spark, path, StructType.fromDDL(SUMMARY_SCHEMA))


def trailing_periods(summaries: DataFrame, lengths: list[int]) -> DataFrame:
    """(first_day, last_day): for each day with a summary, the periods of these many days that end with it."""
    length = F.explode(F.array(*map(F.lit, lengths)))
    return summaries.select(F.col("day").alias("last_day"), length.alias("days")).select(
        F.date_sub("last_day", F.col("days") - 1).alias("first_day"), "last_day"
    )


def active_aircraft(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Approximate distinct aircraft and exact events of each period (first_day, last_day, both included).

    Days without a summary add nothing; periods without any are left out.
    """
    days = periods.distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    return days.join(summaries, "day").groupBy("first_day", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("tails")).alias("aircraft"), F.sum("events").alias("events")
    )
