"""What each aircraft did before it departed.

An aircraft's events are ordered within one day at a time, and the last arrival of earlier
days is carried in from a small table of one row per aircraft and day. So a tail number that
very many events share is still ordered in many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyroll.schemas import ARRIVAL, DEPARTURE, KIND


def _minutes(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000.0)


def with_previous_arrival(landed: DataFrame, departed: DataFrame) -> DataFrame:
    """Departures with `previous`, the same aircraft's greatest arrival at or before them, or null.

    landed: tailNumber, at (when), arrival (a struct that begins with `at`). departed:
    tailNumber, at, flight (a struct that is not null).
    """
    both = landed.unionByName(departed, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    earlier_days = Window.partitionBy("tailNumber").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("tailNumber", "day").agg(F.max("arrival").alias("latest")).select(
        "tailNumber", "day", F.last("latest", ignorenulls=True).over(earlier_days).alias("carried")
    )
    # Arrivals at the very time of a departure count: the frame takes in rows of equal time.
    so_far = Window.partitionBy("tailNumber", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = both.withColumn("arrival", F.max("arrival").over(so_far)).where(F.col("flight").isNotNull())
    return same_day.join(carried, ["tailNumber", "day"]).withColumn("previous", F.coalesce("arrival", "carried"))


def aircraft_turnarounds(events: DataFrame) -> DataFrame:
    """Each departure with the same aircraft's latest arrival at or before it.

    Repeated events count once. ground_minutes is the time since that arrival,
    inbound_delay_minutes how late it was (negative when early), and same_airport whether it
    landed where the flight departs. Of several arrivals at the same time the greatest delay
    counts, and any matching airport. Without an earlier arrival these columns are null.
    """
    flown = events.where(F.col("tailNumber").isNotNull())
    landed = (
        flown.where((F.col(KIND) == ARRIVAL) & F.col("arrivalTime").isNotNull())
        .groupBy("tailNumber", F.col("arrivalTime").alias("at"))
        .agg(F.min("scheduledArrivalTime").alias("scheduled"), F.collect_set("destAirport").alias("airports"))
        .select("tailNumber", "at", F.struct("at", "scheduled", "airports").alias("arrival"))
    )
    departed = flown.where((F.col(KIND) == DEPARTURE) & F.col("departureTime").isNotNull()).distinct().select(
        "tailNumber", F.col("departureTime").alias("at"), F.struct("airline", "flightNumber", "startAirport").alias("flight")
    )
    previous = with_previous_arrival(landed, departed)
    landed_here = F.coalesce(F.array_contains("previous.airports", F.col("flight.startAirport")), F.lit(False))
    return previous.select(
        "flight.airline", "flight.flightNumber", "tailNumber", "flight.startAirport", F.col("at").alias("departureTime"),
        F.col("previous.at").alias("previous_arrival"),
        _minutes(F.col("at"), F.col("previous.at")).alias("ground_minutes"),
        _minutes(F.col("previous.at"), F.col("previous.scheduled")).alias("inbound_delay_minutes"),
        F.when(F.col("previous").isNotNull(), landed_here).alias("same_airport"),
    )
