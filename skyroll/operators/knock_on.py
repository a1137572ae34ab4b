"""Where a late arrival's delay began, along its aircraft's earlier flights.

Each late flight points to the flight it inherits its delay from. Pointers are doubled: in each
round every flight takes over the pointer of the flight it points to, so a chain of n flights
is followed to its start in about log2(n) joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroll.operators.turnarounds import with_previous_arrival
from skyroll.schemas import ARRIVAL, KIND
from skyroll.session import shared_dir

#: What tells an aircraft's flights apart, in the order that decides between equal arrival times.
FLIGHT = ["arrivalTime", "departureTime", "scheduledDepartureTime", "scheduledArrivalTime", "airline", "flightNumber"]


def knock_on_delays(events: DataFrame) -> DataFrame:
    """Each late arrival with the number of flights its delay was passed on by, and the flight where it began.

    A flight's predecessor is its aircraft's latest arrival at or before its departure. The delay
    is inherited when the predecessor was late and arrived after the flight should have left.
    Flights need a tail number and all four times, and must arrive after they depart; repeated
    events count once.
    """
    shared_dir(events.sparkSession)  # checkpoints need it
    whole = F.lit(True)
    for name in ["tailNumber", *FLIGHT[:4]]:
        whole = whole & F.col(name).isNotNull()
    flights = events.where((F.col(KIND) == ARRIVAL) & whole & (F.col("departureTime") < F.col("arrivalTime"))).distinct()
    landed = flights.groupBy("tailNumber", F.col("arrivalTime").alias("at")).agg(F.max(F.struct(*FLIGHT)).alias("arrival"))
    departed = flights.where(F.col("arrivalTime") > F.col("scheduledArrivalTime")).select(
        "tailNumber", F.col("departureTime").alias("at"), F.struct("startAirport", "destAirport", F.struct(*FLIGHT).alias("own")).alias("flight")
    )
    inherits = _is_late("previous") & (F.col("previous.arrivalTime") > F.col("flight.own.scheduledDepartureTime"))
    late = with_previous_arrival(landed, departed).select(
        "tailNumber", "flight.*", F.when(inherits, F.col("previous")).alias("first")
    ).checkpoint()
    starts = _follow(late.where(F.col("first").isNotNull()).select("tailNumber", "own", "first").distinct())
    found = late.drop("first").join(starts, ["tailNumber", "own"], "left").withColumn("first", F.coalesce("first", "own"))
    return found.select(
        "own.airline", "own.flightNumber", "tailNumber", "startAirport", "destAirport", "own.scheduledDepartureTime", "own.arrivalTime",
        _delay_minutes("own").alias("delay_minutes"), F.coalesce("legs", F.lit(0)).alias("legs"),
        *[F.col(f"first.{c}").alias(f"first_{c}") for c in ("airline", "flightNumber", "scheduledDepartureTime")],
        _delay_minutes("first").alias("first_delay_minutes"),
    )


def _follow(pointers: DataFrame) -> DataFrame:
    """Pointers (tailNumber, own, first) followed to the end, with the number of steps as `legs`."""
    pointers = pointers.withColumn("legs", F.lit(1)).checkpoint()
    steps = None
    while True:
        total = pointers.agg(F.sum("legs")).first()[0]
        if total == steps:
            return pointers
        steps = total
        further = pointers.select("tailNumber", F.col("own").alias("first"), F.col("first").alias("next"), F.col("legs").alias("more"))
        pointers = pointers.join(further, ["tailNumber", "first"], "left").select(
            "tailNumber", "own", F.coalesce("next", "first").alias("first"), (F.col("legs") + F.coalesce("more", F.lit(0))).alias("legs")
        ).checkpoint()


def _is_late(flight: str) -> Column:
    return F.col(f"{flight}.arrivalTime") > F.col(f"{flight}.scheduledArrivalTime")


def _delay_minutes(flight: str) -> Column:
    return (F.unix_micros(f"{flight}.arrivalTime") - F.unix_micros(f"{flight}.scheduledArrivalTime")) / F.lit(60_000_000.0)
