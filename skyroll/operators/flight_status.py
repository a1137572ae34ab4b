"""The current state of each flight, from any number of its events in any order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroll.schemas import ARRIVAL, DEPARTURE, KIND

FLIGHT_KEY = ["airline", "flightNumber", "startAirport", "destAirport", "scheduledDepartureTime"]
#: A flight has the last of these that any of its events gives it.
STATUSES = ["scheduled", "departed", "arrived", "diverted", "cancelled"]
TIMES = ["departureTime", "arrivalTime", "last_event"]
#: What `event_statuses` reads of an event.
EVENT_STATUS_COLUMNS = [*FLIGHT_KEY, "cancelled", "diverted", KIND, "departureTime", "arrivalTime", "orderColumn"]
STATUS_SCHEMA = (
    "airline string, flightNumber int, startAirport string, destAirport string, scheduledDepartureTime timestamp, "
    "status string, departureTime timestamp, arrivalTime timestamp, last_event timestamp"
)
CHANGE_COLUMNS = [*FLIGHT_KEY, "previous_status", "status", *TIMES]
CHANGE_SCHEMA = STATUS_SCHEMA.replace("status string", "previous_status string, status string") + ", delivered timestamp"


def has_flight_key() -> Column:
    """Whether an event names its flight: no key field is null or empty."""
    known = F.lit(True)
    for name in FLIGHT_KEY:
        known = known & F.col(name).isNotNull() & (F.col(name).cast("string") != "")
    return known


def event_statuses(events: DataFrame) -> DataFrame:
    """What each event alone says of its flight; events with a null or empty key field are left out."""
    status = (
        F.when(F.col("cancelled"), "cancelled").when(F.col("diverted"), "diverted")
        .when(F.col(KIND) == ARRIVAL, "arrived").when(F.col(KIND) == DEPARTURE, "departed").otherwise("scheduled")
    )
    return events.where(has_flight_key()).select(
        *FLIGHT_KEY, status.alias("status"), "departureTime", "arrivalTime", F.col("orderColumn").alias("last_event")
    )


def _furthest(status: Column) -> Column:
    names = F.array(*map(F.lit, STATUSES))
    return F.element_at(names, F.max(F.array_position(names, status)).cast("int"))


def flight_statuses(rows: DataFrame) -> DataFrame:
    """One row per flight: its furthest status and its latest times, each taken on its own.

    Rows may be single events or results of this function, so results can be merged with
    newer ones, in any order and more than once.
    """
    return rows.groupBy(*FLIGHT_KEY).agg(_furthest(F.col("status")).alias("status"), *[F.max(c).alias(c) for c in TIMES])


def merged_statuses(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The rows of `flight_statuses` over both inputs, with what each flight's stored row was.

    Both have one row per flight at most, and a column `part` that follows from the flight.
    Added are `previous_status`, null for a flight that was not stored, and `changed`: whether
    the flight is new or any of its columns differs from the stored row.
    """
    rows = stored.withColumn("_stored", F.lit(True)).unionByName(fresh.withColumn("_stored", F.lit(False)))
    row = F.struct("status", *TIMES)
    merged = rows.groupBy("part", *FLIGHT_KEY).agg(
        _furthest(F.col("status")).alias("status"), *[F.max(c).alias(c) for c in TIMES], F.max(F.when(F.col("_stored"), row)).alias("_before")
    )
    return merged.withColumn("previous_status", F.col("_before.status")).withColumn("changed", ~row.eqNullSafe(F.col("_before"))).drop("_before")
