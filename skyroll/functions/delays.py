"""Per-event delay measures.

Delays are absolute: an event five minutes early adds 300 seconds, as does one five
minutes late. Times are truncated to whole seconds before they are compared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyroll.schemas import ARRIVAL, DEPARTURE, KIND

# The off-schedule band starts above this many minutes.
BAND_LOWER_MINUTES = 30


def abs_seconds_between(a: Column, b: Column) -> Column:
    """|a - b| in whole seconds, as a 32-bit int (null if either side is null)."""
    return F.abs(F.unix_seconds(a) - F.unix_seconds(b)).try_cast("int")


def departure_delay(kind: Column | None = None) -> Column:
    """For kind exactly 'D', |departureTime - scheduledDepartureTime| in seconds; otherwise 0."""
    kind = F.col(KIND) if kind is None else kind
    return F.when(
        kind == DEPARTURE, abs_seconds_between(F.col("departureTime"), F.col("scheduledDepartureTime"))
    ).otherwise(F.lit(0))


def arrival_delay(kind: Column | None = None) -> Column:
    """For kind exactly 'A', |arrivalTime - scheduledArrivalTime| in seconds; otherwise 0."""
    kind = F.col(KIND) if kind is None else kind
    return F.when(
        kind == ARRIVAL, abs_seconds_between(F.col("arrivalTime"), F.col("scheduledArrivalTime"))
    ).otherwise(F.lit(0))


def time_to_arrive(event_time: Column | None = None, scheduled: Column | None = None) -> Column:
    """Minutes, with fraction, between the event time and the scheduled arrival, early or late alike."""
    event_time = F.col("orderColumn") if event_time is None else event_time
    scheduled = F.col("scheduledArrivalTime") if scheduled is None else scheduled
    return F.abs(F.unix_seconds(event_time) - F.unix_seconds(scheduled)) / F.lit(60.0)


def in_band(minutes: Column, band_minutes: int, lower: int = BAND_LOWER_MINUTES) -> Column:
    """True when lower < minutes <= lower + band_minutes; exactly `lower` is out, the top edge is in."""
    return (minutes > F.lit(lower)) & (minutes <= F.lit(lower + band_minutes))
