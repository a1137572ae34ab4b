"""The streaming plans themselves: the same operators as the batch queries, with a
watermark on the event time so state for closed windows can be dropped.

Each pipeline takes typed events (batch or streaming) and the static airport
dimension; the airport join is a stream-static broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroll.operators.alerts import surge_alerts
from skyroll.operators.decode import decode_flight_lines
from skyroll.operators.enrich import either_endpoint_multiplicity, enrich_either_endpoint
from skyroll.operators.rollup import daily_rollup, with_delays
from skyroll.operators.windows import inbound_counts
from skyroll.schemas import ARRIVAL, EVENT_TIME, KIND

ROLLUP_LATENESS = "1 day"
ALERT_LATENESS = "5 minutes"

_ROLLUP_INPUT = [
    "startAirport", "destAirport", "orderColumn", "infoType",
    "departureTime", "scheduledDepartureTime", "arrivalTime", "scheduledArrivalTime",
]
_ALERT_INPUT = ["flightNumber", "startAirport", "destAirport", "orderColumn", "scheduledArrivalTime", "infoType"]


def rollup_pipeline(events: DataFrame, airports: DataFrame, lateness: str | None = ROLLUP_LATENESS) -> DataFrame:
    """Daily per-state rollup; `lateness` sets the watermark (None for no watermark)."""
    ev = events.select(*_ROLLUP_INPUT)
    if lateness:
        ev = ev.withWatermark(EVENT_TIME, lateness)
    pairs = enrich_either_endpoint(with_delays(ev), airports, columns=("state",))
    return daily_rollup(pairs)


def alert_pipeline(events: DataFrame, airports: DataFrame, band_minutes: int, min_count: int,
                   lateness: str | None = ALERT_LATENESS) -> DataFrame:
    """Surge alerts from arrivals; the watermark is declared on this branch only.

    Events of every kind advance the watermark. The choice of arrivals also reads the event
    time, which keeps Spark from moving it below the watermark.
    """
    arr = events.select(*_ALERT_INPUT)
    if lateness:
        arr = arr.withWatermark(EVENT_TIME, lateness)
    arr = arr.where(F.when(F.col(EVENT_TIME).isNotNull(), F.col(KIND) == ARRIVAL))
    weighted = either_endpoint_multiplicity(arr, airports)
    counts = inbound_counts(weighted, band_minutes, weight=F.col("pairs"))
    return surge_alerts(counts, airports, min_count)


def deliver_once(messages: DataFrame, lateness: str = ROLLUP_LATENESS) -> DataFrame:
    """Typed events of CSV-topic messages, each once however often and however late its message comes again.

    Messages with the same bytes are one event. Its digest is kept until the watermark passes its
    time; messages from before the watermark are dropped as late, so no repeat can count.
    Messages without an event time are left out.
    """
    digest = F.unhex(F.sha2(F.col("value"), 256)).alias("_digest")
    events = decode_flight_lines(messages.select("value", digest), keep=("_digest",)).where(F.col(EVENT_TIME).isNotNull())
    return events.withWatermark(EVENT_TIME, lateness).dropDuplicates(["_digest", EVENT_TIME]).drop("_digest")
