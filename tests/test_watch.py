"""Streams that keep late rows, watch flights and windows, and the views over longer periods."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from skyroll.operators import activity
from skyroll.operators.disruptions import disruption_periods, disruption_sessions
from skyroll.schemas import EVENT_COLUMNS, EVENT_SCHEMA, MESSAGE_SCHEMA
from skyroll.session import run_dir
from skyroll.streaming.late import start_late_event_job, stored_rollup
from tests import golden

ONCE = {"availableNow": True}


def at(hour: float, day: int = 1) -> dt.datetime:
    return dt.datetime(2015, 1, day) + dt.timedelta(hours=hour)


def events_of(spark, rows):
    """Made-up events from dictionaries of some of their fields."""
    return spark.createDataFrame([tuple(row.get(c) for c in EVENT_COLUMNS) for row in rows], EVENT_SCHEMA)


def run_batches(spark, batches, start):
    """Run a stream of typed events on one checkpoint, one batch after the other; returns what it wrote after each."""
    work = run_dir(spark, "watch")
    found = []
    for i, rows in enumerate(batches):
        events_of(spark, rows).coalesce(1).write.parquet(f"{work}/in/{i}")
        stream = spark.readStream.schema(EVENT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{work}/in")
        start(stream).writeStream.format("parquet").option("path", f"{work}/out").option(
            "checkpointLocation", f"{work}/checkpoint").trigger(**ONCE).start().awaitTermination()
        found.append(sorted(map(tuple, spark.read.parquet(f"{work}/out").collect())))
    return found


def flight(number, kind, event_time, scheduled=10.0, **more):
    return {"airline": "XX", "flightNumber": number, "startAirport": "AAA", "destAirport": "BBB", "infoType": kind, "orderColumn": event_time,
            "scheduledDepartureTime": at(8), "scheduledArrivalTime": at(scheduled), "departureTime": at(8.5), **more}


def state_rows(stream):
    """How many groups a stream keeps in its state after its first batch."""
    work = run_dir(stream.sparkSession, "state")
    query = stream.writeStream.format("parquet").option("path", f"{work}/out").option("checkpointLocation", f"{work}/checkpoint").trigger(**ONCE).start()
    query.awaitTermination()
    return query.recentProgress[0].stateOperators[0].numRowsTotal


def test_repeating_batches_changes_neither_late_rows_nor_totals(spark):
    """The same messages under a new checkpoint replay the same batches into the same folders."""
    out, topic = run_dir(spark, "late"), run_dir(spark, "topic")
    days = [[at(1), at(5)], [at(3, 4), None], [at(2), at(1, 3), at(2, 4)]]
    for i, times in enumerate(days):
        lines = [",".join("" if f.name != "orderColumn" or t is None else str(t) for f in EVENT_SCHEMA.fields) for t in times]
        rows = [(None, bytearray(line.encode()), "t", i, n, at(0), 0) for n, line in enumerate(lines)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{topic}/{i}")
    results = []
    for attempt in range(2):
        messages = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(topic)
        start_late_event_job(messages, golden.airports(spark), checkpoint=f"{out}/{attempt}", out_path=f"{out}/job", trigger=ONCE).awaitTermination()
        late = spark.read.parquet(f"{out}/job/late").select("partition", "offset", "watermark")
        results.append((sorted(map(tuple, late.collect())), sorted(str(r.day) for r in stored_rollup(spark, f"{out}/job").collect())))
    assert results[0] == results[1]
    # the watermark is 3 o'clock on the 3rd, so the 1st and 2nd are closed
    assert results[0] == ([(2, 0, at(3, 3))], ["2015-01-01 00:00:00", "2015-01-03 00:00:00", "2015-01-04 00:00:00"])


def test_disruption_periods_equal_sessions(spark, sf001):
    rng = random.Random(4)
    rows = [flight(n, "A", at(rng.choice([0, 0.5, 1, 1.5, 2.25, 3, 7, 7.5]) + rng.choice([0, 0, 1e-6, 0.1])), 23.0, destAirport=rng.choice("xyz"))
            for n in range(60)]
    for events in (events_of(spark, rows), spark.read.parquet(f"{sf001}/flight_events.parquet")):
        periods, sessions = disruption_periods(events), disruption_sessions(events)
        assert periods.count() > 0
        assert periods.exceptAll(sessions).count() == 0 and sessions.exceptAll(periods).count() == 0


def test_activity_of_any_period_from_stored_days(spark, sf01):
    events = spark.read.parquet(f"{sf01}/flight_events.parquet").where("orderColumn is not null and tailNumber is not null")
    path = f"{run_dir(spark, 'activity')}/days"
    activity.store_activity(activity.daily_activity(events), path)
    one_day = events.where(F.to_date("orderColumn") == "2025-06-10")
    activity.store_activity(activity.daily_activity(one_day), path)  # replaces the day, keeps the others
    summaries = activity.read_activity(spark, path)
    days = [r.day for r in summaries.select("day").orderBy("day").collect()]
    rng = random.Random(1)
    ranges = [tuple(sorted(rng.choices(days, k=2))) for _ in range(25)] + [(days[0], days[-1])]
    found = activity.active_aircraft(summaries, spark.createDataFrame(ranges, "first_day date, last_day date")).collect()
    assert len(found) == len(set(ranges))
    seen = [(r.day, r.tailNumber) for r in events.select(F.to_date("orderColumn").alias("day"), "tailNumber").collect()]
    for row in found:
        inside = [tail for day, tail in seen if row.first_day <= day <= row.last_day]
        assert row.events == len(inside)
        assert abs(row.aircraft - len(set(inside))) <= 0.05 * len(set(inside))
