"""Streaming jobs: the stream equals the batch query, late data is handled per output
mode, and a restart on the same checkpoint neither loses nor repeats input."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import threading

from pyspark.sql import functions as F

from skyroll.operators.decode import decode_flight_lines
from skyroll.plans import feeds
from skyroll.schemas import EVENT_COLUMNS, EVENT_SCHEMA, ROLLUP_COLUMNS, ROLLUP_KEY
from skyroll.streaming import jobs
from skyroll.streaming.changes import last_per_key, last_snapshot, read_log
from skyroll.streaming.jobs import start_rollup_stream
from skyroll.streaming.pipelines import alert_pipeline
from tests import golden

ONCE = {"availableNow": True}


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _decoded_messages(spark, tables_dir):
    return decode_flight_lines(spark.read.parquet(f"{tables_dir}/flight_messages.parquet"), keep=()).select(*EVENT_COLUMNS)


def _one_event(spark, when: dt.datetime):
    rec = {f.name: None for f in EVENT_SCHEMA.fields}
    rec.update(startAirport="AAA", destAirport="AAA", infoType="D", orderColumn=when,
               scheduledDepartureTime=when, departureTime=when)
    return spark.createDataFrame([tuple(rec[f.name] for f in EVENT_SCHEMA.fields)], EVENT_SCHEMA)


def _late_sequence(spark, output_mode):
    """One file per run on one checkpoint: Jan 1, Jan 5, Jan 5 again, then a late Jan 1."""
    work = tempfile.mkdtemp(prefix="late-")
    src = os.path.join(work, "in")
    airports = golden.airports(spark)
    times = [dt.datetime(2015, 1, 1, 10), dt.datetime(2015, 1, 5, 10), dt.datetime(2015, 1, 5, 11), dt.datetime(2015, 1, 1, 11)]
    for i, t in enumerate(times):
        _one_event(spark, t).coalesce(1).write.parquet(os.path.join(src, f"f{i}"))
        stream = spark.readStream.schema(EVENT_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
        q = start_rollup_stream(stream, airports, checkpoint=f"{work}/ck", output_mode=output_mode,
                                log_path=f"{work}/log", trigger=ONCE)
        q.awaitTermination()
    return read_log(spark, f"{work}/log")


def _counts(df):
    return {(r.day.day, r.departure_count) for r in df.collect()}


def test_late_row_per_output_mode(spark):
    update = last_per_key(_late_sequence(spark, "update"), ROLLUP_KEY)
    assert _counts(update) == {(1, 1), (5, 2)}
    complete = last_snapshot(_late_sequence(spark, "complete"))
    assert _counts(complete) == {(1, 2), (5, 2)}
    append = _late_sequence(spark, "append")
    assert _counts(append) == {(1, 1)}


def test_restart_resumes_without_double_counting(spark):
    work = tempfile.mkdtemp(prefix="resume-")
    src = os.path.join(work, "in")
    events = golden.events(spark).where(F.col("orderColumn").isNotNull())
    first = events.where(F.col("orderColumn") < F.lit(dt.datetime(2015, 1, 2)))
    second = events.where(F.col("orderColumn") >= F.lit(dt.datetime(2015, 1, 2)))
    airports = golden.airports(spark)
    for i, part in enumerate([first, second]):
        part.coalesce(1).write.parquet(os.path.join(src, f"h{i}"))
        stream = spark.readStream.schema(EVENT_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
        start_rollup_stream(stream, airports, checkpoint=f"{work}/ck", output_mode="update",
                            log_path=f"{work}/log", trigger=ONCE).awaitTermination()
    result = last_per_key(read_log(spark, f"{work}/log"), ROLLUP_KEY).select(*ROLLUP_COLUMNS)
    assert {tuple(r) for r in result.collect()} == golden.ROLLUP


def test_origin_enrichment_against_airport_topic_table(spark, sf001):
    from skyroll.plans import dimension
    from skyroll.schemas import AIRPORT_RECORD_SCHEMA, MESSAGE_SCHEMA
    from skyroll.sinks.snapshots import SnapshotTable
    from skyroll.sources.tables import table_stream
    from skyroll.streaming.jobs import start_airport_table_job, start_origin_enrichment

    work = tempfile.mkdtemp(prefix="origin-")
    table = SnapshotTable(spark, f"{work}/airports", AIRPORT_RECORD_SCHEMA)
    updates = table_stream(spark, sf001, "airport_updates", MESSAGE_SCHEMA, max_files_per_trigger=1)
    start_airport_table_job(updates, table, checkpoint=f"{work}/ck-airports", trigger=ONCE).awaitTermination()
    latest = table.read().select(*dimension.latest_airport_records(spark, sf001).columns[:-1])
    assert _same(latest, dimension.latest_airport_records(spark, sf001).drop("updated_at"))
    events = table_stream(spark, sf001, "flight_events", EVENT_SCHEMA).select(
        "airline", "flightNumber", "tailNumber", "startAirport", "destAirport", "orderColumn", "infoType")
    start_origin_enrichment(events, table, checkpoint=f"{work}/ck-events", out_path=f"{work}/enriched",
                            trigger=ONCE).awaitTermination()
    got = read_log(spark, f"{work}/enriched").drop("batch")
    assert _same(got, dimension.enrich_origin_airport(spark, sf001))


def test_json_monitor_quarantine_matches_batch(spark, sf001):
    from skyroll.schemas import MESSAGE_SCHEMA
    from skyroll.sources.tables import table_stream
    from skyroll.streaming.jobs import start_json_event_monitor

    work = tempfile.mkdtemp(prefix="monitor-")
    messages = table_stream(spark, sf001, "flight_json", MESSAGE_SCHEMA)
    start_json_event_monitor(messages, checkpoint=f"{work}/ck", capture_path=f"{work}/events",
                             quarantine_path=f"{work}/quarantine", console=False, trigger=ONCE).awaitTermination()
    quarantined = read_log(spark, f"{work}/quarantine").select("partition", "offset", "reason")
    assert _same(quarantined, feeds.json_event_quarantine(spark, sf001))


def test_departures_close_alert_windows(spark):
    """Two made-up arrivals are due as soon as a later departure has passed."""
    work = tempfile.mkdtemp(prefix="closing-")
    noon = dt.datetime(2015, 1, 1, 12)
    rows = []
    for kind, when in (("A", noon), ("A", noon), ("D", noon + dt.timedelta(hours=2))):
        rec = {f.name: None for f in EVENT_SCHEMA.fields}
        rec.update(startAirport="AAA", destAirport="AAA", infoType=kind, orderColumn=when, flightNumber=1,
                   scheduledArrivalTime=when + dt.timedelta(minutes=45))
        rows.append(tuple(rec[f.name] for f in EVENT_SCHEMA.fields))
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    events.coalesce(1).write.parquet(f"{work}/in")
    stream = alert_pipeline(spark.readStream.schema(EVENT_SCHEMA).parquet(f"{work}/in"), golden.airports(spark), 60, 1)
    stream.writeStream.format("parquet").option("checkpointLocation", f"{work}/ck").trigger(**ONCE).start(f"{work}/out").awaitTermination()
    expected = alert_pipeline(events, golden.airports(spark), 60, 1, lateness=None)
    assert expected.count() > 0
    assert spark.read.parquet(f"{work}/out").count() == expected.count()


def test_flight_status_ignores_order_and_repeats(spark, sf001):
    from skyroll.operators.flight_status import event_statuses, flight_statuses

    rows = event_statuses(spark.read.parquet(f"{sf001}/flight_events.parquet"))
    early, late = rows.where("flightNumber % 2 = 0 or status = 'arrived'"), rows.where("status <> 'cancelled'")
    whole = flight_statuses(rows)
    merged = flight_statuses(flight_statuses(late).unionByName(flight_statuses(rows)).unionByName(flight_statuses(early)))
    assert whole.count() > 0
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0
