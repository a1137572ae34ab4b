"""Streaming jobs: start functions returning running StreamingQuery handles.

Triggers default to the production cadence (30 seconds, or 1 minute for the snapshot
sink); pass `trigger={"availableNow": True}` to process what is there and stop.
Checkpoints are per query and per sink mode, so the upsert and snapshot variants of the
rollup never share state.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skyroll.functions.text import java_string_hash
from skyroll.operators.alerts import alert_messages
from skyroll.operators.airports import latest_by_position
from skyroll.operators.decode import decode_airport_json, decode_flight_json, decode_flight_lines
from skyroll.operators.enrich import enrich_origin
from skyroll.operators.flight_status import CHANGE_COLUMNS, EVENT_STATUS_COLUMNS, event_statuses, flight_statuses, merged_statuses
from skyroll.operators.quality import json_quarantine_reason, line_quarantine_reason
from skyroll.schemas import EVENT_COLUMNS
from skyroll.sinks.topics import topic_stream_writer
from skyroll.sources.files import event_file_lines, numbered_lines
from skyroll.streaming.changes import read_output, write_batch
from skyroll.streaming.pipelines import ALERT_LATENESS, ROLLUP_LATENESS, alert_pipeline, rollup_pipeline

ROLLUP_TRIGGER = {"processingTime": "30 seconds"}
SNAPSHOT_TRIGGER = {"processingTime": "1 minute"}
ALERT_TRIGGER = {"processingTime": "30 seconds"}

# How each sink mode of the rollup writes to the delays table, and its output mode.
SINK_MODES = {"upsert": "update", "replace": "complete"}


def start_with_state_partitions(writer, spark: SparkSession, partitions: int | None) -> StreamingQuery:
    """Start a query whose stateful operators use `partitions` partitions.

    A new checkpoint fixes the state partitioning from spark.sql.shuffle.partitions at the
    query's first start (later restarts keep it). The rollup's state is one row per day
    and state, and the alerts' state a few windows per destination, so they need far
    fewer partitions than the input's shuffles; the setting is pinned only while the
    query starts, since the running query works on its own copy of the session settings.
    """
    if partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def _show(batch: DataFrame, batch_id: int, title: str, rows: int | None = None) -> None:
    """Print a batch's number of rows and all of them, or the first `rows`."""
    print(f"-------------------------------------------\n{title}: batch {batch_id}, {batch.count()} rows\n"
          "-------------------------------------------")
    print(" | ".join(batch.columns))
    shown = batch if rows is None else batch.limit(rows)
    # one partition at a time, so the driver never holds the whole batch
    for row in shown.select(*[F.col(f"`{c}`").cast("string") for c in batch.columns]).toLocalIterator():
        print(" | ".join("NULL" if value is None else value for value in row))


def start_daily_delay_job(
    events: DataFrame,
    airports: DataFrame,
    table,
    *,
    checkpoint: str,
    mode: str = "upsert",
    lateness: str = ROLLUP_LATENESS,
    trigger: dict | None = None,
    console: bool = True,
    changes_path: str | None = None,
    query_name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Stream typed events into the daily per-state rollup and keep the delays table current.

    mode "upsert": update output; every trigger merges the changed groups into the table on
    (day, state). mode "replace": complete output; every trigger replaces the table's
    contents with the whole rollup in one transaction. Rows that break the table rules go
    to the table's reject output. All changed rows are printed untruncated when `console` is
    set, and logged per batch under `changes_path` when given.
    """
    if mode not in SINK_MODES:
        raise ValueError(f"mode must be one of {sorted(SINK_MODES)}, not {mode!r}")
    rollup = rollup_pipeline(events, airports, lateness)
    if trigger is None:
        trigger = ROLLUP_TRIGGER if mode == "upsert" else SNAPSHOT_TRIGGER

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if mode == "upsert" and batch.isEmpty():
                return
            if console:
                _show(batch, batch_id, "daily delays")
            if changes_path:
                write_batch(batch, batch_id, changes_path)
            if mode == "upsert":
                table.upsert(batch, label=f"batch-{batch_id}")
            else:
                table.replace(batch, label=f"batch-{batch_id}")
        finally:
            batch.unpersist()

    writer = (
        rollup.writeStream.outputMode(SINK_MODES[mode])
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return start_with_state_partitions(writer, events.sparkSession, state_partitions)


def start_rollup_stream(
    events: DataFrame,
    airports: DataFrame,
    *,
    checkpoint: str,
    output_mode: str,
    log_path: str,
    lateness: str | None = ROLLUP_LATENESS,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """The daily rollup as a stream in the given output mode, each batch's output logged.

    update: changed groups as running totals; complete: every group each trigger;
    append: each (day, state) once, when the watermark passes the day's end.
    """
    rollup = rollup_pipeline(events, airports, lateness)
    writer = (
        rollup.writeStream.outputMode(output_mode)
        .foreachBatch(lambda b, i: write_batch(b, i, log_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or ROLLUP_TRIGGER))
    )
    return start_with_state_partitions(writer, events.sparkSession, state_partitions)


def start_surge_alert_job(
    events: DataFrame,
    airports: DataFrame,
    *,
    checkpoint: str,
    band_minutes: int,
    min_count: int,
    lateness: str = ALERT_LATENESS,
    kafka: dict[str, str] | None = None,
    path: str | None = None,
    trigger: dict | None = None,
    as_messages: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Stream arrivals into sliding-window surge alerts and publish each closed window once.

    Append output: a window is emitted when the watermark (latest event time minus
    `lateness`) passes its end. Messages go to Kafka (acks from all replicas) or, without
    broker options, to Parquet files at `path`; `as_messages=False` writes the alert rows.
    """
    alerts = alert_pipeline(events, airports, band_minutes, min_count, lateness)
    out = alert_messages(alerts) if as_messages else alerts
    writer = topic_stream_writer(out, checkpoint=checkpoint, kafka=kafka, path=path)
    writer = writer.outputMode("append").trigger(**(trigger or ALERT_TRIGGER))
    return start_with_state_partitions(writer, events.sparkSession, state_partitions)


def start_json_event_monitor(
    messages: DataFrame,
    *,
    checkpoint: str,
    capture_path: str | None = None,
    quarantine_path: str | None = None,
    console: bool = True,
    console_rows: int = 20,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Decode JSON event messages and print each batch; optionally capture rows and quarantine.

    Of each batch, the number of rows and the first `console_rows` of them are printed.

    Messages that cannot feed event-time jobs (not an object, no event time, no kind) are
    written with their reason and raw value to `quarantine_path` when given.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            decoded = decode_flight_json(batch, keep=())
            if console:
                _show(decoded, batch_id, "flight events", console_rows)
            if capture_path:
                write_batch(decoded, batch_id, capture_path)
            if quarantine_path:
                text = F.col("value").cast("string")
                bad = batch.select("partition", "offset", json_quarantine_reason(text).alias("reason"), text.alias("value"))
                write_batch(bad.where(F.col("reason").isNotNull()), batch_id, quarantine_path)
        finally:
            batch.unpersist()

    return (
        messages.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or ALERT_TRIGGER))
        .start()
    )


# Landing progress: per topic partition, the highest offset landed before the last batch
# that touched it, and that batch (run and number) with the highest offset it landed.
POSITION_SCHEMA = "topic string, partition int, offset long"


def start_landing_job(
    spark: SparkSession,
    messages: DataFrame,
    *,
    checkpoint: str,
    table_path: str,
    quarantine_path: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Land the CSV topic as a typed event table keyed by (topic, partition, offset).

    Lines that are empty, the header, or shorter than 25 items go to the quarantine
    table with their position and reason. A message whose position is in either table was
    landed before and is skipped, whatever the order in which its file arrived, so landing
    the same topic again under another checkpoint adds nothing twice. What a batch's own
    earlier attempt wrote does not count, as the repeated batch replaces it. Output folders
    are keyed by the checkpoint and the batch number; other runs keep theirs.
    """
    run = run_key(checkpoint)
    tables = (table_path, quarantine_path)
    table_path, quarantine_path = f"{table_path}/run={run}", f"{quarantine_path}/run={run}"

    def handle(batch: DataFrame, batch_id: int) -> None:
        keys = ["topic", "partition", "offset"]
        low, high = batch.agg(F.min("offset"), F.max("offset")).first()
        fresh = batch
        for path in tables:
            landed = read_output(spark, path, T.StructType.fromDDL(POSITION_SCHEMA))
            if "run" in landed.columns:
                landed = landed.where((F.col("run") != run) | (F.col("batch") < batch_id))
            fresh = fresh.join(landed.where(F.col("offset").between(low, high)).select(*keys), keys, "left_anti")
        text = F.col("value").cast("string")
        fresh = fresh.withColumn("_reason", line_quarantine_reason(text)).persist()
        try:
            good = decode_flight_lines(fresh.where(F.col("_reason").isNull()), keep=("topic", "partition", "offset"))
            write_batch(good, batch_id, table_path)
            bad = fresh.where(F.col("_reason").isNotNull()).select(
                "topic", "partition", "offset", F.col("_reason").alias("reason"), text.alias("value")
            )
            write_batch(bad, batch_id, quarantine_path)
        finally:
            fresh.unpersist()

    return (
        messages.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or ALERT_TRIGGER))
        .start()
    )


def run_key(checkpoint: str) -> str:
    """A stable name for one streaming query: the same for every restart on its checkpoint."""
    return "q" + hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]


def start_file_ingest(
    lines: DataFrame,
    *,
    checkpoint: str,
    header_lines: int = 1,
    log_path: str | None = None,
    kafka: dict[str, str] | None = None,
    path: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish landed event-file lines (from sources.files.stream_event_file_dir) as keyed messages.

    The first `header_lines` lines of each file are dropped. key = Java text hash of the
    line; value = the line. Each batch's rows are also logged with their batch number when
    `log_path` is given, at the same time as they are published: with one small file per
    batch, most of the time goes into starting and committing writes.
    """
    def publish(msgs: DataFrame, batch_id: int) -> None:
        if kafka:
            opts = dict(kafka)
            opts.setdefault("kafka.acks", "all")
            msgs.write.format("kafka").options(**opts).save()
        elif path:
            write_batch(msgs, batch_id, path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = event_file_lines(numbered_lines(batch), header_lines)
        batch = rows.select("file_path", "line_no", java_string_hash(F.col("value")).alias("key"), "value").persist()
        try:
            with ThreadPoolExecutor(1) as pool:
                inherit = inheritable_thread_target(batch.sparkSession)
                logged = pool.submit(inherit(write_batch), batch, batch_id, log_path) if log_path else None
                publish(batch.select("key", "value"), batch_id)
                if logged:
                    logged.result()
        finally:
            batch.unpersist()

    return (
        lines.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def decoded_event_stream(messages: DataFrame) -> DataFrame:
    """Typed events from CSV-topic messages, in the 25-field layout."""
    return decode_flight_lines(messages, keep=()).select(*EVENT_COLUMNS)


def start_airport_table_job(
    messages: DataFrame,
    table,
    *,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the latest airport record per code from the airport topic in a snapshot table.

    Each batch's records are reduced to the latest per code and merged with the table's
    current contents by the same rule (timestamp, then partition, then offset), and the
    result is published atomically. Replaying a batch gives the same table. `table` is a
    sinks.snapshots.SnapshotTable with schemas.AIRPORT_RECORD_SCHEMA.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = latest_by_position(decode_airport_json(batch))
        table.publish(latest_by_position(table.read().unionByName(fresh)))

    return (
        messages.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or ALERT_TRIGGER))
        .start()
    )


def start_flight_status_job(
    events: DataFrame,
    table,
    *,
    checkpoint: str,
    changes_path: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep one row per flight with its current status in a stored table.

    Each batch is reduced to its flights, and only the parts of the table that hold them are
    written again; a repeated batch changes nothing. `table` is a sinks.parted_table.PartedTable
    with operators.flight_status.STATUS_SCHEMA and FLIGHT_KEY. With `changes_path`, the rows
    that a batch added or altered are logged there with their earlier status and with
    `delivered`, the latest message time of the batch; events then need a column `timestamp`.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        def log_changes(merged: DataFrame) -> None:
            delivered = events.agg(F.max("timestamp").alias("t")).first().t
            changed = merged.where("changed").select(*CHANGE_COLUMNS)
            write_batch(changed.withColumn("delivered", F.lit(delivered).cast("timestamp")), batch_id, changes_path)

        # with a log, the batch is read twice, but its messages are decoded once
        events = batch.select(*EVENT_STATUS_COLUMNS, "timestamp").persist() if changes_path else batch
        try:
            table.update(flight_statuses(event_statuses(events)), merged_statuses, batch_id, log_changes if changes_path else None)
        finally:
            events.unpersist()

    return (
        events.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or ALERT_TRIGGER))
        .start()
    )


def start_origin_enrichment(
    events: DataFrame,
    table,
    *,
    checkpoint: str,
    out_path: str,
    trigger: dict | None = None,
    columns: tuple[str, ...] = ("airportID", "name", "city", "state"),
) -> StreamingQuery:
    """Enrich a stream of events with the current airport record of their origin.

    Airports carry no event time, so a stream-stream join cannot be bounded; instead
    every batch joins against the airport table's snapshot at that moment (kept current
    by start_airport_table_job). Events without a record keep null airport columns.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(enrich_origin(batch, table.read(), columns), batch_id, out_path)

    return (
        events.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or ALERT_TRIGGER))
        .start()
    )


def start_payload_capture(
    messages: DataFrame,
    *,
    checkpoint: str,
    out_path: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep each message's position and its value as text, batch by batch (the raw feed)."""
    from skyroll.sources.topics import payload_text

    return (
        messages.writeStream.foreachBatch(lambda b, i: write_batch(payload_text(b), i, out_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or ALERT_TRIGGER))
        .start()
    )
