"""A daily rollup that keeps what comes too late for it.

Spark drops rows behind the watermark silently, and which rows depends on how a stream was
cut into batches. This job keeps the watermark itself, as one stored row per batch, and splits
each batch before anything is added up. Everything a batch writes goes to folders of its own,
so a repeated batch replaces its earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skyroll.operators.decode import decode_flight_lines
from skyroll.operators.rollup import rollup_by_state
from skyroll.schemas import EVENT_TIME, ROLLUP_COLUMNS, ROLLUP_SCHEMA
from skyroll.streaming.changes import read_output, write_batch
from skyroll.streaming.pipelines import ROLLUP_LATENESS, rollup_pipeline

SEEN = T.StructType([T.StructField("seen", T.TimestampType())])


def is_late(event_time: str, watermark: str) -> Column:
    """Whether the event's UTC day had closed: its end is at or before the watermark (a null is never late)."""
    day_end = F.date_trunc("day", F.col(event_time)) + F.expr("INTERVAL 1 DAY")
    return F.coalesce(day_end <= F.col(watermark), F.lit(False))


def start_late_event_job(
    messages: DataFrame,
    airports: DataFrame,
    *,
    checkpoint: str,
    out_path: str,
    lateness: str = ROLLUP_LATENESS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Split CSV-topic messages into timely ones, which feed the rollup, and late ones, which are stored.

    A batch's watermark is the latest event time of all earlier batches less `lateness`. Under
    `out_path`, `late` holds the late messages with their position, decoded fields and watermark,
    `rollup` the daily totals of each batch's other events (see `stored_rollup`), and `seen` the
    latest event time up to each batch.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        before = read_output(batch.sparkSession, f"{out_path}/seen/batch={batch_id - 1}", SEEN)
        watermark = before.select(F.col("seen") - F.expr(f"INTERVAL {lateness}")).scalar()
        events = decode_flight_lines(batch).withColumn("watermark", watermark).persist()
        try:
            write_batch(events.where(is_late(EVENT_TIME, "watermark")), batch_id, f"{out_path}/late")
            timely = events.where(~is_late(EVENT_TIME, "watermark"))
            write_batch(rollup_pipeline(timely, airports, lateness=None), batch_id, f"{out_path}/rollup")
            latest = events.select(F.col(EVENT_TIME).alias("seen")).unionByName(before).agg(F.max("seen").alias("seen"))
            write_batch(latest, batch_id, f"{out_path}/seen")
        finally:
            events.unpersist()

    return (
        messages.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "30 seconds"}))
        .start()
    )


def stored_rollup(spark: SparkSession, out_path: str) -> DataFrame:
    """The daily totals per state of all timely events so far."""
    return rollup_by_state(read_output(spark, f"{out_path}/rollup", ROLLUP_SCHEMA)).select(*ROLLUP_COLUMNS)
