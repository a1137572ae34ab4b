"""Topic sources.

A topic is read either live from Kafka (`kafka` options given) or from a capture of it:
Parquet files with the Kafka source's columns (key, value, topic, partition, offset,
timestamp, timestampType). Both give the same DataFrame, batch or streaming, so every
downstream operator is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroll.schemas import MESSAGE_SCHEMA


def read_topic(
    spark: SparkSession,
    *,
    path: str | None = None,
    kafka: dict[str, str] | None = None,
    stream: bool = False,
    starting: str = "earliest",
    max_files_per_trigger: int | None = None,
    file_filter: str | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Messages of a topic as key, value, topic, partition, offset, timestamp, timestampType.

    kafka: options for the Kafka source, e.g. {"kafka.bootstrap.servers": ..., "subscribe": ...};
      headers are not requested. `starting` sets startingOffsets. `min_partitions` lets
      Spark split a topic with few Kafka partitions over more tasks.
    path: a captured topic in Parquet when no broker is used: a folder (streams need a
      folder), optionally narrowed to file names matching `file_filter`.
    """
    if kafka:
        reader = spark.readStream if stream else spark.read
        opts = dict(kafka)
        opts.setdefault("includeHeaders", "false")
        opts.setdefault("startingOffsets", starting)
        if min_partitions:
            opts.setdefault("minPartitions", str(min_partitions))
        return reader.format("kafka").options(**opts).load()
    if path is None:
        raise ValueError("give either kafka options or the path of a captured topic")
    if not stream:
        reader = spark.read.schema(MESSAGE_SCHEMA)
        if file_filter:
            reader = reader.option("pathGlobFilter", file_filter)
        return reader.parquet(path)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def payload_text(messages: DataFrame) -> DataFrame:
    """partition, offset and the message value as UTF-8 text; a null value stays null."""
    return messages.select("partition", "offset", F.col("value").cast("string").alias("value"))
