"""Logs of what a streaming query emitted, one folder per micro-batch.

Writing each batch to its own `batch=<id>` folder with overwrite makes a replayed batch
(after a failure between the write and the checkpoint commit) replace its earlier
output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows to `<path>/batch=<id>`, replacing an earlier attempt."""
    batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_log(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All logged rows, with their `batch` number.

    With `schema` (the logged rows' columns), a log that was never written (a stream with
    no input yet) reads as empty instead of failing.
    """
    if schema is not None and not _exists(spark, path):
        return spark.createDataFrame([], StructType(schema.fields + [StructField("batch", LongType(), True)]))
    return spark.read.parquet(path)


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A sink folder's rows, or an empty frame of `schema` when nothing was written yet."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def last_per_key(log: DataFrame, key: list[str]) -> DataFrame:
    """The last emitted row per key (greatest batch), as update-mode readers keep it."""
    cols = [c for c in log.columns if c not in key and c != "batch"]
    latest = F.max(F.struct(F.col("batch"), *[F.col(c) for c in cols])).alias("_r")
    return log.groupBy(*key).agg(latest).select(*key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def last_snapshot(log: DataFrame) -> DataFrame:
    """The rows of the last logged batch (complete-mode output)."""
    last = log.agg(F.max("batch").alias("_b"))
    return log.join(F.broadcast(last), F.col("batch") == F.col("_b"), "left_semi").drop("batch")
