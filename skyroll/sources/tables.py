"""Named Parquet tables in a folder: `<folder>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Inputs that arrive in this many partitions are never dealt out again.
SPREAD_PARTITIONS = 16


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str, spread_rows: bool = False) -> DataFrame:
    """Read one named table; Catalyst prunes columns and pushes filters into the scan.

    spread_rows: for row-heavy work (decoding, hashing), deal out an input that arrives in
    few partitions; see `spread`.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    return spread(df) if spread_rows else df


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin a thin input over `partitions`, at most SPREAD_PARTITIONS unless stated.

    A small file with one row group is read by a single task; CPU-heavy per-row work
    after it would then use one core. Inputs that already arrive in enough partitions are
    returned unchanged, so what is shuffled stays small however large the cluster is.
    """
    target = partitions or min(df.sparkSession.sparkContext.defaultParallelism, SPREAD_PARTITIONS)
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A named table's files as a streaming source (new files are picked up as they land)."""
    folder, name_filter = stream_files(spark, tables_dir, name)
    reader = spark.readStream.schema(schema)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_files(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """The folder to stream a named table from, and the file name to look for if it is one file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return table_path(tables_dir, name), None
    return tables_dir, f"{name}.parquet"
