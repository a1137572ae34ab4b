"""A table kept as Parquet snapshots on shared storage, swapped atomically.

Each write goes to a new snapshot folder and becomes visible only when a small pointer
file is renamed over the old one, so readers see the old or the new contents, never a
mix, and a failed write leaves the table as it was. Suits small tables that are
rewritten whole on every change (the delays table, the current airport records).

A snapshot that was replaced stays for `keep_seconds`, so that readers who started on it can
finish; then the table object that wrote it removes it.

The swap is an atomic rename on HDFS and local or network file systems. On object
stores, where rename is a copy, use a table format with atomic commits instead.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SnapshotTable:
    POINTER = "_CURRENT"

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keep_seconds: float = 3600):
        self.spark = spark
        self.keep_seconds = keep_seconds
        self._own: str | None = None  # the current snapshot, if written here
        self._replaced: list[tuple[float, str]] = []  # own earlier snapshots, and when they were replaced
        self.path = path.rstrip("/")
        self.schema = schema
        self._Path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _current(self) -> str | None:
        p = self._Path(f"{self.path}/{self.POINTER}")
        if not self._fs.exists(p):
            return None
        stream = self._fs.open(p)
        try:
            jio = self.spark._jvm.java.io
            return jio.BufferedReader(jio.InputStreamReader(stream, "UTF-8")).readLine()
        finally:
            stream.close()

    def _point_to(self, snapshot: str) -> None:
        tmp = self._Path(f"{self.path}/.{self.POINTER}-{uuid.uuid4().hex}")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(snapshot.encode("utf-8")))
        finally:
            out.close()
        # A plain rename onto an existing file fails on HDFS; FileContext can overwrite atomically.
        hadoop_fs = self.spark._jvm.org.apache.hadoop.fs
        fc = hadoop_fs.FileContext.getFileContext(self._fs.getUri(), self.spark._jsc.hadoopConfiguration())
        overwrite = self.spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
        overwrite[0] = hadoop_fs.Options.Rename.OVERWRITE
        fc.rename(tmp, self._Path(f"{self.path}/{self.POINTER}"), overwrite)

    def read(self) -> DataFrame:
        """The current contents (empty before the first write)."""
        snap = self._current()
        if snap is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{snap}")

    def publish(self, rows: DataFrame) -> None:
        """Write rows (in the table's column order) as the new contents."""
        snap = f"snapshot-{uuid.uuid4().hex}"
        rows.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(f"{self.path}/{snap}")
        self._point_to(snap)
        now = time.monotonic()
        if self._own:
            self._replaced.append((now, self._own))
        self._own = snap
        while self._replaced and now - self._replaced[0][0] >= self.keep_seconds:
            self._fs.delete(self._Path(f"{self.path}/{self._replaced.pop(0)[1]}"), True)
