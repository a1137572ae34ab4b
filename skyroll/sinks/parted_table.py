"""A table with one row per key that is updated in place of being rewritten.

Rows are dealt to a fixed number of parts by the hash of their key. An update reads and
writes only the parts that its rows fall into; a small pointer file, swapped atomically,
says which folder holds each part. So what an update writes follows its own rows and not
the size of the table, as long as there are many more parts than keys in an update, or
the updated keys are close together. For the latter, name a time in the key: rows of one day
then share a few parts, and an update of a few days leaves the other parts alone.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyroll.sinks.snapshots import SnapshotTable


#: Parts that the rows of one day share in a table dealt out by time.
DAY_PARTS = 4


class PartedTable(SnapshotTable):
    """`parts` is fixed by the first update; later table objects take it from the stored table.

    `time` names a timestamp in the key by whose days rows are dealt out. All objects of one table need the same.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: list[str], parts: int = 64, keep_seconds: float = 3600,
                 time: str | None = None):
        super().__init__(spark, path, schema, keep_seconds)
        self.key = key
        self.time = time
        self.parts = parts
        self._written: set[str] = set()  # folders of parts that this object wrote and that are current

    def _state(self) -> dict:
        stored = self._current()
        return json.loads(stored) if stored else {"parts": self.parts, "batch": None, "folders": {}}

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in folders])

    def read(self) -> DataFrame:
        """The current contents (empty before the first update)."""
        return self._read_folders(sorted(self._state()["folders"].values()))

    def publish(self, rows: DataFrame) -> None:
        raise NotImplementedError("use update")

    def update(self, rows: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], batch_id: int,
               on_merged: Callable[[DataFrame], None] | None = None) -> None:
        """Merge `rows` into the parts that they fall into.

        merge(stored, rows) gets the stored rows of these parts and the new ones, both with a
        column `part` and dealt out by it, and returns the parts' new rows with `part`; it may
        add columns, which are not stored. on_merged gets that result before the table
        changes. A batch that is repeated after its update was stored does nothing, so
        on_merged sees each batch against the table as it was before it.
        """
        state = self._state()
        if state["batch"] is not None and batch_id <= state["batch"]:
            return
        place = F.xxhash64(*self.key)
        if self.time:
            place = F.coalesce(F.unix_date(F.to_date(self.time)), F.lit(0)) * DAY_PARTS + F.pmod(place, F.lit(DAY_PARTS))
        part = F.pmod(place, F.lit(state["parts"])).cast("int").alias("part")
        rows = rows.select("*", part).persist()
        try:
            touched = [r.part for r in rows.select("part").distinct().collect()]  # at most `parts` numbers
            stored = self._read_folders([state["folders"][str(p)] for p in touched if str(p) in state["folders"]])
            merged = merge(stored.select("*", part).repartition("part"), rows.repartition("part")).persist()
            try:
                if on_merged:
                    on_merged(merged)
                if touched:
                    version = f"version-{uuid.uuid4().hex}"
                    merged.select(*self.schema.fieldNames(), "part").write.partitionBy("part").parquet(f"{self.path}/{version}")
                    self._swap(state, {str(p): f"{version}/part={p}" for p in touched}, batch_id)
            finally:
                merged.unpersist()
        finally:
            rows.unpersist()

    def _swap(self, state: dict, folders: dict[str, str], batch_id: int) -> None:
        replaced = {state["folders"][p] for p in folders if p in state["folders"]}
        self._point_to(json.dumps({"parts": state["parts"], "batch": batch_id, "folders": state["folders"] | folders}))
        now = time.monotonic()
        self._replaced += [(now, folder) for folder in sorted(replaced & self._written)]
        self._written = (self._written - replaced) | set(folders.values())
        while self._replaced and now - self._replaced[0][0] >= self.keep_seconds:
            self._fs.delete(self._Path(f"{self.path}/{self._replaced.pop(0)[1]}"), True)
