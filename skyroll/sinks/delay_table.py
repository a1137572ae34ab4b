"""The stored delays table.

Two stores offer the same operations:

- `FileDelayTable`: Parquet snapshots under one folder on shared storage. A write goes
  to a new snapshot folder (the staging copy) and becomes visible only when a small
  pointer file is atomically swapped to name it, so readers see the old or the new
  contents, never a mix, and a failed write leaves the table as it was.
- `JdbcDelayTable`: a database table. Rows are bulk-written by the executors to a
  staging table, then merged (or swapped) into the target in one transaction.

Both check the table's rules first; rows that break them go to the reject output with
the rule they break, and never reach the table. Rejects are written under a label per
write (the streaming jobs use the batch number), so a replayed batch replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyroll.operators.delays import keeps_row_rules, merge_rollup, row_rule_violations
from skyroll.schemas import ROLLUP_COLUMNS, STORED_ROLLUP_SCHEMA
from skyroll.sinks.snapshots import SnapshotTable


class FileDelayTable:
    """Delays table as Parquet snapshots with an atomically swapped pointer file."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._snapshots = SnapshotTable(spark, self.path, STORED_ROLLUP_SCHEMA)

    def read(self) -> DataFrame:
        """The current contents (empty before the first write)."""
        return self._snapshots.read()

    def _write_snapshot(self, rows: DataFrame) -> None:
        self._snapshots.publish(rows)

    def _rejects(self, rows: DataFrame, label: str) -> DataFrame:
        path = f"{self.path}/_rejects/{label}"
        row_rule_violations(rows).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def load(self, rows: DataFrame) -> None:
        """Initialise the table with rows as they are (e.g. migrated from another store)."""
        self._write_snapshot(rows.select(*[rows[c].cast(STORED_ROLLUP_SCHEMA[c].dataType).alias(c) for c in ROLLUP_COLUMNS]))

    def upsert(self, rows: DataFrame, label: str = "upsert") -> DataFrame:
        """Merge rows on (day, state): matching stored rows are replaced, all others kept.

        Returns the rejected rows. Applying the same rows again changes nothing.
        """
        rows = rows.persist()
        try:
            self._write_snapshot(merge_rollup(self.read(), keeps_row_rules(rows)))
            return self._rejects(rows, label)
        finally:
            rows.unpersist()

    def replace(self, rows: DataFrame, label: str = "replace") -> DataFrame:
        """Replace the whole contents with the rows that keep the rules. Returns the rejected rows."""
        rows = rows.persist()
        try:
            self._write_snapshot(keeps_row_rules(rows))
            return self._rejects(rows, label)
        finally:
            rows.unpersist()

    def rejects(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/_rejects/*")


class JdbcDelayTable:
    """Delays table in a database reached over JDBC.

    Executors write rows to `<table>_staging` with Spark's JDBC writer; the merge or swap
    into `<table>` then runs as one transaction on a single connection. Column names are
    quoted as the table declares them.
    """

    def __init__(self, spark: SparkSession, url: str, table: str, properties: dict[str, str],
                 rejects_path: str | None = None):
        self.spark = spark
        self.url = url
        self.table = table
        self.staging = f"{table}_staging"
        self.properties = dict(properties)
        self.rejects_path = rejects_path

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.table, properties=self.properties)

    def _stage(self, rows: DataFrame) -> None:
        rows.select(*ROLLUP_COLUMNS).write.mode("overwrite").jdbc(self.url, self.staging, properties=self.properties)

    def _transaction(self, statements: list[str]) -> None:
        jvm = self.spark._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            for sql in statements:
                stmt.executeUpdate(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def _rejects(self, rows: DataFrame, label: str) -> DataFrame:
        bad = row_rule_violations(rows)
        if self.rejects_path:
            bad.write.mode("overwrite").parquet(f"{self.rejects_path}/{label}")
        return bad

    def upsert(self, rows: DataFrame, label: str = "upsert") -> DataFrame:
        """Stage the rule-keeping rows, then delete matching keys and insert them in one transaction."""
        self._stage(keeps_row_rules(rows))
        t, s = self.table, self.staging
        cols = ", ".join(f'"{c}"' for c in ROLLUP_COLUMNS)
        self._transaction([
            f'DELETE FROM {t} WHERE EXISTS (SELECT 1 FROM {s} WHERE {s}."day" = {t}."day" AND {s}."state" = {t}."state")',
            f"INSERT INTO {t} ({cols}) SELECT {cols} FROM {s}",
        ])
        return self._rejects(rows, label)

    def replace(self, rows: DataFrame, label: str = "replace") -> DataFrame:
        """Stage the rule-keeping rows, then swap the table's contents in one transaction."""
        self._stage(keeps_row_rules(rows))
        cols = ", ".join(f'"{c}"' for c in ROLLUP_COLUMNS)
        self._transaction([f"DELETE FROM {self.table}", f"INSERT INTO {self.table} ({cols}) SELECT {cols} FROM {self.staging}"])
        return self._rejects(rows, label)
