"""The file-backed delays table: upserts replace matching keys only, repeat safely,
replace swaps the whole contents, and rule-breaking rows go to the rejects."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from skyroll.schemas import ROLLUP_SCHEMA, STORED_ROLLUP_SCHEMA
from skyroll.sinks.delay_table import FileDelayTable
from skyroll.sinks.parted_table import PartedTable
from skyroll.sinks.snapshots import SnapshotTable

D1, D2 = dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 2)


def _table(spark):
    t = FileDelayTable(spark, tempfile.mkdtemp(prefix="delays-"))
    stored = [(D1, "CA", 1, 10, 1, 10), (D1, "CA", 2, 20, 2, 20), (D1, None, 5, 5, 5, 5), (D2, "NY", 3, 30, 3, 30)]
    t.load(spark.createDataFrame(stored, STORED_ROLLUP_SCHEMA))
    return t


def _incoming(spark):
    rows = [(D1, "CA", 7, 70, 7, 70), (D1, None, 1, 1, 1, 1), (D2, "TX", 1, None, 1, 1), (D2, "X" * 201, 1, 1, 1, 1),
            (D2, "WA", 2**31, 1, 1, 1)]
    return spark.createDataFrame(rows, ROLLUP_SCHEMA)


def test_upsert_replaces_matching_keys_and_is_repeatable(spark):
    t = _table(spark)
    rejects = t.upsert(_incoming(spark))
    want = {(D1, "CA", 7, 70, 7, 70), (D1, None, 5, 5, 5, 5), (D2, "NY", 3, 30, 3, 30)}
    assert {tuple(r) for r in t.read().collect()} == want
    assert {r.violation for r in rejects.collect()} == {"null_field", "state_too_long", "out_of_range"}
    t.upsert(_incoming(spark))
    assert sorted(map(tuple, t.read().collect()), key=str) == sorted(want, key=str)


def test_replace_swaps_contents(spark):
    t = _table(spark)
    t.replace(_incoming(spark))
    assert {tuple(r) for r in t.read().collect()} == {(D1, "CA", 7, 70, 7, 70)}
    t.replace(_incoming(spark))
    assert t.read().count() == 1


def test_empty_table_reads_empty(spark):
    t = FileDelayTable(spark, tempfile.mkdtemp(prefix="delays-"))
    assert t.read().count() == 0


def test_replaced_snapshots_are_removed_after_their_time(spark):
    path = tempfile.mkdtemp(prefix="snapshots-")
    rows = spark.createDataFrame([(1,)], "n int")
    for keep, left in ((3600, 3), (0, 1)):
        table = SnapshotTable(spark, f"{path}/{keep}", rows.schema, keep_seconds=keep)
        for _ in range(3):
            table.publish(rows)
        assert len([n for n in os.listdir(f"{path}/{keep}") if n.startswith("snapshot-")]) == left
        assert table.read().count() == 1


def test_updates_write_only_the_parts_they_touch(spark):
    path = tempfile.mkdtemp(prefix="parted-")
    rows = spark.range(2000).select(F.col("id").alias("k"), F.lit(0).alias("v"))
    table = PartedTable(spark, path, rows.schema, ["k"], parts=16, keep_seconds=0)
    seen = []

    def latest(stored, fresh):
        return stored.unionByName(fresh).groupBy("part", "k").agg(F.max("v").alias("v"))

    table.update(rows, latest, 0)
    before = table._state()["folders"]
    one = spark.createDataFrame([(7, 5), (None, 1)], "k long, v int")
    for _ in range(2):  # the second time, the batch is a repeated one
        table.update(one, latest, 1, lambda merged: seen.append(merged.count()))
    again = PartedTable(spark, path, rows.schema, ["k"], parts=99)
    assert len(seen) == 1 and seen[0] < 500
    assert len(set(before.values()) - set(again._state()["folders"].values())) <= 2
    found = dict(map(tuple, again.read().collect()))
    assert len(found) == 2001 and found[7] == 5 and found[None] == 1 and found[8] == 0
    again.update(one.limit(0), latest, 2)
    assert again.read().count() == 2001


def test_an_update_of_one_day_leaves_the_parts_of_other_days(spark):
    rows = spark.range(600).select((F.lit(D1) + F.make_interval(days=(F.col("id") % 10).cast("int"))).alias("t"), "id")
    table = PartedTable(spark, tempfile.mkdtemp(prefix="parted-"), rows.schema, ["t", "id"], time="t")

    def distinct(stored, fresh):
        return stored.unionByName(fresh).distinct()

    table.update(rows, distinct, 0)
    before = set(table._state()["folders"].values())
    table.update(rows.where(F.col("t") == F.lit(D2)), distinct, 1)
    assert len(before) == 40 and len(before - set(table._state()["folders"].values())) == 4
    assert table.read().exceptAll(rows).count() == 0 and table.read().count() == 600
