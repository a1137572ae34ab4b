"""Hard negatives: rows of another label that score close below an anchor's positives.

A threshold join of all rows with the anchors. Rows are taken in blocks, each indexed by
dimension. A row's last dimensions are left out of the index while their norm is too small
to reach the threshold. Partial scores add up along the index; what the norms of the
remaining dimensions can't lift to the threshold is dropped, the rest is completed exactly.
Thresholds start high and fall, and the index grows, until every window of an anchor has its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyroll.llm.shared_files import file_system
from skyroll.llm.vectors import is_usable, matrix, whole_components
from skyroll.session import run_dir

#: Rows of a block, anchors compared with it at a time, and dimensions added to the index at a time.
BLOCK_ROWS = 1 << 15
ANCHORS = 128
STEP = 8

#: Where thresholds start, as a share of the most a score can be, and what they fall to when windows are not full.
START, FALL = 0.6, 0.85

#: Rounding of the norms, as a share of the most a score can be.
SLACK = 1e-6

FOUND = "anchor_id long, window int, positive_id long, positive_score long, id long, score long"
NO_LIMIT = 1 << 62


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
    key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score close below the positive.

    A score is the inner product with the anchor, with components floor(scale * x). An anchor's
    positives are the `positives` best other rows of its label. A positive's negatives are the
    `negatives` best rows of other labels that score `low` to `high` percent of its score. Equal
    scores come in the order of ids. Fewer are returned where there are no more.

    Rows without id, label (a whole number) or vector, or with a null, infinite or huge component
    (2**26 / scale or more) take no part. Short vectors count as ending in zeros. Each repeated
    row counts, but of anchors with the same id only the one with the smallest label and vector
    is used, and rows with the anchor's id are never its positives. Other columns are ignored.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    usable = is_usable(vector, scale) & F.col(f"`{key}`").isNotNull() & F.col(f"`{label}`").isNotNull()
    columns = [F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"),
               whole_components(vector, scale).alias("whole")]
    rows = vectors.where(usable).select(*columns)
    anchors = vectors.where(usable & is_anchor).select(*columns).groupBy("id").agg(F.min(F.struct("label", "whole")).alias("row"))
    anchors = anchors.select("id", "row.label", "row.whole")

    alone = run_dir(vectors.sparkSession, "anchors")
    anchors.write.mode("append").parquet(alone)
    best = _best(rows.mapInArrow(partial(_matches, alone, positives, None), FOUND), positives)
    best = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))

    paired = run_dir(vectors.sparkSession, "anchors")
    anchors.join(best, anchors["id"] == best["anchor_id"]).drop("anchor_id").write.mode("append").parquet(paired)
    found = _best(rows.mapInArrow(partial(_matches, paired, negatives, (low, high)), FOUND), negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _best(found: DataFrame, most: int) -> DataFrame:
    """The best rows of each window among the best of each block."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


class Block:
    """Some rows, indexed by dimension as far as a threshold needs it."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, whole: np.ndarray):
        self.ids, self.labels = ids, labels
        self.order = np.argsort(-(whole.astype(np.float64) ** 2).sum(0), kind="stable")  # heaviest dimensions first
        self.whole = np.ascontiguousarray(whole[:, self.order])
        self.rest = rest_norms(self.whole)

    def search(
        self, queries: np.ndarray, allowed: np.ndarray, lows: np.ndarray, highs: np.ndarray, want: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pairs of a query and an allowed row with their score: in each of the query's windows at least its best `want`."""
        queries = np.pad(queries, ((0, 0), (0, max(0, len(self.order) - queries.shape[1]))))[:, self.order]
        q_rest = rest_norms(queries)
        most = q_rest[:, 0] * self.rest[:, 0].max(initial=0)
        # the smallest type that holds every sum exactly
        kind = np.float32 if most.max(initial=0) < 1 << 24 else np.float64 if most.max(initial=0) < 1 << 53 else np.int64
        rows, queries = self.whole.astype(kind), queries.astype(kind)
        bottom = lows.min(1).astype(np.float64)
        threshold = np.maximum(np.minimum(START * most, highs.min(1)), bottom)
        scores = np.zeros(allowed.shape, kind)
        depth = np.zeros(len(rows), np.int64)  # index steps that hold a row
        left = np.arange(len(queries))
        while len(left):
            for step in range(self.rest.shape[1] - 1):
                lift = self.rest[:, step] * q_rest[left, 0].max() >= threshold[left].min()
                new = np.flatnonzero((depth == step) & lift)
                at = slice(step * STEP, (step + 1) * STEP)
                if len(new) == len(rows):
                    scores += queries[left, at] @ rows[:, at].T
                elif len(new):
                    scores[:, new] += queries[left, at] @ rows[new, at].T
                depth[new] += 1
            reach = scores + q_rest[left][:, depth] * self.rest[np.arange(len(rows)), depth]
            near, row = np.nonzero(allowed & (reach >= (threshold[left] - SLACK * most[left])[:, None]))
            query = left[near]
            score = scores[near, row]
            for step in range(int(depth[row].min(initial=self.rest.shape[1])), self.rest.shape[1] - 1):
                more = np.flatnonzero(depth[row] <= step)
                at = slice(step * STEP, (step + 1) * STEP)
                score[more] += (queries[query[more], at] * rows[row[more], at]).sum(1)
                ahead = np.maximum(depth[row], step + 1)
                kept = score + q_rest[query, ahead] * self.rest[row, ahead] >= threshold[query] - SLACK * most[query]
                query, row, score = query[kept], row[kept], score[kept]
            kept = score >= threshold[query]
            query, row, score = query[kept], row[kept], score[kept].astype(np.int64)

            full = np.ones(len(bottom), bool)
            for low, high in zip(lows.T, highs.T, strict=True):
                inside = (score >= low[query]) & (score <= high[query])
                full &= (np.bincount(query[inside], minlength=len(full)) >= want) | (threshold <= low) | (low > high)
            done = full[query]
            yield query[done], row[done], score[done]
            still = ~full[left]
            left, scores, allowed = left[still], scores[still], allowed[still]
            threshold = np.where(threshold * FALL > START**4 * most, threshold * FALL, -np.inf)
            threshold = np.maximum(threshold, bottom)


def rest_norms(whole: np.ndarray) -> np.ndarray:
    """The norm of each row's dimensions from each index step on; the last is zero."""
    squares = np.add.reduceat(whole.astype(np.float64) ** 2, np.arange(0, whole.shape[1], STEP), axis=1) if whole.size else np.zeros((len(whole), 0))
    return np.sqrt(np.pad(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], ((0, 0), (0, 1))))


def _matches(
    folder: str, want: int, percent: tuple[int, int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Each block's best rows for the anchors in a folder: of their own label, or below each positive."""
    for table in _blocks(batches):
        block = Block(table["id"].to_numpy(), table["label"].to_numpy(), matrix(table["whole"]))
        for anchors in _anchors(folder):
            ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
            allowed = labels[:, None] == block.labels
            if percent:
                allowed = ~allowed
                counts = anchors["positives"].combine_chunks().value_lengths().to_numpy()
                at = np.arange(counts.max()) < counts[:, None]
                known = anchors["positives"].combine_chunks().flatten()
                positive, scores = np.zeros(at.shape, np.int64), np.full(at.shape, -1)
                positive[at], scores[at] = known.field("id").to_numpy(), known.field("score").to_numpy()
                # exactly: low * positive <= 100 * negative <= high * positive; no score fits below zero
                lows, highs = -(-percent[0] * scores // 100), percent[1] * scores // 100
            else:
                allowed &= ids[:, None] != block.ids
                positive = scores = np.zeros((len(ids), 1), np.int64)
                lows, highs = scores - NO_LIMIT, scores + NO_LIMIT
            for query, row, score in block.search(matrix(anchors["whole"]), allowed, lows, highs, want):
                order = np.lexsort((block.ids[row], -score, query))
                query, row, score = query[order], row[order], score[order]
                for window in range(lows.shape[1]):
                    inside = np.flatnonzero((score >= lows[query, window]) & (score <= highs[query, window]))
                    owner = query[inside]
                    first = inside[np.arange(len(owner)) - np.searchsorted(owner, owner) < want]
                    owner = query[first]
                    yield pa.RecordBatch.from_pydict({
                        "anchor_id": ids[owner], "window": np.full(len(owner), window, np.int32), "positive_id": positive[owner, window],
                        "positive_score": scores[owner, window], "id": block.ids[row[first]], "score": score[first],
                    })


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    some: list[pa.RecordBatch] = []
    for batch in batches:
        some.append(batch)
        if sum(b.num_rows for b in some) >= BLOCK_ROWS:
            yield pa.Table.from_batches(some)
            some = []
    if sum(b.num_rows for b in some):
        yield pa.Table.from_batches(some)


def _anchors(folder: str) -> Iterator[pa.Table]:
    """The anchors in a folder's files, ANCHORS at a time."""
    store, name = file_system(folder)
    for info in sorted(store.get_file_info(fs.FileSelector(name)), key=lambda x: x.path):
        if info.path.endswith(".parquet"):
            with store.open_input_file(info.path) as file:
                for batch in pq.ParquetFile(file).iter_batches(ANCHORS):
                    yield pa.Table.from_batches([batch])
