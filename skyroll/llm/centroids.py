"""Clusters of embedding vectors around centroids, with most centroids ruled out by bounds.

A vector's distances to a few fixed pivots make it the apex of a simplex over them. Apexes
are worked out once and stored with the vectors. The distance of two apexes is never more
than that of the vectors; with one apex mirrored at the pivots' plane it is never less.
Only centroids whose lower bound is within the least upper bound are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroll.llm.vectors import is_usable, matrix, whole_components
from skyroll.session import run_dir

#: Vectors compared at a time.
BATCH = 4096

#: Rounding of the bounds, as a share of the squared distances to the first pivot.
SLACK = 1e-5

CLUSTERS = "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<int>, centroid_sha256 string"


def centroid_clusters(
    vectors: DataFrame, clusters: int, rounds: int, length: int, seed: int = 0, pivots: int = 56,
    key: str = "vec_id", vector: str = "embedding", scale: int = 256,
) -> DataFrame:
    """The cluster of each vector after `rounds` rounds of moving centroids to their vectors' mean.

    Components count as floor(scale * x). The first centroids are the vectors with the smallest
    sha256 of `seed:id`, and the first `pivots` of these are the pivots: the more there are, the
    fewer centroids are left to compare, and the longer the stored apexes. Each round assigns every vector to its nearest centroid (of equally near
    ones the first) and moves centroids to the floor of the mean; those without vectors stay.

    Vectors that are null, not `length` long or have a null, infinite or huge component (2**26 / scale
    or more) are left out. Each repeated row counts, as do rows without an id. With fewer vectors than `clusters` each
    starts one; without vectors the result is empty. Other columns are ignored.

    Returns id, cluster, distance (squared), cluster_inertia and inertia (sums of distances over
    the cluster and over all), centroid and centroid_sha256 (of its comma-joined components).
    """
    spark = vectors.sparkSession
    kept = vectors.where(is_usable(vector, scale) & (F.size(F.col(f"`{vector}`")) == length))
    rows = kept.select(F.col(f"`{key}`").cast("long").alias("id"), whole_components(vector, scale).alias("whole"))
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(by_hash, "id", "whole").limit(max(clusters, pivots)).collect()
    drawn = np.array([row.whole for row in first], np.int64).reshape(-1, length)
    centroids, simplex = drawn[:clusters].copy(), Simplex(drawn[:pivots])

    folder = run_dir(spark, "vectors")
    rows.mapInArrow(partial(_with_apexes, simplex), "id long, whole array<int>, apex array<float>").write.mode("append").parquet(folder)
    stored = spark.read.schema("id long, whole array<int>, apex array<float>").parquet(folder)
    for _ in range(rounds):
        for cluster, n, _, sums in _totals(stored, simplex, centroids):
            centroids[cluster] = [total // n for total in sums]
    inertias = {cluster: distance for cluster, _, distance, _ in _totals(stored, simplex, centroids)}
    return stored.mapInArrow(partial(_assigned, simplex, centroids, inertias), CLUSTERS)


class Simplex:
    """Pivots as the corners of a simplex, each with as many coordinates as corners before it."""

    def __init__(self, points: np.ndarray):
        self.pivots = points[:1].astype(np.float64)
        self.corners = np.zeros((len(self.pivots), 0))
        for point in points[1:].astype(np.float64):
            apex = self.apexes(point[None])
            if apex[0, -1] ** 2 > 1e-4 * (apex**2).sum():  # else it lies in the plane of those before it
                self.pivots = np.vstack([self.pivots, point])
                self.corners = np.vstack([np.pad(self.corners, ((0, 0), (0, 1))), apex])

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Coordinates in the pivots' plane and height over it, from the distances to the pivots."""
        points = points.astype(np.float64)
        squares = (points**2).sum(1)[:, None] + (self.pivots**2).sum(1) - 2 * points @ self.pivots.T
        sides = ((self.corners[1:] ** 2).sum(1) + squares[:, :1] - squares[:, 1:]) / 2
        flat = np.linalg.solve(self.corners[1:], sides.T).T if len(self.corners) > 1 else sides
        height = np.sqrt(np.maximum(squares[:, 0] - (flat**2).sum(1), 0))
        return np.column_stack([flat, height])


def nearest(whole: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tips: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and its squared distance, exactly; tips: the centroids' apexes."""
    sizes = (apexes**2).sum(1)[:, None] + (tips**2).sum(1)
    lower = sizes - 2 * apexes @ tips.T
    upper = lower + 4 * apexes[:, -1:] * tips[:, -1]
    slack = SLACK * sizes
    row, centroid = np.nonzero(lower - slack <= (upper + slack).min(1)[:, None])
    distance = ((whole[row].astype(np.int64) - centroids[centroid]) ** 2).sum(1)
    starts = np.searchsorted(row, np.arange(len(whole)))
    least = np.minimum.reduceat(distance, starts)
    at = np.flatnonzero(distance == least[row])
    return centroid[at[np.searchsorted(row[at], np.arange(len(whole)))]], least


def _with_apexes(simplex: Simplex, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            apexes = simplex.apexes(matrix(batch.column("whole"))).astype(np.float32)
            ends = np.arange(len(apexes) + 1, dtype=np.int32) * apexes.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(ends, apexes.ravel())], names=["id", "whole", "apex"]
            )


def _nearest_of(simplex: Simplex, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]):
    tips = simplex.apexes(centroids) if len(centroids) else centroids
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH):
            some = batch.slice(at, BATCH)
            whole = matrix(some.column("whole"))
            yield some, whole, *nearest(whole, matrix(some.column("apex")).astype(np.float64), centroids, tips)


def _totals(stored: DataFrame, simplex: Simplex, centroids: np.ndarray) -> list[tuple[int, int, int, list[int]]]:
    """Per centroid with vectors: its number, how many they are, and the sums of distances and of each component."""
    length = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(centroids), np.int64)
        distances = np.zeros(len(centroids), np.int64)
        sums = np.zeros((len(centroids), length), np.int64)
        for _, whole, cluster, distance in _nearest_of(simplex, centroids, batches):
            order = np.argsort(cluster, kind="stable")
            found, first = np.unique(cluster[order], return_index=True)
            n[found] += np.diff(np.append(first, len(order)))
            distances[found] += np.add.reduceat(distance[order], first)
            sums[found] += np.add.reduceat(whole[order].astype(np.int64), first)
        some = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict(
            {"cluster": pa.array(some, pa.int32()), "n": n[some], "distance": distances[some], "sums": pa.array(list(sums[some]), pa.list_(pa.int64()))}
        )

    parts = stored.mapInArrow(add_up, "cluster int, n long, distance long, sums array<long>")
    # as decimals, sums over any number of vectors stay exact
    exact = [F.sum(F.col("sums")[i].cast("decimal(20,0)")) for i in range(length)]
    found = parts.groupBy("cluster").agg(F.sum("n"), F.sum("distance"), F.array(*exact)).collect()
    return [(cluster, n, distance, [int(x) for x in sums]) for cluster, n, distance, sums in found]


def _assigned(
    simplex: Simplex, centroids: np.ndarray, inertias: dict[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    of_cluster = pa.array([inertias.get(i, 0) for i in range(len(centroids))], pa.int64())
    places = pa.array(centroids.tolist(), pa.list_(pa.int32()))
    digests = pa.array([sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()], pa.string())
    inertia = sum(inertias.values())
    for some, _, cluster, distance in _nearest_of(simplex, centroids, batches):
        cluster = pa.array(cluster, pa.int32())
        columns = [some.column("id"), cluster, pa.array(distance), of_cluster.take(cluster),
                   pa.array(np.full(len(cluster), inertia)), places.take(cluster), digests.take(cluster)]
        yield pa.RecordBatch.from_arrays(
            columns, names=["id", "cluster", "distance", "cluster_inertia", "inertia", "centroid", "centroid_sha256"]
        )
