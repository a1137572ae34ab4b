"""Vector clusters and hard negatives against brute force over small made-up vectors."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyroll.llm import hard_negatives as join
from skyroll.llm.centroids import Simplex, centroid_clusters, nearest
from skyroll.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, id string"
WIDTH = 12


@pytest.fixture(scope="module")
def rows():
    """Vectors with many equal ones, ties, repeated rows, other lengths, and unusable values."""
    rng = np.random.default_rng(3)
    hot = rng.normal(size=WIDTH)
    out = []
    for i in range(400):
        vector = hot if i % 3 == 0 else np.round(rng.normal(size=WIDTH), 1) + (hot if i % 5 == 0 else 0)
        out.append((i, [float(np.float32(x)) for x in vector], i % 4, "extra", "extra"))
    out += [out[7], out[7], (500, None, 1, None, None), (501, [0.5] * (WIDTH - 1) + [None], 1, None, None), (502, [float("nan")] * WIDTH, 2, None, None),
            (503, [float("inf")] + [0.0] * (WIDTH - 1), 2, None, None), (504, [1e30] * WIDTH, 3, None, None), (505, [], 1, None, None),
            (506, [1.0] * 3, 1, None, None), (507, [0.25] * WIDTH, None, None, None), (None, [0.5] * WIDTH, 1, None, None)]
    return out


def whole(row):
    """A row's components as whole numbers, or None if it can't be used."""
    if row[1] is None or any(x is None or not abs(x) < 2**18 for x in row[1]):
        return None
    return [int(np.floor(256 * x)) for x in row[1]]


def brute_clusters(rows, clusters, rounds, seed):
    kept = [(row[0], whole(row)) for row in rows if whole(row) and len(row[1]) == WIDTH]
    by_hash = sorted(kept, key=lambda x: (hashlib.sha256(f"{seed}:{'' if x[0] is None else x[0]}".encode()).hexdigest(), x))
    centroids = [list(vector) for _, vector in by_hash[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, at) in zip(kept, found, strict=True) if at == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = assign()
    inertia = {k: sum(d for d, at in found if at == k) for k in range(len(centroids))}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((str(i), k, d, inertia[k], sum(inertia.values()), digest[k]) for (i, _), (d, k) in zip(kept, found, strict=True))


@pytest.mark.parametrize(("clusters", "pivots"), [(9, 5), (9, 30), (1, 1), (600, 8)])
def test_clusters_match_brute_force(spark, rows, clusters, pivots):
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = centroid_clusters(vectors, clusters=clusters, rounds=2, length=WIDTH, seed=4, pivots=pivots)
    got = sorted((str(r.id), r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid_sha256) for r in found.collect())
    assert got == brute_clusters(rows, clusters, rounds=2, seed=4)


def test_bounds_enclose_distances():
    points = np.random.default_rng(1).integers(-300, 300, (200, WIDTH))
    points[3] = points[0]  # a repeated pivot adds nothing
    simplex = Simplex(points[:8])
    assert len(simplex.pivots) == 7
    apexes = simplex.apexes(points)
    exact = ((points[:, None] - points[None]) ** 2).sum(2)
    flat = ((apexes[:, None, :-1] - apexes[None, :, :-1]) ** 2).sum(2)
    height = apexes[:, -1]
    assert (flat + (height[:, None] - height) ** 2 <= exact + 1e-3).all()
    assert (flat + (height[:, None] + height) ** 2 >= exact - 1e-3).all()
    cluster, distance = nearest(points, apexes, points[:30], apexes[:30])
    assert (distance == exact[:, :30].min(1)).all() and (cluster == exact[:, :30].argmin(1)).all()


def brute_negatives(rows, positives, negatives, low, high):
    usable = [(row[0], row[2], whole(row)) for row in rows if row[0] is not None and row[2] is not None and whole(row) is not None]
    out = []
    for anchor, label, vector in sorted({(i, at, tuple(v)) for i, at, v in usable if i % 10 == 0}):
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, at) for i, at, v in usable)
        best = [(-s, i) for s, i, at in scored if at == label and i != anchor][:positives]
        for score, positive in best:
            below = [(-s, i) for s, i, at in scored if at != label and low * score <= -100 * s <= high * score]
            out += [(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(below[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [50, 1 << 15])
def test_negatives_match_brute_force(spark, rows, monkeypatch, block):
    monkeypatch.setattr(join, "BLOCK_ROWS", block)
    vectors = spark.createDataFrame(random.Random(2).sample(rows, len(rows)), SCHEMA)
    found = hard_negatives(vectors, F.col("vec_id") % 10 == 0, positives=4, negatives=2)
    assert sorted(map(tuple, found.collect())) == brute_negatives(rows, 4, 2, 50, 95)


def test_search_finds_the_best_of_large_scores():
    """Scores beyond what floating-point numbers hold exactly."""
    values = np.random.default_rng(5).integers(-(1 << 26), 1 << 26, (300, WIDTH)).astype(np.int32)
    block = join.Block(np.arange(300), np.zeros(300), values)
    limits = np.full((5, 1), join.NO_LIMIT)
    exact = values[:5].astype(np.int64) @ values.T.astype(np.int64)
    found = {q: {} for q in range(5)}
    for query, row, score in block.search(values[:5], np.ones((5, 300), bool), -limits, limits, 7):
        for q, r, s in zip(query.tolist(), row.tolist(), score.tolist(), strict=True):
            found[q][r] = s
    for q in range(5):
        assert all(exact[q, r] == s for r, s in found[q].items())
        assert set(np.argsort(-exact[q])[:7].tolist()) <= set(found[q])


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert centroid_clusters(none, clusters=3, rounds=1, length=WIDTH).count() == 0
    assert hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0
