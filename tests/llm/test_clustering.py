"""Clusters against a plain k-means that computes every distance."""

import hashlib
import math
import random
from collections import Counter

import numpy as np

from feedhouse.llm import clustering


def plain(rows, dimension, clusters, rounds):
    kept = [
        (i, [math.floor(64 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == dimension and all(x is not None and math.isfinite(x) for x in v)
    ]
    drawn = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [p for _, p in drawn[:clusters]]
    for last in range(rounds + 1):
        of = []
        for _, p in kept:
            far = [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centroids]
            of.append((far.index(min(far)), min(far)))
        if last == rounds:
            return Counter((i, k, far) for (i, _), (k, far) in zip(kept, of)), centroids
        for k in range(len(centroids)):
            own = [p for (_, p), (j, _) in zip(kept, of) if j == k]
            if own:
                centroids[k] = [sum(xs) // len(own) for xs in zip(*own)]


def vectors(spark, rows):
    rows = [(i, v, 1, "x") for i, v in rows]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, cluster int, point string")


def test_clusters_match_a_full_search(spark):
    rng = random.Random(2)
    middles = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(5)]
    rows = [(i, [np.float32(m + rng.gauss(0, 0.3)).item() for m in rng.choice(middles)]) for i in range(600)]
    rows += [(900 + i, rows[0][1]) for i in range(200)]  # a large group of copies
    rows += [(None, rows[1][1]), (None, rows[2][1]), (7, rows[3][1]), (7, rows[3][1])]
    rows += [(990, None), (991, [1.0] * 7), (992, [math.nan] * 8), (993, [math.inf] * 8), (994, [None] * 8), (995, [])]
    for clusters, rounds in ((6, 4), (1, 2), (16, 3)):
        got, centroids = clustering.cluster_vectors(vectors(spark, rows), dimension=8, clusters=clusters, rounds=rounds)
        want, means = plain(rows, 8, clusters, rounds)
        assert Counter(map(tuple, got.collect())) == want and centroids.tolist() == means


def test_few_or_no_vectors(spark):
    few = vectors(spark, [(1, [0.5] * 8), (2, [0.5] * 8)])
    got, centroids = clustering.cluster_vectors(few, dimension=8)
    assert len(centroids) == 2 and [r.cluster for r in got.collect()] == [0, 0]
    got, centroids = clustering.cluster_vectors(few.limit(0), dimension=8)
    assert got.count() == 0 and got.columns == ["vec_id", "cluster", "distance"]


def test_bounds_hold_and_are_below_the_full_drift():
    rng = np.random.default_rng(1)
    tighter = 0
    for _ in range(300):
        old, size = rng.integers(-300, 300, (5, 6)), rng.uniform(5, 300, 5)
        new = old + rng.integers(-60, 60, (5, 6))
        loose = clustering.loosening(old, new, size)
        drift = np.sqrt(((new - old) ** 2).sum(1))
        for i in range(5):
            inside = rng.normal(size=(200, 6))
            inside *= size[i] * rng.uniform(0, 1, (200, 1)) ** 0.1 / np.linalg.norm(inside, axis=1, keepdims=True)
            far = [np.linalg.norm(inside + old[i] - c[:, None], axis=2) for c in (old, new)]
            nearer = np.delete(far[0] - far[1], i, 0).max()
            full = np.delete(drift, i).max()
            assert nearer <= loose[i] + 1e-9 <= full + 2e-9
            tighter += loose[i] < 0.9 * full
    assert tighter > 300


def test_large_components_stay_exact():
    points = np.array([[1 << 27] * 2, [-(1 << 27)] * 2])
    assert clustering.squared_distances(points, points).tolist() == [[0, 1 << 57], [1 << 57, 0]]
