"""Clustering with pivots against plain k-means in integers, also with unusable vectors."""

import hashlib
import math
import random

import numpy as np
import pytest

from sigmawatch.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, v string"


def plain(rows, k, rounds, size):
    usable = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
              if v is not None and len(v) == size and all(x is not None and math.isfinite(x) and abs(x) < 2**21 for x in v)]
    points = [v for _, v in usable]
    order = sorted(range(len(points)), key=lambda n: (hashlib.sha256(f"1:{usable[n][0]}".encode()).hexdigest(), points[n]))
    middle = [points[n] for n in order[:k]]
    for last in [False] * rounds + [True]:
        found = [min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(middle)) for p in points]
        if last:
            return sorted((i, n, d) for (i, _), (d, n) in zip(usable, found)), middle
        for n in range(len(middle)):
            mine = [p for p, (_, m) in zip(points, found) if m == n]
            if mine:
                middle[n] = [sum(column) // len(mine) for column in zip(*mine)]


@pytest.mark.parametrize("count, k", [(300, 16), (5, 16), (300, 1)])
def test_equals_plain_clustering(spark, count, k):
    rng = random.Random(count + k)
    # Few different values make many equal distances.
    rows = [(i, [rng.choice((-2.0, -0.5, 0.0, 0.25, 3.0)) for _ in range(4)]) for i in range(count)]
    rows += [(rows[2][0], rows[2][1]), (9001, None), (9002, []), (9003, [1.0] * 5), (9004, [1.0, None, 1.0, 1.0]),
             (9005, [math.nan] * 4), (9006, [math.inf, 0.0, 0.0, 0.0]), (9007, [3e30, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, "c", "v") for i, v in rows], SCHEMA).repartition(4)
    found, middle = centroids.centroid_clusters(table, k=k, size=4, n_pivots=3)
    want, want_middle = plain(rows, k, 3, 4)
    assert sorted(map(tuple, found.collect())) == want
    assert middle.tolist() == want_middle


def test_without_usable_vectors(spark):
    table = spark.createDataFrame([(1, None, "", ""), (None, [1.0], "", "")], SCHEMA)
    found, middle = centroids.centroid_clusters(table)
    assert found.count() == 0 and len(middle) == 0


def test_pivots_rule_out_most_centroids():
    rng = np.random.default_rng(1)
    middle = rng.integers(-10_000, 10_000, (16, 8))
    rows = (middle[rng.integers(0, 16, 2000)] + rng.integers(-50, 50, (2000, 8))).astype(np.int64)
    pivots = centroids.spread_pivots(middle, 8)
    table = np.sqrt(np.stack([centroids.squared(rows, p) for p in pivots], axis=1))
    cluster, distance = centroids.nearest(rows, table, middle, pivots)
    full = ((rows[:, None] - middle) ** 2).sum(axis=2)
    assert (cluster == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()
