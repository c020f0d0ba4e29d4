"""Exact order statistics against sorting in Python (made-up values, with a hot repeated value)."""

import math
import random
from collections import defaultdict

from sigmawatch.operators.quantiles import exact_median, nearest_rank


def make(spark):
    rnd = random.Random(3)
    rows = []
    for g in ["a", "b", None]:
        for _ in range(rnd.randrange(1, 60)):
            rows.append((g, float(rnd.randrange(0, 40))))
    rows += [("hot", 7.0)] * 500 + [("hot", float(x)) for x in range(30)]  # one value holds most rows
    rows += [("one", 5.0)]
    return rows, spark.createDataFrame(rows, "g string, v double")


def test_exact_median_and_nearest_rank(spark):
    rows, df = make(spark)
    groups = defaultdict(list)
    for g, v in rows:
        groups[g].append(v)
    med = {r.g: (r.n, r.median) for r in exact_median(df, ["g"], "v", ranges=9).collect()}
    q99 = {r.g: r.quantile for r in nearest_rank(df, ["g"], "v", 0.99, ranges=9).collect()}
    q50 = {r.g: r.quantile for r in nearest_rank(df, ["g"], "v", 0.5, ranges=9).collect()}
    for g, xs in groups.items():
        xs.sort()
        n = len(xs)
        want = xs[n // 2] if n % 2 else (xs[n // 2 - 1] + xs[n // 2]) / 2
        assert med[g] == (n, want), g
        assert q99[g] == xs[max(math.ceil(0.99 * n), 1) - 1], g
        assert q50[g] == xs[max(math.ceil(0.5 * n), 1) - 1], g
