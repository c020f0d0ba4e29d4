"""The ordering operators over range partitions equal plain per-series windows (made-up rows)."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sigmawatch.operators.ordering import (in_ranges, look_back, number_rows, previous_in_series, running_max_in_series,
                                           running_sums)


def rows(n=400, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = rnd.choice(["a", "b", None])  # one hot key, one NULL key
        if rnd.random() < 0.7:
            key = "hot"
        t = float(rnd.randrange(0, 50)) * 10.0  # many equal times across ranges
        out.append((key, t, f"u{i:04d}", rnd.random() * 100))
    return out


def frame(spark):
    return spark.createDataFrame(rows(), "k string, t double, uri string, v double")


def test_number_rows_matches_row_number(spark):
    df = frame(spark)
    got = number_rows(df, ["k"], "t", "uri", ranges=9).select("uri", "pos")
    want = df.select("uri", F.row_number().over(Window.partitionBy("k").orderBy("t", "uri")).alias("pos"))
    assert sorted(got.collect()) == sorted(want.collect())
    got_desc = number_rows(df, ["k"], "t", "uri", descending=True, ranges=9).select("uri", "pos")
    want_desc = df.select("uri", F.row_number().over(
        Window.partitionBy("k").orderBy(F.col("t").desc(), F.col("uri").desc())).alias("pos"))
    assert sorted(got_desc.collect()) == sorted(want_desc.collect())


def test_previous_in_series_matches_lag(spark):
    df = frame(spark)
    got = previous_in_series(df, ["k"], "t", "uri", ["v", "uri"], ranges=9).select(
        "uri", "prev_v", "prev_uri")
    w = Window.partitionBy("k").orderBy("t", "uri")
    want = df.select("uri", F.lag("v").over(w).alias("prev_v"), F.lag("uri").over(w).alias("prev_uri"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_look_back_matches_frame(spark):
    df = frame(spark)
    numbered = number_rows(df, ["k"], "t", "uri", ranges=9)
    got = look_back(numbered, ["k"], 10, {"n": F.count("v"), "m": F.avg("v")}, block=25).select("uri", "n", "m")
    w = Window.partitionBy("k").orderBy("t", "uri").rowsBetween(-10, -1)
    want = df.select("uri", F.count("v").over(w).alias("n"), F.avg("v").over(w).alias("m"))
    a = {r.uri: (r.n, r.m) for r in got.collect()}
    b = {r.uri: (r.n, r.m) for r in want.collect()}
    assert a.keys() == b.keys()
    for key in a:
        assert a[key][0] == b[key][0]
        assert (a[key][1] is None and b[key][1] is None) or abs(a[key][1] - b[key][1]) < 1e-9


def test_many_small_ranges_match_plain_windows(spark):
    df = frame(spark)
    got = number_rows(df, ["k"], "t", "uri", ranges=40).select("uri", "pos")
    want = df.select("uri", F.row_number().over(Window.partitionBy("k").orderBy("t", "uri")).alias("pos"))
    assert sorted(got.collect()) == sorted(want.collect())
    prev = previous_in_series(df, ["k"], "t", "uri", ["v"], ranges=40).select("uri", "prev_v")
    lag = df.select("uri", F.lag("v").over(Window.partitionBy("k").orderBy("t", "uri")).alias("prev_v"))
    assert sorted(prev.collect()) == sorted(lag.collect())


def test_running_max_matches_frame(spark):
    df = frame(spark).withColumn("m", F.when(F.col("v") > 80, F.col("v")))  # mostly NULL
    got = running_max_in_series(df, ["k"], "t", "uri", "m", "rmax", ranges=60).select("uri", "rmax")
    w = Window.partitionBy("k").orderBy("t", "uri").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("uri", F.max("m").over(w).alias("rmax"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_running_sums(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc") if i % 9 else None, i, rng.randrange(50)) for i in range(500)]
    df = spark.createDataFrame(rows, "s string, i long, v long").repartition(7)
    order = [F.col("s").asc_nulls_last(), F.col("i").desc()]
    got = running_sums(df, order, {"before": F.col("v"), "place": F.lit(1)}).collect()
    total, want = 0, {}
    for place, (s, i, v) in enumerate(sorted(rows, key=lambda r: (r[0] is None, r[0] or "", -r[1]))):
        want[i] = (total, place)
        total += v
    assert {r.i: (r.before, r.place) for r in got} == want
    assert running_sums(df.limit(0), order, {"before": F.col("v")}).count() == 0


def test_ranges_split_a_hot_series_at_one_time(spark):
    """Nearly all samples lie at one time; still no range holds more than a small part of them."""
    spec = "k string, t double, uri string"
    df = spark.createDataFrame([("hot", 5.0 if i else 1e9, f"u{i:05d}") for i in range(4000)], spec)
    sizes = [r["count"] for r in in_ranges(df, ["k"], [F.col("t"), F.col("uri")], 20).groupBy("_range").count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 800
