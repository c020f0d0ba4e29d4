"""Series analytics over raw samples: daily statistics, routes, rankings and change detection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigmawatch.functions.timefmt import (
    epoch_date_range,
    epoch_to_timestamp,
    utc_date_of_epoch,
    utc_hour_start,
    week_start_monday,
    MICROS_PER_HOUR,
)
from sigmawatch.operators import keys as K
from sigmawatch.operators.ordering import look_back, number_rows, previous_in_series
from sigmawatch.operators.samples import distinct_samples, select_metric, series_columns, used_values
from sigmawatch.plans.common import run_date, tables


def _series_samples(spark, tables_dir, *, test: str | None = None, metric: str | None = None,
                    used: bool = True) -> DataFrame:
    raw = tables(spark, tables_dir).raw_samples()
    if test is not None:
        raw = select_metric(raw, test, metric)
    s = distinct_samples(series_columns(raw).drop("labels"))
    return used_values(s) if used else s


def daily_series_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and UTC day: samples, used values, mean, min, max and sample deviation."""
    s = _series_samples(spark, tables_dir, used=False).withColumn("sample_date", utc_date_of_epoch("timestamp"))
    v = F.when(F.col("value").isNotNull() & ~F.isnan("value"), F.col("value"))
    return s.groupBy(*K.SERIES, "sample_date").agg(
        F.count(F.lit(1)).alias("samples"), F.count(v).alias("n"), F.avg(v).alias("mean"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"), F.stddev_samp(v).alias("std_dev"))


def route_latency_matrix(spark: SparkSession, tables_dir: str, first=None, last=None) -> DataFrame:
    """Mean and maximum ping latency (ms) between sending and receiving regions."""
    from sigmawatch.functions.labels import label_region

    raw = select_metric(tables(spark, tables_dir).raw_samples(), "ping", "Average Latency").where(
        F.col("unit") == "ms")
    if first is not None or last is not None:
        lo = dt.date.fromisoformat(str(first)) if first is not None else dt.date(1970, 1, 1)
        hi = dt.date.fromisoformat(str(last)) if last is not None else dt.date(9999, 12, 30)
        raw = raw.where(epoch_date_range("timestamp", lo, hi))
    s = used_values(distinct_samples(series_columns(raw)))
    s = s.withColumns({"sending_region": label_region("labels", "sending_zone"),
                       "receiving_region": label_region("labels", "receiving_zone")})
    return s.groupBy("sending_region", "receiving_region").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean_ms"), F.max("value").alias("max_ms"),
        F.countDistinct(F.struct("sending_zone", "receiving_zone")).alias("routes"))


def machine_type_throughput_ranking(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Top machine types by median iperf throughput for each thread count."""
    s = _series_samples(spark, tables_dir, test="iperf", metric="Throughput").where(
        (F.col("value") >= 0) & F.col("machine_type").isNotNull() & F.col("sending_thread_count").isNotNull())
    from sigmawatch.operators.quantiles import exact_median

    g = exact_median(s.select("sending_thread_count", "machine_type", "value"),
                     ["sending_thread_count", "machine_type"], "value").withColumnRenamed("median", "median_mbps")
    w = Window.partitionBy("sending_thread_count").orderBy(F.col("median_mbps").desc(), F.col("machine_type"))
    r = g.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= top)
    return r.select("sending_thread_count", "rank", "machine_type", "n", "median_mbps")


def top_noisy_series(spark: SparkSession, tables_dir: str, top: int = 20, min_n: int = 5) -> DataFrame:
    """The series with the highest coefficient of variation over the whole table."""
    s = _series_samples(spark, tables_dir)
    g = s.groupBy(*K.SERIES).agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                                 F.stddev_samp("value").alias("std_dev"))
    g = g.where((F.col("n") >= min_n) & (F.col("mean") > 0)).withColumn("cv", F.col("std_dev") / F.col("mean"))
    order = [F.col("cv").desc(), F.col("n").desc()] + [F.col(c).asc_nulls_first() for c in K.SERIES]
    ranked = g.orderBy(*order).limit(top)
    w = Window.orderBy(*order)
    return ranked.withColumn("rank", F.row_number().over(w).cast("long")).select(
        "rank", *K.SERIES, "n", "mean", "std_dev", "cv")


def series_gap_report(spark: SparkSession, tables_dir: str, min_gap_hours: float = 48.0) -> DataFrame:
    """Gaps longer than ``min_gap_hours`` between consecutive samples of a series."""
    s = _series_samples(spark, tables_dir, used=False)
    pairs = previous_in_series(s.select(*K.SERIES, "timestamp", "sample_uri"), K.SERIES, "timestamp", "sample_uri",
                               ["timestamp"])
    gap = (F.col("timestamp") - F.col("prev_timestamp")) / 3600.0
    return pairs.where(gap > min_gap_hours).select(
        *K.SERIES, epoch_to_timestamp("prev_timestamp").alias("gap_start"),
        epoch_to_timestamp("timestamp").alias("gap_end"), gap.alias("gap_hours"))


def run_over_run_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each series' value from its previous sample."""
    s = _series_samples(spark, tables_dir)
    pairs = previous_in_series(s.select(*K.SERIES, "timestamp", "sample_uri", "run_uri", "value"), K.SERIES,
                               "timestamp", "sample_uri", ["value", "run_uri"]).where(F.col("prev_value").isNotNull())
    change = F.col("value") - F.col("prev_value")
    return pairs.select("sample_uri", "run_uri", "value", "prev_run_uri", "prev_value", change.alias("change"),
                        F.when(F.col("prev_value") != 0, change / F.col("prev_value")).alias("pct_change"))


def rolling_zscore(spark: SparkSession, tables_dir: str, span: int = 10) -> DataFrame:
    """Each ping latency sample's z-score against the ``span`` samples before it in its series."""
    keys = ["sending_zone", "receiving_zone", "machine_type", "ip_type"]
    s = _series_samples(spark, tables_dir, test="ping", metric="Average Latency")
    numbered = number_rows(s.select(*keys, "timestamp", "sample_uri", "value"), keys, "timestamp", "sample_uri")
    out = look_back(numbered, keys, span, {
        "prev_n": F.count("value"), "prev_mean": F.avg("value"), "prev_std": F.stddev_samp("value")})
    z = F.when((F.col("prev_n") >= 2) & (F.col("prev_std") != 0),
               (F.col("value") - F.col("prev_mean")) / F.col("prev_std"))
    return out.select("sample_uri", "value", F.col("prev_n").cast("long"), "prev_mean", "prev_std", z.alias("z"))


def thread_scaling_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean iperf throughput per thread count relative to one thread, per route and machine."""
    route = ["sending_zone", "receiving_zone", "machine_type", "ip_type"]
    s = _series_samples(spark, tables_dir, test="iperf", metric="Throughput").where(F.col("value") >= 0)
    for c in route + ["sending_thread_count"]:
        s = s.where(F.col(c).isNotNull())
    threads = F.col("sending_thread_count").try_cast("long")
    whole = F.col("sending_thread_count").rlike(r"^[+-]?[0-9]+$")
    s = s.where(whole & threads.isNotNull()).withColumn("threads", threads)
    g = s.groupBy(*route, "threads").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_mbps"))
    one = g.where(F.col("threads") == 1).select(*[F.col(c).alias("_o_" + c) for c in route],
                                                F.col("mean_mbps").alias("_one"))
    j = g.join(one, [g[c] == one["_o_" + c] for c in route], "left")
    return j.select(*route, "threads", "n", "mean_mbps",
                    F.when(F.col("_one") != 0, F.col("mean_mbps") / F.col("_one")).alias("speedup"))


def zone_pair_symmetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ping latency from zone A to B against B to A, for pairs measured both ways."""
    s = _series_samples(spark, tables_dir, test="ping", metric="Average Latency").where(
        (F.col("unit") == "ms") & F.col("sending_zone").isNotNull() & F.col("receiving_zone").isNotNull()
        & (F.col("sending_zone") != F.col("receiving_zone")))
    g = s.groupBy("sending_zone", "receiving_zone").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"))
    ab = g.where(F.col("sending_zone") < F.col("receiving_zone"))
    ba = g.where(F.col("sending_zone") > F.col("receiving_zone")).select(
        F.col("receiving_zone").alias("_a"), F.col("sending_zone").alias("_b"), F.col("n").alias("n_ba"),
        F.col("mean").alias("mean_ba"))
    j = ab.join(ba, (ab["sending_zone"] == ba["_a"]) & (ab["receiving_zone"] == ba["_b"]), "inner")
    lo = F.least("mean", "mean_ba")
    return j.select(F.col("sending_zone").alias("zone_a"), F.col("receiving_zone").alias("zone_b"),
                    F.col("n").alias("n_ab"), "n_ba", F.col("mean").alias("mean_ab"), "mean_ba",
                    F.when(lo != 0, F.greatest("mean", "mean_ba") / lo).alias("ratio"))


def hourly_rollup(samples: DataFrame) -> DataFrame:
    """Hourly tumbling-window statistics per zone pair of parsed, distinct, used samples."""
    ts = epoch_to_timestamp("timestamp")
    return samples.groupBy("sending_zone", "receiving_zone", utc_hour_start(ts).alias("window_start")).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))


def hourly_latency_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly statistics of ping average latency per sending and receiving zone."""
    return hourly_rollup(_series_samples(spark, tables_dir, test="ping", metric="Average Latency"))


def sliding_day_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24-hour sliding mean of ping latency per route, one window per whole UTC hour.

    Each sample is counted into its own hour first; each hourly partial then feeds the 24
    windows that cover it, so the fan-out is per route-hour, not per sample.
    """
    s = _series_samples(spark, tables_dir, test="ping", metric="Average Latency")
    hour = F.floor(F.unix_micros(epoch_to_timestamp("timestamp")) / F.lit(MICROS_PER_HOUR)).cast("long")
    hourly = s.groupBy("sending_zone", "receiving_zone", hour.alias("_h")).agg(
        F.count("value").alias("_n"), F.sum("value").alias("_sum"))
    fanned = hourly.withColumn("_w", F.explode(F.sequence(F.col("_h") - 23, F.col("_h"))))
    g = fanned.groupBy("sending_zone", "receiving_zone", "_w").agg(F.sum("_n").alias("n"), F.sum("_sum").alias("_s"))
    return g.select("sending_zone", "receiving_zone",
                    F.timestamp_micros(F.col("_w") * F.lit(MICROS_PER_HOUR)).alias("window_start"),
                    F.col("n").cast("long").alias("n"), (F.col("_s") / F.col("n")).alias("mean"))


def iperf_netperf_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean throughput by iperf and by netperf stream tests per route and machine type."""
    keys = ["sending_zone", "receiving_zone", "machine_type"]
    raw = tables(spark, tables_dir).raw_samples().where(
        (((F.col("test") == "iperf") & (F.col("metric") == "Throughput"))
         | ((F.col("test") == "netperf") & (F.col("metric") == "TCP_STREAM_Throughput")))
        & (F.col("unit") == "Mbits/sec"))
    s = used_values(distinct_samples(series_columns(raw)))
    for c in keys:
        s = s.where(F.col(c).isNotNull())
    s = s.withColumn("day", utc_date_of_epoch("timestamp"))
    g = s.groupBy(*keys, "day").agg(
        F.avg(F.when(F.col("test") == "iperf", F.col("value"))).alias("iperf_mean"),
        F.avg(F.when(F.col("test") == "netperf", F.col("value"))).alias("netperf_mean"))
    g = g.where(F.col("iperf_mean").isNotNull() & F.col("netperf_mean").isNotNull())
    return g.withColumn("ratio", F.when(F.col("netperf_mean") != 0, F.col("iperf_mean") / F.col("netperf_mean")))


def network_tier_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean advanced-network results per metric, unit and network configuration."""
    typed = tables(spark, tables_dir).typed_samples()
    s = used_values(distinct_samples(typed))
    cfg = ["metric", "unit", "network_tier", "vm_1_gce_nic_type", "vm_1_placement_group_style", "vm_1_mtu"]
    return s.groupBy(*cfg).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std_dev"),
        F.countDistinct(F.struct("sending_zone", "receiving_zone", "machine_type")).alias("series"))


def quantile_baseline_alerts(spark: SparkSession, tables_dir: str, as_of=None, days: int = 10, q: float = 0.99,
                             min_n: int = 20) -> DataFrame:
    """Recent samples above the nearest-rank ``q`` quantile of their series' previous N days."""
    t = tables(spark, tables_dir)
    raw = t.raw_samples()
    day = run_date(as_of, raw, "timestamp", "epoch")
    s = used_values(distinct_samples(series_columns(raw.where(epoch_date_range(
        "timestamp", day - dt.timedelta(days=days + 2), day))).drop("labels")))
    d = utc_date_of_epoch("timestamp")
    hist = s.where(d <= F.lit(day - dt.timedelta(days=3)))
    recent = s.where(d >= F.lit(day - dt.timedelta(days=2)))
    from sigmawatch.operators.quantiles import nearest_rank

    th = nearest_rank(hist.select(*K.SERIES, "value"), K.SERIES, "value", q).select(
        *K.SERIES, F.col("n").alias("history_n"), F.col("quantile").alias("threshold"))
    th = th.where(F.col("history_n") >= min_n)
    t2 = th.select(*[F.col(c).alias("_t_" + c) for c in K.SERIES], "threshold", "history_n")
    j = recent.join(t2, [recent[c].eqNullSafe(t2["_t_" + c]) for c in K.SERIES], "inner")
    return j.where(F.col("value") > F.col("threshold")).select(
        "sample_uri", *K.SERIES, "value", "threshold", "history_n")


def heavy_route_share(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The routes carrying the most samples, with their share of all samples."""
    s = _series_samples(spark, tables_dir, used=False)
    route = ["sending_zone", "receiving_zone", "machine_type"]
    g = s.groupBy(*route).agg(F.count(F.lit(1)).alias("samples"))
    total = g.agg(F.sum("samples").alias("t")).first()["t"] or 0
    order = [F.col("samples").desc()] + [F.col(c).asc_nulls_first() for c in route]
    top_rows = g.orderBy(*order).limit(top)
    share = F.col("samples") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long")).select(
        "rank", *route, "samples", share.alias("share"))


def approx_latency_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of ping latency per route (rank error at most n/accuracy)."""
    s = _series_samples(spark, tables_dir, test="ping", metric="Average Latency")
    pct = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    g = s.groupBy("sending_zone", "receiving_zone").agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
    return g.select("sending_zone", "receiving_zone", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                    F.col("_p")[2].alias("p99"))


def approx_distinct_series(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct series and runs per test and UTC day (HyperLogLog++), exact samples."""
    raw = tables(spark, tables_dir).raw_samples()
    # One row per sample first: an exact distinct count beside sketches would keep a sketch per sample.
    s = series_columns(raw).withColumn("day", utc_date_of_epoch("timestamp")).dropDuplicates(
        ["test", "day", "sample_uri"])
    series = F.struct(*[F.col(c) for c in K.SERIES])
    return s.groupBy("test", "day").agg(
        F.approx_count_distinct(series, rsd).alias("series"),
        F.approx_count_distinct("run_uri", rsd).alias("runs"),
        F.count("sample_uri").alias("samples"))


def latency_trend_forecast(spark: SparkSession, tables_dir: str, as_of=None, days: int = 14,
                           min_n: int = 10) -> DataFrame:
    """Least-squares linear trend per series over recent days and its value at the end of as_of."""
    t = tables(spark, tables_dir)
    raw = t.raw_samples()
    day = run_date(as_of, raw, "timestamp", "epoch")
    s = used_values(distinct_samples(series_columns(raw.where(
        epoch_date_range("timestamp", day - dt.timedelta(days=days - 1), day))).drop("labels")))
    origin = (day - dt.date(1970, 1, 1)).days * 86_400.0
    x = (F.col("timestamp") - F.lit(origin)) / 86_400.0
    s = s.withColumn("_x", x)
    g = s.groupBy(*K.SERIES).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("timestamp").alias("_times"),
        F.covar_samp("_x", "value").alias("_cxy"), F.var_samp("_x").alias("_vx"),
        F.avg("_x").alias("_mx"), F.avg("value").alias("_my"), F.corr("_x", "value").alias("_r"),
        F.var_samp("value").alias("_vy"))
    g = g.where((F.col("n") >= min_n) & (F.col("_times") >= 2))
    b = F.col("_cxy") / F.col("_vx")
    a = F.col("_my") - b * F.col("_mx")
    r2 = F.when(F.col("_vy") > 0, F.col("_r") * F.col("_r"))
    return g.select(*K.SERIES, "n", b.alias("slope_per_day"), (a + b).alias("forecast"), r2.alias("r2"))


def weekly_route_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route and week (Monday UTC): latency mean and p95, throughput mean, alert count."""
    t = tables(spark, tables_dir)
    route = ["sending_zone", "receiving_zone"]
    s = used_values(distinct_samples(series_columns(t.raw_samples()))).withColumn(
        "week_start", week_start_monday(utc_date_of_epoch("timestamp")))
    lat = F.when((F.col("test") == "ping") & (F.col("metric") == "Average Latency"), F.col("value"))
    thr = F.when((F.col("test") == "iperf") & (F.col("metric") == "Throughput"), F.col("value"))
    m = s.groupBy(*route, "week_start").agg(
        F.count(lat).alias("latency_n"), F.avg(lat).alias("latency_mean"),
        F.percentile_approx(lat, 0.95, 10_000).alias("latency_p95"), F.avg(thr).alias("throughput_mean"))
    a = t.narrow_alerts().select(
        F.col("s_zone").alias("sending_zone"), F.col("r_zone").alias("receiving_zone"),
        week_start_monday(utc_date_of_epoch("sample_timestamp")).alias("week_start"), "sample_uri", "test", "metric")
    ac = a.groupBy(*route, "week_start").agg(F.countDistinct(F.struct("sample_uri", "test", "metric")).alias("alerts"))
    keys = route + ["week_start"]
    j = m.join(ac, [m[c].eqNullSafe(ac[c]) for c in keys], "full_outer")
    return j.select(*[F.coalesce(m[c], ac[c]).alias(c) for c in keys],
                    F.coalesce(F.col("latency_n"), F.lit(0)).cast("long").alias("latency_n"),
                    "latency_mean", "latency_p95", "throughput_mean",
                    F.coalesce(F.col("alerts"), F.lit(0)).cast("long").alias("alerts"))


def route_latency_clusters(spark: SparkSession, tables_dir: str, k: int = 4, min_samples: int = 24,
                           seed: int = 7) -> DataFrame:
    """Groups of routes with alike daily latency shape, by k-means over hourly profiles.

    A route's profile is its mean ping latency per UTC hour of day divided by its overall mean
    (hours without samples count as 1.0), so routes cluster by shape, not by distance. Profiles
    are built with grouped aggregates and a pivot over the 24 known hours; clustering runs on
    Spark MLlib's distributed k-means. Routes with fewer than ``min_samples`` values are left out.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array

    from sigmawatch.functions.timefmt import utc_hour_of_day

    s = _series_samples(spark, tables_dir, test="ping", metric="Average Latency").where(
        F.col("sending_zone").isNotNull() & F.col("receiving_zone").isNotNull())
    s = s.withColumn("hour", utc_hour_of_day(epoch_to_timestamp("timestamp")))
    route = ["sending_zone", "receiving_zone"]
    totals = s.groupBy(*route).agg(F.count(F.lit(1)).alias("samples"), F.avg("value").alias("mean_ms"))
    hourly = s.groupBy(*route).pivot("hour", list(range(24))).agg(F.avg("value"))
    prof = hourly.join(totals, route).where((F.col("samples") >= min_samples) & (F.col("mean_ms") > 0))
    shape = F.array(*[F.coalesce(F.col(str(h)) / F.col("mean_ms"), F.lit(1.0)) for h in range(24)])
    data = prof.select(*route, "samples", "mean_ms", array_to_vector(shape).alias("features"))
    routes = data.count()
    if routes == 0:
        from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

        return spark.createDataFrame([], StructType([
            StructField("sending_zone", StringType()), StructField("receiving_zone", StringType()),
            StructField("cluster", IntegerType()), StructField("samples", LongType()),
            StructField("mean_ms", DoubleType()), StructField("peak_hour", LongType()),
            StructField("peak_ratio", DoubleType())]))
    if routes < 2:
        out = data.withColumn("cluster", F.lit(0))
    else:
        model = KMeans(k=min(k, routes), seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
        out = model.transform(data)
    out = out.withColumn("_p", vector_to_array("features"))
    peak = F.array_max("_p")
    return out.select(*route, "cluster", "samples", "mean_ms",
                      (F.array_position("_p", peak) - 1).cast("long").alias("peak_hour"), peak.alias("peak_ratio"))
