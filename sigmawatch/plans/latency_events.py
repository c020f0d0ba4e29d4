"""Shifts, faults and recoveries of measured series, and how detection thresholds would have done."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigmawatch.functions.labels import label_value
from sigmawatch.functions.timefmt import epoch_to_timestamp, utc_date_of_epoch
from sigmawatch.operators.ordering import number_rows
from sigmawatch.operators.samples import distinct_samples, select_metric, used_values
from sigmawatch.operators.seek import first_within
from sigmawatch.operators.trailing import daily_stats, trailing_stats
from sigmawatch.plans.common import tables
from sigmawatch.sources.sinks import stage

ROUTE = ["sending_zone", "receiving_zone", "machine_type", "ip_type"]


def _route_columns() -> dict[str, Column]:
    return {c: label_value("labels", "vm_1_machine_type" if c == "machine_type" else c) for c in ROUTE}


def _latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Used ping latency samples, one per sample_uri, with their route."""
    raw = select_metric(tables(spark, tables_dir).raw_samples(), "ping", "Average Latency")
    parsed = raw.select("sample_uri", "timestamp", "value", *[c.alias(name) for name, c in _route_columns().items()])
    return used_values(distinct_samples(parsed))


def alert_recovery_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each latency alert, the first later sample of its series back within the alert's threshold."""
    alerts = select_metric(tables(spark, tables_dir).narrow_alerts(), "ping", "Average Latency")
    side = F.when(F.col("alert_condition").contains(" above mean"), "high").otherwise("low")
    events = alerts.select(*[c.alias(name) for name, c in _route_columns().items()], "sample_uri",
                           F.col("sample_timestamp").alias("t"), F.col("threshhold").alias("limit"),
                           side.alias("side"), (side == "high").alias("high")).distinct()
    samples = _latency(spark, tables_dir).where("value >= 0").select(*ROUTE, F.col("timestamp").alias("t"), "value")
    found = first_within(samples.na.drop(subset=ROUTE), events, ROUTE)
    return found.select(*ROUTE, "sample_uri", F.col("t").alias("sample_timestamp"), F.col("limit").alias("threshhold"),
                        "side", F.col("found_t").alias("recovered_at"), (F.col("found_t") - F.col("t")).alias("recovery_s"),
                        F.col("passed").alias("abnormal_samples"))


def cusum_change_points(spark: SparkSession, tables_dir: str, first: int = 20, slack: float = 0.5, limit: float = 5.0,
                        chunk: int = 10_000, ranges: int | None = None) -> DataFrame:
    """Sustained upward shifts of each latency series against its first values.

    A running sum of deviations, never below 0, restarts after it has passed ``limit``. Each series
    is cut into chunks that are summed side by side, at first as if nothing came from the chunk
    before. Where something does, the chunk is summed again with it, until all agree. Since a sum
    soon meets 0 or the limit, what comes in seldom changes what goes out, and few rounds are needed.
    """
    samples = number_rows(_latency(spark, tables_dir), ROUTE, "timestamp", "sample_uri", ranges=ranges)
    start = samples.where(F.col("pos") <= first).groupBy(*[F.col(c).alias("_s_" + c) for c in ROUTE]).agg(
        F.avg("value").alias("m"), F.stddev_samp("value").alias("s")).where("s > 0")
    scored = samples.where(F.col("pos") > first).join(start, [F.col(c).eqNullSafe(F.col("_s_" + c)) for c in ROUTE])
    step = F.struct("pos", "sample_uri", "timestamp", ((F.col("value") - F.col("m")) / F.col("s")).alias("z"))
    chunks = stage(scored.groupBy(*ROUTE, F.expr(f"(pos - {first + 1}) DIV {chunk}").alias("chunk")).agg(
        F.sort_array(F.collect_list(step)).alias("steps")), "chunks")

    def summed(chunks: DataFrame) -> DataFrame:
        def add(state: Column, row: Column) -> Column:
            total = F.greatest(F.lit(0.0), state.total + row.z - F.lit(slack))
            point = F.struct(row.sample_uri.alias("sample_uri"), row.timestamp.alias("timestamp"), total.alias("cusum"))
            return F.when(total > limit, F.struct(F.lit(0.0).alias("total"), F.concat(state.points, F.array(point)).alias("points"))
                          ).otherwise(F.struct(total.alias("total"), state.points.alias("points")))

        none = F.array().cast("array<struct<sample_uri: string, timestamp: double, cusum: double>>")
        begin = F.struct(F.col("given").alias("total"), none.alias("points"))
        return stage(chunks.select(*ROUTE, "chunk", "given", F.aggregate("steps", begin, add).alias("end")), "sums")

    sums = summed(chunks.withColumn("given", F.lit(0.0)))
    while True:
        before = F.lag("end.total", 1, 0.0).over(Window.partitionBy(*ROUTE).orderBy("chunk"))
        late = sums.withColumn("wanted", before).where("wanted <> given").select(
            *[F.col(c).alias("_l_" + c) for c in (*ROUTE, "chunk")], F.col("wanted"))
        late = stage(late, "late")
        if late.isEmpty():
            break
        same = [F.col(c).eqNullSafe(F.col("_l_" + c)) for c in (*ROUTE, "chunk")]
        again = summed(chunks.join(late, same).withColumn("given", F.col("wanted")))
        sums = stage(sums.join(late, same, "left_anti").unionByName(again), "sums")
    points = sums.select(*ROUTE, F.explode("end.points").alias("p"))
    return points.select(*ROUTE, "p.sample_uri", epoch_to_timestamp("p.timestamp").alias("time"), "p.cusum")


def zone_fault_report(spark: SparkSession, tables_dir: str, k: float = 4, p: float = 0.05, days: int = 10) -> DataFrame:
    """Per zone and day, the share of series through the zone that were slow, beside that of all others.

    A series counts for both of its ends. What lies outside a zone is the day's total without it.
    """
    samples = _latency(spark, tables_dir).na.drop(subset=ROUTE).withColumn("day", utc_date_of_epoch("timestamp"))
    daily = stage(daily_stats(samples, ROUTE, "day"), "daily")
    judged = daily.join(trailing_stats(daily, ROUTE, days), [*ROUTE, "day"])
    # The day's largest value passes both bounds if any value does.
    slow = (F.col("most") > F.col("mu") + k * F.col("sigma")) & (F.col("most") > F.col("mu") + F.col("mu") * p)
    judged = stage(judged.select("sending_zone", "receiving_zone", "day", slow.cast("long").alias("slow")), "judged")
    ends = F.explode(F.array_distinct(F.array("sending_zone", "receiving_zone")))
    zones = judged.select(ends.alias("zone"), "day", "slow").groupBy("zone", "day").agg(
        F.count("*").alias("series"), F.sum("slow").alias("slow"))
    totals = judged.groupBy("day").agg(F.count("*").alias("all_series"), F.sum("slow").alias("all_slow"))
    others = F.col("all_series") - F.col("series")
    return zones.join(totals, "day").select(
        "zone", "day", "series", "slow", (F.col("slow") / F.col("series")).alias("slow_share"),
        F.when(others > 0, (F.col("all_slow") - F.col("slow")) / others).alias("other_slow_share"))


SCOPES = (("ping", "Average Latency"), ("iperf", "Throughput"))


def alert_threshold_backtest(spark: SparkSession, tables_dir: str, thresholds: tuple[int, ...] = (1, 2, 3, 4, 5, 6),
                             p: float = 0.05, days: int = 10) -> DataFrame:
    """How many alerts each deviation threshold would have raised, or silently missed, over all samples.

    Every sample is judged by its series' previous ``days`` days. All thresholds are counted in one
    pass, first by series, which also tells the series that would have alerted.
    """
    keys = ["test", "metric", *ROUTE, "threads"]
    scoped = F.lit(False)
    for test, metric in SCOPES:
        scoped = scoped | ((F.col("test") == test) & (F.col("metric") == metric))
    threads = F.when(F.col("test") == "ping", F.lit("")).otherwise(label_value("labels", "sending_thread_count"))
    raw = tables(spark, tables_dir).raw_samples().where(scoped).select(
        "test", "metric", "sample_uri", "value", utc_date_of_epoch("timestamp").alias("day"),
        *[c.alias(name) for name, c in _route_columns().items()], threads.alias("threads"))
    samples = stage(used_values(distinct_samples(raw)).na.drop(subset=keys).drop("sample_uri"), "samples")
    judged = samples.join(trailing_stats(daily_stats(samples, keys), keys, days), [*keys, "day"])
    v, mu, sigma = F.col("value"), F.col("mu"), F.col("sigma")

    def outcomes(k: int) -> dict[str, Column]:
        low, drop = v < mu - k * sigma, v <= mu - mu * p
        return {f"high{k}": (v > mu + k * sigma) & (v > mu + mu * p), f"low{k}": low & ~drop, f"silent{k}": low & drop}

    flags = {name: flag for k in thresholds for name, flag in outcomes(k).items()}
    series = judged.groupBy(*keys).agg(F.count("*").alias("judged"), *[F.count_if(f).alias(n) for n, f in flags.items()])
    totals = series.groupBy("test", "metric").agg(
        F.sum("judged").alias("judged"), *[F.sum(name).alias(name) for name in flags],
        *[F.count_if(F.col(f"high{k}") + F.col(f"low{k}") > 0).alias(f"series{k}") for k in thresholds])
    rows = totals.select("test", "metric", F.explode(F.array(*[F.struct(
        F.lit(k).cast("long").alias("k"), "judged", F.col(f"high{k}").alias("high"), F.col(f"low{k}").alias("low"),
        F.col(f"silent{k}").alias("silent_drops"), F.col(f"series{k}").alias("alerting_series"))
        for k in thresholds])).alias("r")).select("test", "metric", "r.*")
    every = spark.createDataFrame([(*scope, k) for scope in SCOPES for k in thresholds], "test string, metric string, k long")
    return every.join(rows, ["test", "metric", "k"], "left").na.fill(0)
