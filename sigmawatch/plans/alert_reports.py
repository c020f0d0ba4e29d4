"""Queries over the alert tables: marks, repeats, counts, episodes and severity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigmawatch.functions.timefmt import epoch_to_timestamp, utc_date_of_epoch
from sigmawatch.operators.marks import narrow_marks, wide_marks
from sigmawatch.plans.common import tables

ALERT_IDENTITY = ["sample_uri", "test", "metric"]


def alert_high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (test, metric) of the narrow alerts: newest alerted sample time and alert count."""
    return narrow_marks(tables(spark, tables_dir).narrow_alerts())


def wide_alert_high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (test, machine_type) of the wide alerts: newest sample date, alerts, distinct samples."""
    return wide_marks(tables(spark, tables_dir).wide_alerts())


def dedupe_alerts(alerts: DataFrame) -> DataFrame:
    """One stored row per alert identity (sample_uri, test, metric); NULL parts equal each other.

    The kept row is one of the identity's rows, unchanged. A grouped ``first`` over all columns
    combines map-side, so a heavily repeated alert does not gather in one task.
    """
    others = [c for c in alerts.columns if c not in ALERT_IDENTITY]
    picked = alerts.groupBy(*ALERT_IDENTITY).agg(F.min(F.struct(*others)).alias("_row"))
    return picked.select(*[F.col(c) if c in ALERT_IDENTITY else F.col(f"_row.{c}").alias(c) for c in alerts.columns])


def dedupe_narrow_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The narrow alerts table with one row per (sample_uri, test, metric)."""
    return dedupe_alerts(tables(spark, tables_dir).narrow_alerts())


def dedupe_wide_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide alerts table with one row per (sample_uri, test, metric)."""
    return dedupe_alerts(tables(spark, tables_dir).wide_alerts())


def alert_counts_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Narrow alerts per zone pair, test, metric and UTC day, with and without repeats."""
    a = tables(spark, tables_dir).narrow_alerts().withColumn("alert_day", utc_date_of_epoch("sample_timestamp"))
    ident = F.struct(*[F.col(c) for c in ALERT_IDENTITY])
    high = F.when(F.col("alert_condition").contains(" above mean"), ident)
    low = F.when(F.col("alert_condition").contains(" below mean"), ident)
    return a.groupBy("s_zone", "r_zone", "test", "metric", "alert_day").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(ident).alias("alerts"),
        F.countDistinct(high).alias("high"), F.countDistinct(low).alias("low"))


def alert_rate_by_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per test, metric and UTC day: samples measured, samples alerted and their ratio."""
    t = tables(spark, tables_dir)
    s = t.raw_samples().select("test", "metric", utc_date_of_epoch("timestamp").alias("day"), "sample_uri").distinct()
    a = (t.narrow_alerts().select("test", "metric", utc_date_of_epoch("sample_timestamp").alias("day"), "sample_uri")
         .distinct())
    keys = ["test", "metric", "day", "sample_uri"]
    both = (s.withColumn("_s", F.lit(1)).join(a.withColumn("_a", F.lit(1)),
                                               [s[k].eqNullSafe(a[k]) for k in keys], "full_outer")
            .select(*[F.coalesce(s[k], a[k]).alias(k) for k in keys], "_s", "_a"))
    agg = both.groupBy("test", "metric", "day").agg(
        F.count("_s").alias("samples"), F.count("_a").alias("alerted"),
        F.count_if(F.col("_s").isNotNull() & F.col("_a").isNotNull()).alias("alerted_in_samples"))
    return agg.withColumn("rate", F.when(F.col("samples") > 0, F.col("alerted_in_samples") / F.col("samples")))


def alert_episodes(spark: SparkSession, tables_dir: str, gap_hours: float = 6.0) -> DataFrame:
    """Each route's alerts grouped into episodes: alerts at most ``gap_hours`` apart join one.

    After one row per alert identity, an alert starts an episode when the route's previous alert
    is more than the gap before it; every alert then belongs to the latest start at or before it
    (a running maximum). Both steps use the bucketed series operators, so a route with very many
    alerts is not gathered in one task.
    """
    from sigmawatch.operators.ordering import previous_in_series, running_max_in_series

    a = tables(spark, tables_dir).narrow_alerts()
    route = ["s_zone", "r_zone", "test", "metric"]
    one = a.groupBy(*ALERT_IDENTITY).agg(F.min(F.struct("sample_timestamp", "s_zone", "r_zone", "sample_value"))
                                         .alias("_r")).select(
        *ALERT_IDENTITY, F.col("_r.s_zone").alias("s_zone"), F.col("_r.r_zone").alias("r_zone"),
        F.col("_r.sample_timestamp").alias("ts"), F.col("_r.sample_value").alias("sample_value"))
    prev = previous_in_series(one, route, "ts", "sample_uri", ["ts"])
    gap = F.col("ts") - F.col("prev_ts")
    marked = prev.withColumn("_start", F.when(F.col("prev_ts").isNull() | (gap > gap_hours * 3600.0), F.col("ts")))
    ep = running_max_in_series(marked.drop("prev_ts"), route, "ts", "sample_uri", "_start", "_episode")
    out = ep.groupBy(*route, "_episode").agg(
        F.min("ts").alias("_s"), F.max("ts").alias("_e"), F.count(F.lit(1)).alias("alerts"),
        F.max("sample_value").alias("max_sample_value"))
    return out.select(*route, epoch_to_timestamp("_s").alias("start"), epoch_to_timestamp("_e").alias("end"),
                      "alerts", "max_sample_value")


def alert_recurrence(spark: SparkSession, tables_dir: str, min_days: int = 3) -> DataFrame:
    """Routes that alerted on at least ``min_days`` distinct UTC days."""
    a = tables(spark, tables_dir).narrow_alerts().withColumn("_d", utc_date_of_epoch("sample_timestamp"))
    g = a.groupBy("s_zone", "r_zone", "test", "metric").agg(
        F.countDistinct("_d").alias("days"), F.countDistinct("sample_uri").alias("alerts"),
        F.min("_d").alias("first_day"), F.max("_d").alias("last_day"))
    return g.where(F.col("days") >= min_days)


def alert_severity_top(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Per UTC day, the ``top`` alerts furthest from their mean in standard deviations."""
    a = tables(spark, tables_dir).narrow_alerts()
    others = [c for c in a.columns if c not in ALERT_IDENTITY]
    ordered = ["sample_timestamp", "std_dev"] + [c for c in others if c not in ("sample_timestamp", "std_dev")]
    one = a.groupBy(*ALERT_IDENTITY).agg(F.max(F.struct(*ordered)).alias("_r")).select(
        *ALERT_IDENTITY, *[F.col(f"_r.{c}").alias(c) for c in ordered])
    dev = F.when(F.col("std_dev") != 0, F.abs(F.col("sample_value") - F.col("hist_avg")) / F.col("std_dev"))
    scored = one.withColumns({"deviation": dev, "day": utc_date_of_epoch("sample_timestamp")}).where(
        F.col("deviation").isNotNull())
    w = Window.partitionBy("day").orderBy(F.col("deviation").desc(), F.col("sample_uri"))
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= top)
    return ranked.select("day", "rank", "sample_uri", "test", "metric", "s_zone", "r_zone", "sample_value",
                         "hist_avg", "deviation")


def wide_alert_counts_by_network_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide alerts per metric and network configuration, split into high and low."""
    a = tables(spark, tables_dir).wide_alerts()
    others = [c for c in a.columns if c not in ALERT_IDENTITY]
    ordered = ["table_name", "alert_condition"] + [c for c in others if c not in ("table_name", "alert_condition")]
    one = a.groupBy(*ALERT_IDENTITY).agg(F.min(F.struct(*ordered)).alias("_r")).select(
        *ALERT_IDENTITY, *[F.col(f"_r.{c}").alias(c) for c in ordered])
    cfg = ["metric", "network_tier", "nic_type", "placement_group_style", "mtu"]
    return one.groupBy(*cfg).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("sample_value") > F.col("threshhold")).alias("high"),
        F.count_if(~(F.col("sample_value") > F.col("threshhold")) | F.col("sample_value").isNull()
                   | F.col("threshhold").isNull()).alias("low"),
        F.countDistinct("machine_type").alias("machine_types"))
