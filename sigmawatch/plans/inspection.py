"""Queries that look at samples and at the detectors' inputs: parsing, windows, marks, ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmawatch.functions.labels import label_value
from sigmawatch.functions.timefmt import epoch_to_timestamp, utc_date
from sigmawatch.operators import keys as K
from sigmawatch.operators.baselines import usable_latest_baseline
from sigmawatch.operators.detectors import history_stats, network_window, newest_per_series
from sigmawatch.operators.marks import last_alert_instant, last_alert_time
from sigmawatch.operators.ordering import number_rows
from sigmawatch.operators.rules import high_breach, low_breach
from sigmawatch.operators.samples import (
    RAW_COLUMNS,
    distinct_samples,
    parse_samples,
    recent_samples,
    select_metric,
    since_mark,
    with_sample_date,
)
from sigmawatch.plans.common import run_date, tables

PARSED_ORDER = ["thedate", "vm1_zone", "vm2_zone", "sending_zone", "receiving_zone", "vm1_region", "vm2_region",
                "sending_region", "receiving_region", "machine_type", "ip_type", "sending_thread_count"]


def parse_sample_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw sample with its label dimensions as columns and a timestamp; copies kept."""
    t = tables(spark, tables_dir)
    return parse_samples(t.raw_samples()).select(*RAW_COLUMNS, *PARSED_ORDER)


TYPED_VIEW_COLUMNS = ["test", "metric", "value", "unit", "date_time", "sample_date", "vm_1_zone", "vm_2_zone",
                      "sending_zone", "receiving_zone", "sending_region", "receiving_region", "machine_type",
                      "ip_type", "sending_thread_count", "sample_uri", "run_uri", "labels"]


def typed_view(raw: DataFrame) -> DataFrame:
    """Raw samples as typed rows: parsed dimensions, a timestamp and its UTC date, one per sample."""
    parsed = parse_samples(distinct_samples(raw))
    return parsed.select(
        "test", "metric", "value", "unit", F.col("thedate").alias("date_time"),
        utc_date("thedate").alias("sample_date"), F.col("vm1_zone").alias("vm_1_zone"),
        F.col("vm2_zone").alias("vm_2_zone"), "sending_zone", "receiving_zone", "sending_region",
        "receiving_region", "machine_type", "ip_type", "sending_thread_count", "sample_uri", "run_uri", "labels")


def typed_sample_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw samples turned into typed samples, one row per sample_uri."""
    return typed_view(tables(spark, tables_dir).raw_samples())


def recent_sample_window(spark: SparkSession, tables_dir: str, test: str = "iperf", metric: str = "Throughput",
                         as_of=None, days: int = 2) -> DataFrame:
    """Samples of one test and metric whose UTC date is within the last ``days + 1`` calendar days."""
    t = tables(spark, tables_dir)
    raw = t.raw_samples()
    day = run_date(as_of, raw, "timestamp", "epoch")
    return with_sample_date(recent_samples(select_metric(raw, test, metric), day, days))


def samples_since_last_alert(spark: SparkSession, tables_dir: str, test: str = "ping",
                             metric: str = "Average Latency") -> DataFrame:
    """Samples of one test and metric strictly newer than the scope's last alert (none: empty)."""
    t = tables(spark, tables_dir)
    mark = last_alert_time(t.narrow_alerts(), "sample_timestamp", test=test, metric=metric)
    chosen = select_metric(t.raw_samples(), test, metric)
    if mark is None:
        return chosen.limit(0)
    return since_mark(chosen, mark)


def samples_hidden_by_mark(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Recent samples at or before their scope's mark, which incremental runs will never test."""
    t = tables(spark, tables_dir)
    raw, alerts = t.raw_samples(), t.narrow_alerts()
    day = run_date(as_of, raw, "timestamp", "epoch")
    parts = []
    for test, metric in (("ping", "Average Latency"), ("iperf", "Throughput")):
        mark = last_alert_time(alerts, "sample_timestamp", test=test, metric=metric)
        rows = distinct_samples(recent_samples(select_metric(raw, test, metric), day))
        if mark is not None:
            rows = rows.where(F.col("timestamp") <= F.lit(float(mark)))
        alerted = select_metric(alerts, test, metric).select("sample_uri")
        rows = rows.join(alerted, "sample_uri", "left_anti")
        mark_col = F.lit(None).cast("double") if mark is None else F.lit(float(mark))
        parts.append(rows.select("test", "metric", "sample_uri", "timestamp", mark_col.alias("mark"),
                                 (mark_col - F.col("timestamp")).alias("behind_s")))
    return parts[0].unionByName(parts[1])


def sample_breach_sides(spark: SparkSession, tables_dir: str, as_of=None, k: float = 4, p: float = 0.05,
                        days: int = 10) -> DataFrame:
    """Every recent ping latency sample against its latest baseline: side of the band and z-score."""
    t = tables(spark, tables_dir)
    raw = t.raw_samples()
    day = run_date(as_of, raw, "timestamp", "epoch")
    keys = K.LATENCY_KEYS
    samples = distinct_samples(parse_samples(recent_samples(select_metric(raw, "ping", "Average Latency"), day)))
    base = usable_latest_baseline(t.latency_baselines(), keys, day, days)
    b = base.select(*[F.col(c).alias("h_" + c) for c in base.columns])
    j = samples.join(b, [samples[c] == b["h_" + c] for c in keys], "inner")
    v, mu, sd = F.col("value"), F.col("h_hist_avg"), F.col("h_std_dev")
    side = (F.when(high_breach(v, mu, sd, k, p), "high")
            .when(low_breach(v, mu, sd, k, p, "band"), "low_band")
            .when(low_breach(v, mu, sd, k, p, "symmetric"), "low_severe")
            .otherwise("none"))
    z = F.when(sd.isNotNull() & (sd != 0), (v - mu) / sd)
    return j.select("sample_uri", "value", mu.alias("hist_avg"), sd.alias("std_dev"), z.alias("z"), side.alias("side"))


RANK_OUTPUT = ["sending_region", "receiving_region", "sending_zone", "receiving_zone", "machine_type", "ip_type",
               "test", "metric", "unit", "vm_1_gce_egress_bandwidth_tier", "vm_1_gce_nic_type", "network_tier",
               "vm_1_placement_group_style", "vm_1_mtu", "sending_thread_count", "value", "date_time",
               "sample_uri", "run_uri"]


def rank_samples_by_recency(spark: SparkSession, tables_dir: str, as_of=None, days: int = 10) -> DataFrame:
    """Typed samples of the history window numbered newest first within each series."""
    t = tables(spark, tables_dir)
    typed = t.typed_samples()
    day = run_date(as_of, typed, "date_time", "timestamp")
    rows = network_window(typed, day, days)
    ranked = number_rows(rows, K.NETWORK_RANK_KEYS, "date_time", "sample_uri", descending=True,
                         out="row_num")
    return ranked.select(*RANK_OUTPUT, "row_num")


def series_history_stats(spark: SparkSession, tables_dir: str, as_of=None, days: int = 10) -> DataFrame:
    """Mean and sample deviation of each advanced-network series' window without its newest row."""
    t = tables(spark, tables_dir)
    typed = t.typed_samples()
    day = run_date(as_of, typed, "date_time", "timestamp")
    rows = network_window(typed, day, days)
    newest = newest_per_series(rows, K.NETWORK_RANK_KEYS, "date_time", ["value", "test", "run_uri"])
    stats = history_stats(rows, newest, K.NETWORK_RANK_KEYS, K.NETWORK_GROUP_KEYS, "date_time")
    return stats.select(
        "sending_region", "receiving_region", "sending_zone", "receiving_zone", "machine_type", "ip_type",
        "vm_1_gce_egress_bandwidth_tier", "vm_1_gce_nic_type", "network_tier", "vm_1_placement_group_style",
        "vm_1_mtu", "sending_thread_count", "unit", "test", "metric",
        F.lit(days).cast("long").alias("hist_range_days"), "n", "hist_avg", "std_dev")


def latest_sample_per_series(spark: SparkSession, tables_dir: str, as_of=None, days: int = 10,
                             test_type: str | None = None, machine_type: str | None = None) -> DataFrame:
    """The newest sample of each advanced-network series, kept only if newer than the job's mark."""
    from sigmawatch.plans.alerting import _newest_wide_scope

    t = tables(spark, tables_dir)
    typed, alerts = t.typed_samples(), t.wide_alerts()
    day = run_date(as_of, typed, "date_time", "timestamp")
    if test_type is None or machine_type is None:
        test_type, machine_type = _newest_wide_scope(alerts)
    mark = last_alert_instant(alerts, "sample_date", test=test_type, machine_type=machine_type)
    rows = network_window(typed, day, days)
    newest = newest_per_series(rows, K.NETWORK_RANK_KEYS, "date_time", ["value", "test", "run_uri"])
    if mark is None:
        return newest.select(*RANK_OUTPUT).limit(0)
    return newest.where(F.col("date_time") > mark).select(*RANK_OUTPUT)


# Unit conversion factors to the canonical unit of each family.
UNIT_FACTORS = {
    "us": ("us", 1.0), "ms": ("us", 1000.0), "s": ("us", 1_000_000.0), "seconds": ("us", 1_000_000.0),
    "Mbits/sec": ("Mbits/sec", 1.0), "Gbits/sec": ("Mbits/sec", 1000.0), "Kbits/sec": ("Mbits/sec", 0.001),
}


def normalized_metric_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed samples with latency in microseconds and throughput in Mbit/s; other units unchanged."""
    t = tables(spark, tables_dir)
    typed = t.typed_samples()
    canon = F.create_map(*[x for u, (c, _) in UNIT_FACTORS.items() for x in (F.lit(u), F.lit(c))])
    factor = F.create_map(*[x for u, (_, f) in UNIT_FACTORS.items() for x in (F.lit(u), F.lit(f))])
    known = F.col("unit").isin(*UNIT_FACTORS)
    return typed.select(
        "sample_uri", "metric", "unit", "value",
        F.when(known, canon[F.col("unit")]).otherwise(F.col("unit")).alias("unit_norm"),
        F.when(known, F.col("value") * factor[F.col("unit")]).otherwise(F.col("value")).alias("value_norm"),
        known.alias("converted"))


def label_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label key: samples carrying it, carrying it empty or more than once, distinct values."""
    raw = tables(spark, tables_dir).raw_samples().where("labels IS NOT NULL")
    # Samples of a run share their labels: samples are told apart by a hash of the text, and each text is read once.
    texts = raw.select("labels").distinct().withColumn("_text", F.xxhash64("labels"))
    carried = raw.groupBy("sample_uri").agg(F.min(F.xxhash64("labels")).alias("_text")).groupBy("_text").agg(
        F.count(F.lit(1)).alias("_samples"))
    pieces = F.filter(F.regexp_extract_all("labels", F.lit(r"\|([^|]*)\|"), 0), lambda p: p.rlike(r"^\|[^:|]*:"))
    pairs = F.transform(pieces, lambda p: F.struct(
        F.regexp_extract(p, r"^\|([^:|]*):", 1).alias("key"), F.regexp_extract(p, r"^\|[^:|]*:(.*)\|$", 1).alias("val")))
    keyed = texts.join(carried, "_text").select("_samples", pairs.alias("_pairs")).select(
        "_samples", "_pairs", F.explode(F.array_distinct("_pairs.key")).alias("label_key"))
    values = keyed.select("_samples", "label_key", F.expr("filter(_pairs, p -> p.key = label_key).val").alias("_values"))
    per_value = values.groupBy("label_key", F.col("_values")[0].alias("_first")).agg(
        F.sum("_samples").alias("_samples"), F.sum(F.when(F.size("_values") >= 2, F.col("_samples")).otherwise(0)).alias("_repeated"),
        F.max(F.array_max(F.transform("_values", F.length))).alias("_len"))
    return per_value.groupBy("label_key").agg(
        F.sum("_samples").alias("samples"),
        F.sum(F.when(F.col("_first") == "", F.col("_samples")).otherwise(0)).alias("empty"),
        F.sum("_repeated").alias("repeated"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.max("_len").cast("long").alias("max_value_length"))


def duplicate_sample_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples stored more than once, with copy counts and whether the copies differ."""
    t = tables(spark, tables_dir)
    raw = t.raw_samples()
    # Only rows of repeated samples are compared in full.
    again = raw.groupBy(F.col("sample_uri").alias("_uri")).count().where("count >= 2")
    raw = raw.join(again, raw["sample_uri"].eqNullSafe(again["_uri"]), "left_semi")
    # NaN compares equal to NaN in grouping, NULLs group together: a distinct full row.
    distinct_rows = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    per_uri = distinct_rows.groupBy("sample_uri").agg(
        F.sum("_c").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"),
        F.min(F.struct("timestamp", "test", "metric")).alias("_first"))
    return per_uri.where(F.col("copies") >= 2).select(
        "sample_uri", F.col("copies").cast("long"), "distinct_rows", "_first.test", "_first.metric",
        "_first.timestamp")


def sample_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per test, metric and validation problem (a row counts under each that applies)."""
    t = tables(spark, tables_dir)
    raw = t.raw_samples()
    dims = raw.select(
        "test", "metric", "sample_uri",
        F.col("value").isNull().alias("null_value"),
        (F.col("value").isNotNull() & F.isnan("value")).alias("nan_value"),
        (F.col("value") < 0).alias("negative_value"),
        F.col("labels").isNull().alias("null_labels"),
        (F.col("labels").isNotNull() & (F.instr("labels", "|ip_type:") == 0)).alias("no_ip_type"),
        (label_value("labels", "ip_type") == "").alias("empty_ip_type"),
        ((F.size(F.split(F.coalesce(label_value("labels", "sending_zone"), F.lit("a-b-c")), "-")) < 3)
         | (F.size(F.split(F.coalesce(label_value("labels", "receiving_zone"), F.lit("a-b-c")), "-")) < 3))
        .alias("odd_zone"),
        F.col("labels").rlike(r"\|[^:|]*:(\s[^|]*|[^|]*\s)\|").alias("untrimmed"),
    )
    problems = ["null_value", "nan_value", "negative_value", "null_labels", "no_ip_type", "empty_ip_type",
                "odd_zone", "untrimmed"]
    # One aggregate per (test, metric), then one row per problem: no per-row fan-out.
    per_scope = dims.groupBy("test", "metric").agg(
        *[F.count_if(F.coalesce(F.col(p), F.lit(False))).alias(p) for p in problems])
    stacked = per_scope.unpivot(["test", "metric"], problems, "problem", "rows")
    counted = stacked.where(F.col("rows") > 0)
    # Repeats: every copy after the first of a sample_uri, counted in the scope of its rows.
    rep = raw.groupBy("test", "metric", "sample_uri").agg(F.count(F.lit(1)).alias("_n"))
    repeated = (rep.groupBy("test", "metric").agg(F.sum(F.col("_n") - 1).alias("rows"))
                .where(F.col("rows") > 0).select("test", "metric", F.lit("repeated").alias("problem"),
                                                 F.col("rows").cast("long")))
    return counted.unionByName(repeated)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per benchmark run: tests, route, sample count, time span, runtime and invalid samples."""
    t = tables(spark, tables_dir)
    s = distinct_samples(t.raw_samples())
    invalid = F.col("value").isNull() | F.isnan("value") | (F.col("value") < 0)
    runtime = F.when(F.col("metric") == "End to End Runtime", F.col("value"))
    per_run = s.groupBy("run_uri").agg(
        F.count(F.lit(1)).alias("samples"),
        F.array_join(F.array_sort(F.collect_set("test")), ",").alias("tests"),
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"),
        F.min(F.struct("sample_uri", "labels")).alias("_lab"),
        F.max(runtime).alias("runtime_s"),
        F.count_if(invalid).alias("invalid"))
    return per_run.select(
        "run_uri", "samples", "tests", epoch_to_timestamp("_first").alias("first_time"),
        epoch_to_timestamp("_last").alias("last_time"),
        label_value(F.col("_lab.labels"), "sending_zone").alias("sending_zone"),
        label_value(F.col("_lab.labels"), "receiving_zone").alias("receiving_zone"),
        "runtime_s", "invalid")
