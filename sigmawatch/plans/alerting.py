"""Detection queries: each reads the tables below ``tables_dir`` and returns alert rows.

The run date ``as_of`` defaults to the newest UTC day of the sample table, which replays a stored
data set as of its last day; scheduled runs pass today's date.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmawatch.operators import keys as K
from sigmawatch.operators.detectors import (
    LATENCY,
    THROUGHPUT,
    DetectorSpec,
    NetworkSpec,
    detect,
    detect_scopes,
    detect_with_mark,
    history_stats,
    newest_per_series,
    network_history_detect,
)
from sigmawatch.operators.marks import last_alert_time
from sigmawatch.operators.samples import distinct_samples, series_columns
from sigmawatch.functions.timefmt import as_date, epoch_date_range
from sigmawatch.plans.common import run_date, tables


def _raw_run_date(t, as_of) -> dt.date:
    return run_date(as_of, t.raw_samples(), "timestamp", "epoch")


def latency_alerts(spark: SparkSession, tables_dir: str, as_of=None, k: float = 4, p: float = 0.05,
                   days: int = 10) -> DataFrame:
    """New ping 'Average Latency' samples above both upper bounds of their latest stored baseline."""
    t = tables(spark, tables_dir)
    spec = LATENCY.with_options(k=k, p=p, days=days)
    return detect(t.raw_samples(), t.latency_baselines(), t.narrow_alerts(), _raw_run_date(t, as_of), spec)


def throughput_alerts(spark: SparkSession, tables_dir: str, as_of=None, k: float = 5, p: float = 0.05,
                      days: int = 10) -> DataFrame:
    """New iperf 'Throughput' samples breaching high, or inside the moderate low band."""
    t = tables(spark, tables_dir)
    spec = THROUGHPUT.with_options(k=k, p=p, days=days)
    return detect(t.raw_samples(), t.throughput_baselines(), t.narrow_alerts(), _raw_run_date(t, as_of), spec)


def throughput_drop_alerts(spark: SparkSession, tables_dir: str, as_of=None, k: float = 5,
                           p: float = 0.05, days: int = 10) -> DataFrame:
    """Throughput detection with the symmetric low rule, so severe drops alert too."""
    t = tables(spark, tables_dir)
    spec = THROUGHPUT.with_options(k=k, p=p, days=days, low_rule="symmetric")
    return detect(t.raw_samples(), t.throughput_baselines(), t.narrow_alerts(), _raw_run_date(t, as_of), spec)


def metric_alerts(spark: SparkSession, tables_dir: str, test: str = "iperf", metric: str = "Throughput",
                  baseline_table: str = "throughput_baselines", keys: list[str] | None = None,
                  k: float = 1, p: float = 0.15, days: int = 10, as_of=None, sides: str = "both",
                  low_rule: str = "band", cold_start: str = "none") -> DataFrame:
    """Parameterized detection: any test and metric against a chosen baseline table.

    ``keys`` default to the series columns of the chosen baseline table. Results always carry the
    18 narrow columns (``labels`` included).
    """
    t = tables(spark, tables_dir)
    if keys is None:
        keys = K.THROUGHPUT_KEYS if baseline_table == "throughput_baselines" else K.LATENCY_KEYS
    spec = DetectorSpec(test, metric, tuple(keys), k=k, p=p, days=days, sides=sides,
                        low_rule=low_rule, cold_start=cold_start, labels=True)
    return detect(t.raw_samples(), t.read(baseline_table), t.narrow_alerts(), _raw_run_date(t, as_of), spec)


def point_in_time_latency_alerts(spark: SparkSession, tables_dir: str, as_of=None, k: float = 4,
                                 p: float = 0.05, days: int = 10) -> DataFrame:
    """Latency detection where a sample meets the newest snapshot dated on or before its day."""
    t = tables(spark, tables_dir)
    spec = LATENCY.with_options(k=k, p=p, days=days)
    return detect(t.raw_samples(), t.latency_baselines(), t.narrow_alerts(), _raw_run_date(t, as_of), spec,
                  point_in_time=True)


def point_in_time_throughput_alerts(spark: SparkSession, tables_dir: str, as_of=None, k: float = 5,
                                    p: float = 0.05, days: int = 10) -> DataFrame:
    """Throughput detection where a sample meets the newest snapshot dated on or before its day."""
    t = tables(spark, tables_dir)
    spec = THROUGHPUT.with_options(k=k, p=p, days=days)
    return detect(t.raw_samples(), t.throughput_baselines(), t.narrow_alerts(), _raw_run_date(t, as_of),
                  spec, point_in_time=True)


def scheduled_alert_run(spark: SparkSession, tables_dir: str, as_of=None, event=None) -> DataFrame:
    """Latency then throughput detection into one narrow result (throughput rows: labels NULL).

    Both marks are read from the alerts table as it was before the run; their scopes are
    disjoint, so evaluating both first gives the same rows as running them one after the other.
    The trigger ``event`` payload is accepted and ignored.
    """
    t = tables(spark, tables_dir)
    day = _raw_run_date(t, as_of)
    alerts = t.narrow_alerts()
    scoped = [(spec, base, last_alert_time(alerts, "sample_timestamp", test=spec.test, metric=spec.metric))
              for spec, base in ((LATENCY, t.latency_baselines()), (THROUGHPUT, t.throughput_baselines()))]
    return detect_scopes(t.raw_samples(), scoped, day)


def backfill_latency_alerts(spark: SparkSession, tables_dir: str, first=None, last=None, k: float = 4,
                            p: float = 0.05, days: int = 10, span_days: int = 7) -> DataFrame:
    """Latency detection for each day of [first, last] in order, each day seeing earlier days' rows.

    The mark of a day is the newest of the stored mark and the rows produced for earlier days;
    it only rises, so a sample is reported for at most one day. ``last`` defaults to the newest
    sample day and ``first`` to ``span_days - 1`` days before it.

    The newest snapshot of a series is the same for every day (a day only decides whether it is
    fresh enough), so the breaching samples of the whole range are found in one pass and
    materialized; each day then only gates that small set by its freshness and its mark.
    """
    from sigmawatch.sources.sinks import materialize

    t = tables(spark, tables_dir)
    last_day = _raw_run_date(t, last)
    first_day = as_date(first) if first is not None else last_day - dt.timedelta(days=span_days - 1)
    spec = LATENCY.with_options(k=k, p=p, days=days)
    mark = last_alert_time(t.narrow_alerts(), "sample_timestamp", test=spec.test, metric=spec.metric)
    if mark is None:
        return detect_with_mark(t.raw_samples(), t.latency_baselines(), last_day, spec, None)
    wide = spec.with_options(sample_days=spec.sample_days + (last_day - first_day).days,
                             max_age=spec.max_age + (last_day - first_day).days)
    found = detect_with_mark(t.raw_samples(), t.latency_baselines(), last_day, wide, mark, order=False)
    found = materialize(found.withColumn("_day", F.to_date(F.substring("sample_date", 1, 10)))
                        .withColumn("_entry", F.to_date("hist_entry_date")))
    parts = []
    day = first_day
    while day <= last_day:
        rows = found.where((F.col("_day") >= F.lit(day - dt.timedelta(days=spec.sample_days)))
                           & (F.col("_day") <= F.lit(day))
                           & (F.col("_entry") >= F.lit(day - dt.timedelta(days=spec.max_age)))
                           & (F.col("sample_timestamp") > F.lit(float(mark))))
        newest = rows.agg(F.max("sample_timestamp").alias("m")).first()["m"]
        parts.append(rows)
        if newest is not None:
            mark = max(mark, newest)
        day += dt.timedelta(days=1)
    return reduce(lambda a, b: a.unionByName(b), parts).drop("_day", "_entry").orderBy("sample_timestamp")


def _newest_wide_scope(alerts: DataFrame) -> tuple[str | None, str | None]:
    row = alerts.select(F.max(F.struct("sample_date", "test", "machine_type")).alias("s")).first()["s"]
    return (None, None) if row is None else (row["test"], row["machine_type"])


def network_history_alerts(spark: SparkSession, tables_dir: str, table: str = "typed_samples",
                           test_type: str | None = None, machine_type: str | None = None, k: float = 1,
                           p: float = 0.05, days: int = 10, as_of=None) -> DataFrame:
    """Newest sample of each advanced-network series against the mean and deviation of the rest.

    ``table`` names the typed sample table (a table below ``tables_dir``, a catalog table or a
    path). Candidates must be newer than the newest wide alert of (test_type, machine_type);
    without them, the scope of the newest wide alert is used.
    """
    t = tables(spark, tables_dir)
    typed = _typed_table(t, table)
    alerts = t.wide_alerts()
    if test_type is None or machine_type is None:
        test_type, machine_type = _newest_wide_scope(alerts)
    day = run_date(as_of, typed, "date_time", "timestamp")
    return network_history_detect(typed, alerts, day, table, NetworkSpec(k=k, p=p, days=days),
                                  test_type=test_type, machine_type=machine_type)


def all_scope_network_alerts(spark: SparkSession, tables_dir: str, table: str = "typed_samples",
                             k: float = 1, p: float = 0.05, days: int = 10, as_of=None) -> DataFrame:
    """Latest-versus-history detection for every test and machine type, each gated by its own mark."""
    t = tables(spark, tables_dir)
    typed = _typed_table(t, table)
    day = run_date(as_of, typed, "date_time", "timestamp")
    return network_history_detect(typed, t.wide_alerts(), day, table, NetworkSpec(k=k, p=p, days=days),
                                  mark_scope="own")


def _typed_table(t, table: str) -> DataFrame:
    from sigmawatch.sources.readers import read_named_table
    from sigmawatch.sources.schemas import TYPED_SAMPLES

    if table in ("typed_samples",):
        return t.typed_samples()
    return read_named_table(t.spark, table, TYPED_SAMPLES)


def raw_network_history_alerts(spark: SparkSession, tables_dir: str, as_of=None, days: int = 10,
                               k: float = 1, p: float = 0.05) -> DataFrame:
    """Latest-versus-history detection on raw netperf samples, per parsed series; no mark."""
    t = tables(spark, tables_dir)
    raw = t.raw_samples()
    day = run_date(as_of, raw, "timestamp", "epoch")
    rows = raw.where((F.col("test") == "netperf")
                     & F.col("metric").isin("TCP_RR_Latency_p50", "TCP_STREAM_Throughput")
                     & epoch_date_range("timestamp", day - dt.timedelta(days=days + 1), day))
    rows = distinct_samples(series_columns(rows).drop("labels"))
    newest = newest_per_series(rows, K.SERIES, "timestamp", ["value"])
    stats = history_stats(rows, newest, K.SERIES, K.SERIES, "timestamp", nan_ignored=True)
    hist = stats.select(*[F.col(c).alias("h_" + c) for c in stats.columns])
    cond = [newest[c].eqNullSafe(hist["h_" + c]) for c in K.SERIES]
    from sigmawatch.operators.rules import high_breach, low_breach

    v, mu, sd = F.col("value"), F.col("h_hist_avg"), F.col("h_std_dev")
    high = high_breach(v, mu, sd, k, p)
    low = low_breach(v, mu, sd, k, p, "band")
    joined = newest.join(hist, cond, "inner").where(high | low)
    return joined.select(*K.SERIES, "sample_uri", "value", mu.alias("hist_avg"), sd.alias("std_dev"),
                         F.col("h_n").alias("n"), F.when(high, "high").otherwise("low").alias("side"))
