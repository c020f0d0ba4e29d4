"""The detectors: samples against stored baselines (narrow alerts) and the newest sample of a
series against its own recent history (wide alerts).

Plans are declarative: filters on test, metric and time reach the Parquet scan, the newest
baseline is picked by an aggregate, and the sample/baseline join is a plain equi-join that AQE
turns into a broadcast when the baseline side is small at run time, or a skew-split sort-merge
join when it is not.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmawatch.functions.timefmt import (
    literal_number_text,
    number_text,
    timestamp_date_range,
    timestamp_text,
    utc_date,
)
from sigmawatch.operators import keys as K
from sigmawatch.operators.baselines import point_in_time_baselines, usable_latest_baseline
from sigmawatch.operators.marks import last_alert_instant, last_alert_time, wide_marks
from sigmawatch.operators.rules import (
    alert_flag,
    alert_message,
    breach,
    breached_threshold,
    sigma_bounds,
)
from sigmawatch.operators.samples import parse_samples, recent_samples, select_metric, since_mark
from sigmawatch.sources.schemas import NARROW_ALERTS, WIDE_ALERTS

NARROW_COLUMNS = [f.name for f in NARROW_ALERTS.fields]
WIDE_COLUMNS = [f.name for f in WIDE_ALERTS.fields]


@dataclass(frozen=True)
class DetectorSpec:
    """One detection query against stored baselines.

    ``keys`` are the series columns joined between parsed samples and baselines. ``sides`` is
    'high' or 'both'; ``low_rule`` 'band' or 'symmetric'; ``cold_start`` 'none' (no mark, no
    rows) or 'all' (no mark, no limit). ``high_join`` adds ``value > upper sigma bound`` to the
    join itself, as the latency detector does. ``extra_columns`` appends parsed sample columns
    (for example ``machine_type``, ``ip_type``, ``sending_thread_count``) after the narrow layout,
    which otherwise cannot tell apart series that differ only in those.
    """

    test: str
    metric: str
    keys: tuple[str, ...]
    k: float
    p: float = 0.05
    days: int = 10
    max_age: int = 30
    sample_days: int = 2
    sides: str = "both"
    low_rule: str = "band"
    cold_start: str = "none"
    high_join: bool = False
    labels: bool = True
    digits: int = 2
    threshold_digits: int = 3
    extra_columns: tuple[str, ...] = ()

    def with_options(self, **changes) -> DetectorSpec:
        return replace(self, **changes)


LATENCY = DetectorSpec("ping", "Average Latency", tuple(K.LATENCY_KEYS), k=4, sides="high",
                       high_join=True, labels=True)
THROUGHPUT = DetectorSpec("iperf", "Throughput", tuple(K.THROUGHPUT_KEYS), k=5, sides="both",
                          labels=False)


def narrow_columns(spec: DetectorSpec) -> list[str]:
    base = NARROW_COLUMNS if spec.labels else [c for c in NARROW_COLUMNS if c != "labels"]
    return base + list(spec.extra_columns)


def _empty(spark, columns: list[str], schema) -> DataFrame:
    fields = [f for f in schema.fields if f.name in columns]
    from pyspark.sql.types import StructType

    return spark.createDataFrame([], StructType(fields))


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def _narrow_columns(spec: DetectorSpec) -> dict[str, Column]:
    """The narrow alert columns of a joined (sample, ``h_`` baseline) row, by name."""
    v, mu, sd = F.col("value"), F.col("h_hist_avg"), F.col("h_std_dev")
    cols = {
        "s_reg": F.col("h_sending_region"),
        "r_reg": F.col("h_receiving_region"),
        "s_zone": F.col("h_sending_zone"),
        "r_zone": F.col("h_receiving_zone"),
        "hist_avg": F.round(mu, spec.digits),
        "threshhold": breached_threshold(v, mu, sd, spec.k, spec.threshold_digits),
        "sample_value": F.round(v, spec.digits),
        "alert": alert_flag(v, mu, sd, spec.k),
        "sample_date": timestamp_text("thedate"),
        "test": F.col("test"),
        "metric": F.col("h_metric"),
        "hist_entry_date": F.col("h_entry_date").cast("string"),
        "std_dev": sd,
        "alert_condition": alert_message(v, mu, sd, spec.k, spec.digits, k_text=literal_number_text(spec.k)),
        "run_uri": F.col("run_uri"),
        "sample_uri": F.col("sample_uri"),
        "sample_timestamp": F.col("timestamp"),
        "labels": F.col("labels") if spec.labels else F.lit(None).cast("string"),
    }
    for extra in spec.extra_columns:
        cols[extra] = F.col(extra)
    return cols


def _narrow_rows(joined: DataFrame, spec: DetectorSpec) -> DataFrame:
    cols = _narrow_columns(spec)
    return joined.select(*[cols[c].alias(c) for c in narrow_columns(spec)])


def candidate_samples(samples: DataFrame, spec: DetectorSpec, as_of: dt.date, mark: float | None) -> DataFrame:
    """Parsed samples of the spec's scope, recent, and newer than the mark."""
    chosen = since_mark(recent_samples(select_metric(samples, spec.test, spec.metric), as_of, spec.sample_days), mark)
    return parse_samples(chosen)


def detect_with_mark(samples: DataFrame, baselines: DataFrame, as_of: dt.date, spec: DetectorSpec,
                     mark: float | None, *, point_in_time: bool = False, order: bool = True) -> DataFrame:
    """Alert rows of one detector given its mark (None: no earlier alert in scope)."""
    cols = narrow_columns(spec)
    if mark is None and spec.cold_start == "none":
        return _empty(samples.sparkSession, cols, NARROW_ALERTS).select(
            *[F.col(c) for c in cols if c in NARROW_COLUMNS],
            *[F.lit(None).cast("string").alias(c) for c in spec.extra_columns])
    if spec.cold_start not in ("none", "all"):
        raise ValueError(f"unknown cold_start {spec.cold_start!r}")
    keys = list(spec.keys)
    cand = candidate_samples(samples, spec, as_of, mark)
    if point_in_time:
        first = as_of - dt.timedelta(days=spec.sample_days)
        base = _prefixed(point_in_time_baselines(baselines, keys, first, as_of, spec.days, spec.max_age), "h_")
        cond = [cand[k] == base["h_" + k] for k in keys]
        cond.append(utc_date(cand["thedate"]) == base["h_day"])
    else:
        base = _prefixed(usable_latest_baseline(baselines, keys, as_of, spec.days, spec.max_age), "h_")
        cond = [cand[k] == base["h_" + k] for k in keys]
    if spec.high_join:
        upper, _ = sigma_bounds(base["h_hist_avg"], base["h_std_dev"], spec.k)
        cond.append(cand["value"] > upper)
    joined = cand.join(base, cond, "inner").where(
        breach("value", "h_hist_avg", "h_std_dev", spec.k, spec.p, spec.sides, spec.low_rule))
    out = _narrow_rows(joined, spec)
    return out.orderBy("sample_timestamp") if order else out


def detect(samples: DataFrame, baselines: DataFrame, alerts: DataFrame, as_of: dt.date,
           spec: DetectorSpec, *, point_in_time: bool = False, order: bool = True) -> DataFrame:
    """One detection run: the mark of the spec's scope, then new samples against baselines."""
    mark = last_alert_time(alerts, "sample_timestamp", test=spec.test, metric=spec.metric)
    return detect_with_mark(samples, baselines, as_of, spec, mark, point_in_time=point_in_time, order=order)


# ---------------------------------------------------------------------------------------------
# Newest sample against its own recent history.


def network_window(typed: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Typed samples of the tested metrics whose UTC date is in [as_of - days - 1, as_of]."""
    return typed.where(F.col("metric").isin(*K.NETWORK_METRICS)
                       & timestamp_date_range("date_time", as_of - dt.timedelta(days=days + 1), as_of))


def newest_per_series(rows: DataFrame, rank_keys: list[str], time_col: str, carry: list[str]) -> DataFrame:
    """The newest row of each series (ties: larger sample_uri), by aggregate, with ``carry`` columns."""
    fields = [time_col, "sample_uri"] + [c for c in carry if c not in (time_col, "sample_uri")]
    picked = rows.groupBy(*rank_keys).agg(F.max(F.struct(*fields)).alias("_c"))
    return picked.select(*rank_keys, *[F.col(f"_c.{c}").alias(c) for c in fields])


def history_stats(rows: DataFrame, newest: DataFrame, rank_keys: list[str], group_keys: list[str],
                  time_col: str, *, nan_ignored: bool = False) -> DataFrame:
    """Mean and sample deviation per ``group_keys`` of all rows except each series' newest row.

    Exactly one row, the series' newest, is left out; other stored copies of it stay in the
    history. Each row is tagged by an equi-join with its series' newest identity (one row per
    series, so AQE can broadcast it), then one grouped aggregate, which combines map-side, gives
    the statistics; the rare extra copies are merged in with the parallel-variance formula.
    Groups left with no rows have no statistics row.
    """
    c = newest.select(*[F.col(k).alias("_n_" + k) for k in rank_keys],
                      F.col(time_col).alias("_n_time"), F.col("sample_uri").alias("_n_uri"))
    cond = [rows[k].eqNullSafe(c["_n_" + k]) for k in rank_keys]
    tagged = rows.join(c, cond, "inner")
    is_newest = (F.col(time_col) == F.col("_n_time")) & (F.col("sample_uri") == F.col("_n_uri"))
    value = F.col("value")
    if nan_ignored:
        value = F.when(~F.isnan(value), value)
    hist_value = F.when(~is_newest, value)
    agg = tagged.groupBy(*group_keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(is_newest).alias("_m"),
        F.count(hist_value).alias("_na"),
        F.avg(hist_value).alias("_mean_a"),
        F.stddev_samp(hist_value).alias("_sd_a"),
        F.max(F.when(is_newest, value)).alias("_vc"),
    )
    extra = F.when((F.col("_m") > 1) & F.col("_vc").isNotNull(), F.col("_m") - 1).otherwise(F.lit(0))
    n_a, mean_a, sd_a, vc = F.col("_na"), F.col("_mean_a"), F.col("_sd_a"), F.col("_vc")
    n = n_a + extra
    m2_a = F.when(n_a >= 2, sd_a * sd_a * (n_a - 1)).otherwise(F.lit(0.0))
    delta = vc - mean_a
    mean = (F.when(extra == 0, mean_a).when(n_a == 0, vc)
            .otherwise(mean_a + delta * extra / n))
    m2 = F.when(n_a == 0, F.lit(0.0)).otherwise(m2_a + delta * delta * n_a * extra / n)
    std = F.when(extra == 0, sd_a).when(n >= 2, F.sqrt(m2 / (n - 1)))
    return (agg.where(F.col("_rows") - F.when(F.col("_m") > 0, 1).otherwise(0) > 0)
            .select(*group_keys, n.cast("long").alias("n"), mean.alias("hist_avg"), std.alias("std_dev")))


@dataclass(frozen=True)
class NetworkSpec:
    """The latest-versus-history job's parameters.

    ``message`` 'literal' writes '1 std devs' and prints the history length in the 'below' text,
    as the stored job does; 'accurate' writes k and the mean.
    """

    k: float = 1.0
    p: float = 0.05
    days: int = 10
    digits: int = 5
    message: str = "literal"


def network_candidates_and_history(typed: DataFrame, as_of: dt.date, spec: NetworkSpec):
    rows = network_window(typed, as_of, spec.days)
    carry = ["value", "test", "run_uri"]
    newest = newest_per_series(rows, K.NETWORK_RANK_KEYS, "date_time", carry)
    stats = history_stats(rows, newest, K.NETWORK_RANK_KEYS, K.NETWORK_GROUP_KEYS, "date_time")
    return newest, stats


def _wide_rows(joined: DataFrame, spec: NetworkSpec, table_name: str) -> DataFrame:
    v, mu, sd = F.col("value"), F.col("h_hist_avg"), F.col("h_std_dev")
    if spec.message == "literal":
        k_text = "1"
        below = number_text(F.round(F.lit(spec.days).cast("double"), spec.digits), spec.digits)
    else:
        k_text, below = literal_number_text(spec.k), None
    return joined.select(
        F.col("h_sending_region").alias("sending_region"),
        F.col("h_receiving_region").alias("receiving_region"),
        F.col("h_sending_zone").alias("sending_zone"),
        F.col("h_receiving_zone").alias("receiving_zone"),
        F.col("test"), F.col("metric"), F.col("machine_type"),
        F.lit(spec.days).cast("long").alias("hist_range_days"),
        F.col("vm_1_mtu").cast("string").alias("mtu"),
        F.col("vm_1_gce_egress_bandwidth_tier").alias("egress_bandwidth_tier"),
        F.col("vm_1_gce_nic_type").alias("nic_type"),
        F.col("network_tier"),
        F.col("vm_1_placement_group_style").alias("placement_group_style"),
        F.round(mu, spec.digits).alias("hist_avg"),
        F.round(v, spec.digits).alias("sample_value"),
        F.col("date_time").alias("sample_date"),
        timestamp_text("date_time").alias("sample_date_str"),
        F.col("run_uri"), F.col("sample_uri"),
        breached_threshold(v, mu, sd, spec.k, spec.digits).alias("threshhold"),
        alert_flag(v, mu, sd, spec.k).alias("alert"),
        alert_message(v, mu, sd, spec.k, spec.digits, k_text=k_text, below_mean=below).alias("alert_condition"),
        F.lit(table_name).alias("table_name"),
        F.col("sending_thread_count"),
    )


def network_history_detect(typed: DataFrame, alerts: DataFrame, as_of: dt.date, table_name: str,
                           spec: NetworkSpec = NetworkSpec(), *, test_type: str | None = None,
                           machine_type: str | None = None, mark_scope: str = "single") -> DataFrame:
    """Newest sample of each advanced-network series against the rest of its recent window.

    ``mark_scope='single'`` gates every candidate by the newest wide alert of (test_type,
    machine_type), no such alert meaning no rows. ``'own'`` gates each candidate by the mark of
    its own test and machine type and keeps candidates whose scope has none.
    """
    newest, stats = network_candidates_and_history(typed, as_of, spec)
    if mark_scope == "single":
        mark = last_alert_instant(alerts, "sample_date", test=test_type, machine_type=machine_type)
        if mark is None:
            return _empty(typed.sparkSession, WIDE_COLUMNS, WIDE_ALERTS)
        newest = newest.where(F.col("date_time") > mark)
    elif mark_scope == "own":
        marks = wide_marks(alerts).select(F.col("test").alias("_m_test"), F.col("machine_type").alias("_m_mt"),
                                          F.col("last_sample_date").alias("_mark"))
        gated = newest.join(marks, (newest["test"] == marks["_m_test"]) & (newest["machine_type"] == marks["_m_mt"]),
                            "left")
        newest = gated.where(F.col("_mark").isNull() | (F.col("date_time") > F.col("_mark"))).drop(
            "_m_test", "_m_mt", "_mark")
    else:
        raise ValueError(f"unknown mark scope {mark_scope!r}")
    hist = _prefixed(stats, "h_")
    cond = [newest[k] == hist["h_" + k] for k in K.NETWORK_JOIN_KEYS]
    joined = newest.join(hist, cond, "inner").where(
        breach("value", "h_hist_avg", "h_std_dev", spec.k, spec.p, "both", "band"))
    return _wide_rows(joined, spec, table_name)


# ---------------------------------------------------------------------------------------------
# Several detectors in one pass.


def detect_scopes(samples: DataFrame, scoped: list[tuple[DetectorSpec, DataFrame, float | None]],
                  as_of: dt.date, *, order: bool = True) -> DataFrame:
    """Run several detectors over one scan of the samples and one join.

    ``scoped`` lists (spec, baselines, mark). The specs must have disjoint (test, metric) scopes.
    Samples of all scopes are read and parsed once; each scope's chosen baselines are tagged with
    the scope number (and the thread count where the scope keys on it, '' otherwise) and unioned,
    so a single equi-join serves every scope. Rows carry the 18 narrow columns; ``labels`` is NULL
    for scopes whose spec does not keep it. Equal to the union of ``detect_with_mark`` per scope.
    """
    live = [(i, spec, base, mark) for i, (spec, base, mark) in enumerate(scoped)
            if not (mark is None and spec.cold_start == "none")]
    if not live:
        return _empty(samples.sparkSession, NARROW_COLUMNS, NARROW_ALERTS)
    window_days = max(spec.sample_days for _, spec, _, _ in live)
    take = F.lit(False)
    scope = F.lit(None).cast("int")
    for i, spec, _, mark in reversed(live):
        in_scope = (F.col("test") == F.lit(spec.test)) & (F.col("metric") == F.lit(spec.metric))
        scope = F.when(in_scope, F.lit(i)).otherwise(scope)
        cond = in_scope & recent_window(spec.sample_days, as_of)
        if mark is not None:
            cond = cond & (F.col("timestamp") > F.lit(float(mark)))
        take = take | cond
    chosen = recent_samples(samples, as_of, window_days).where(take)
    parsed = parse_samples(chosen).withColumn("_scope", scope)
    threads = {i for i, spec, _, _ in live if "sending_thread_count" in spec.keys}
    parsed = parsed.withColumn("_tc", F.when(F.col("_scope").isin(*threads), F.col("sending_thread_count"))
                               .otherwise(F.lit("")) if threads else F.lit(""))
    parts = []
    for i, spec, base, _ in live:
        keys = [k for k in spec.keys if k != "sending_thread_count"]
        latest = usable_latest_baseline(base, list(spec.keys), as_of, spec.days, spec.max_age)
        tc = F.col("sending_thread_count") if i in threads else F.lit("")
        parts.append(latest.select(*keys, "entry_date", "hist_avg", "std_dev", F.lit(i).alias("_scope"),
                                   tc.alias("_tc")))
    base_all = parts[0]
    for p in parts[1:]:
        base_all = base_all.unionByName(p)
    base_all = _prefixed(base_all, "h_")
    join_keys = list(K.BASE) + ["_scope", "_tc"]
    joined = parsed.join(base_all, [parsed[k] == base_all["h_" + k] for k in join_keys], "inner")
    rule, rows = None, None
    for i, spec, _, _ in live:
        ok = breach("value", "h_hist_avg", "h_std_dev", spec.k, spec.p, spec.sides, spec.low_rule)
        rule = F.when(F.col("_scope") == i, ok) if rule is None else rule.when(F.col("_scope") == i, ok)
    joined = joined.where(rule)
    # One projection; each column picks its scope's expression, so the join is computed once.
    per_scope = [(i, _narrow_columns(spec)) for i, spec, _, _ in live]
    cols = []
    for name in NARROW_COLUMNS:
        expr = None
        for i, c in per_scope:
            expr = F.when(F.col("_scope") == i, c[name]) if expr is None else expr.when(F.col("_scope") == i, c[name])
        cols.append(expr.alias(name))
    out = joined.select(*cols)
    return out.orderBy("sample_timestamp") if order else out


def recent_window(days: int, as_of: dt.date) -> Column:
    from sigmawatch.functions.timefmt import epoch_date_range

    return epoch_date_range("timestamp", as_of - dt.timedelta(days=days), as_of)
