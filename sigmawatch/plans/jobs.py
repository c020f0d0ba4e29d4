"""End-to-end jobs: detection with its sinks, snapshot building, repeat removal and ingestion.

Each job takes paths as arguments. Results that are both written and returned are computed once
(materialized into the session's checkpoint folder) before the first write, so the appended rows,
the logged rows and the returned rows are the same rows even if the alerts table that feeds the
high-water mark changes under a recomputed task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmawatch.functions.timefmt import as_date, utc_date_of_epoch
from sigmawatch.operators.baselines import snapshot_stats
from sigmawatch.operators.detectors import LATENCY, THROUGHPUT, DetectorSpec, NetworkSpec, detect_with_mark
from sigmawatch.operators.detectors import network_history_detect
from sigmawatch.operators.marks import last_alert_time
from sigmawatch.operators.samples import parse_samples, select_metric
from sigmawatch.plans.alert_reports import dedupe_alerts
from sigmawatch.plans.baselining import metric_snapshot
from sigmawatch.sources.readers import check_schema, read_named_table, read_table
from sigmawatch.sources.schemas import (
    LATENCY_BASELINES,
    NARROW_ALERTS,
    RAW_SAMPLES,
    THROUGHPUT_BASELINES,
    TYPED_SAMPLES,
    WIDE_ALERTS,
)
from sigmawatch.sources.sinks import (
    alert_log_records,
    append_narrow_alerts,
    append_wide_alerts,
    materialize,
    replace_partitions,
    replace_table,
    stage,
    write_alert_log,
)

IDENTITY = ["sample_uri", "test", "metric"]


def _without_known(result: DataFrame, prior: DataFrame) -> DataFrame:
    """Drop rows whose identity is already stored, and repeats within the result."""
    known = prior.select(*IDENTITY)
    cond = [result[c].eqNullSafe(known[c]) for c in IDENTITY]
    return dedupe_alerts(result.join(known, cond, "left_anti"))


def narrow_detection_job(spark: SparkSession, samples: DataFrame, baselines: DataFrame, alerts_path: str,
                         log_path: str, as_of, spec: DetectorSpec, *, dedupe: bool = False,
                         point_in_time: bool = False, log_options: dict | None = None) -> DataFrame:
    """Detect, append to the narrow alerts table, then log one record per appended row.

    No rows: neither sink is touched. A failed append raises ``AppendFailed`` and nothing is
    logged. Returns the appended rows.
    """
    alerts = read_table(spark, alerts_path, NARROW_ALERTS, missing_ok=True)
    mark = last_alert_time(alerts, "sample_timestamp", test=spec.test, metric=spec.metric)
    result = detect_with_mark(samples, baselines, as_of_date(as_of), spec, mark,
                              point_in_time=point_in_time, order=False)
    if dedupe:
        result = _without_known(result, alerts)
    result = materialize(result)
    if result.isEmpty():
        return result
    append_narrow_alerts(result, alerts_path)
    write_alert_log(alert_log_records(result, **(log_options or {})), log_path)
    return result


def as_of_date(value) -> dt.date:
    """The run date: ``value`` when given, else today in UTC."""
    return as_date(value) if value is not None else dt.datetime.now(dt.timezone.utc).date()


def scheduled_alert_job(spark: SparkSession, samples_path: str, latency_baselines_path: str,
                        throughput_baselines_path: str, alerts_path: str, log_path: str, as_of=None,
                        event=None, *, dedupe: bool = False) -> DataFrame:
    """The triggered entry point: latency and throughput detection into one alerts table and log.

    ``event`` is the trigger's payload and is ignored. ``as_of`` defaults to today (UTC). Both
    marks are read from the alerts table as it was before the run (their scopes are disjoint);
    both detectors then run in one pass over the samples, the result is materialized, and the
    latency rows are appended and logged before the throughput rows. A failed latency append stops
    the run before anything of throughput is written. Returns the appended rows.
    """
    from sigmawatch.operators.detectors import detect_scopes

    samples = read_table(spark, samples_path, RAW_SAMPLES)
    alerts = read_table(spark, alerts_path, NARROW_ALERTS, missing_ok=True)
    day = as_of_date(as_of)
    scoped = []
    for spec, path, schema in ((LATENCY, latency_baselines_path, LATENCY_BASELINES),
                               (THROUGHPUT, throughput_baselines_path, THROUGHPUT_BASELINES)):
        mark = last_alert_time(alerts, "sample_timestamp", test=spec.test, metric=spec.metric)
        scoped.append((spec, read_table(spark, path, schema), mark))
    result = detect_scopes(samples, scoped, day, order=False)
    if dedupe:
        result = _without_known(result, alerts)
    result = materialize(result)
    for spec, _, _ in scoped:
        part = result.where((F.col("test") == spec.test) & (F.col("metric") == spec.metric))
        if not spec.labels:
            part = part.drop("labels")
        if part.isEmpty():
            continue
        append_narrow_alerts(part, alerts_path)
        write_alert_log(alert_log_records(part), log_path)
    return result


def latency_backfill_job(spark: SparkSession, samples_path: str, baselines_path: str, alerts_path: str,
                         log_path: str, first, last, spec: DetectorSpec = LATENCY) -> DataFrame:
    """Latency detection for each day of [first, last] in order, appending before the next day."""
    samples = read_table(spark, samples_path, RAW_SAMPLES)
    baselines = read_table(spark, baselines_path, LATENCY_BASELINES)
    parts = []
    day, last_day = as_date(first), as_date(last)
    while day <= last_day:
        parts.append(narrow_detection_job(spark, samples, baselines, alerts_path, log_path, day, spec))
        day += dt.timedelta(days=1)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def network_history_job(spark: SparkSession, table: str, wide_alerts_path: str, test_type: str,
                        machine_type: str, k: float = 1.0, p: float = 0.05, days: int = 10, as_of=None,
                        *, table_name: str | None = None, mark_scope: str = "single",
                        dedupe: bool = False) -> DataFrame:
    """Latest-versus-history detection on the typed table named at run time; append and return.

    ``table`` is a catalog table or view name, or a Parquet path.
    """
    typed = read_named_table(spark, table, TYPED_SAMPLES)
    alerts = read_table(spark, wide_alerts_path, WIDE_ALERTS, missing_ok=True)
    result = network_history_detect(typed, alerts, as_of_date(as_of), table_name or table,
                                    NetworkSpec(k=k, p=p, days=days), test_type=test_type,
                                    machine_type=machine_type, mark_scope=mark_scope)
    if dedupe:
        result = _without_known(result, alerts)
    result = materialize(result)
    if not result.isEmpty():
        append_wide_alerts(result, wide_alerts_path)
    return result


def dedupe_alerts_job(spark: SparkSession, alerts_path: str, out_path: str | None = None, *,
                      wide: bool = False) -> DataFrame:
    """Rewrite the alerts table with one row per (sample_uri, test, metric); returns the table.

    With ``out_path`` the input stays as it is and the result becomes the table there. Detectors
    read the rewritten table and append to it as before; a rerun changes nothing.
    """
    schema = WIDE_ALERTS if wide else NARROW_ALERTS
    target = out_path or alerts_path
    replace_table(dedupe_alerts(read_table(spark, alerts_path, schema)), target)
    return read_table(spark, target, schema)


# ---------------------------------------------------------------------------------------------
# Baseline snapshots: a table partitioned by (entry_date, hist_range_days). A snapshot, even one
# without rows, replaces its partition; all others stay, and a rerun gives the same table.

SNAPSHOT_PARTITIONS = ["entry_date", "hist_range_days"]


def read_baseline_table(spark: SparkSession, path: str, *, throughput: bool = False) -> DataFrame:
    schema = THROUGHPUT_BASELINES if throughput else LATENCY_BASELINES
    return read_table(spark, path, schema)


def import_baselines(baselines: DataFrame, path: str) -> None:
    """Store existing snapshots (e.g. an unpartitioned export) in a snapshot table."""
    replace_partitions(baselines, path, SNAPSHOT_PARTITIONS)


def baseline_snapshot_job(spark: SparkSession, samples_path: str, table_path: str, entry_date, days: int = 10,
                          *, throughput: bool = False) -> DataFrame:
    """Build the day's latency (or throughput) snapshot and replace it in the snapshot table."""
    spec = THROUGHPUT if throughput else LATENCY
    schema = THROUGHPUT_BASELINES if throughput else LATENCY_BASELINES
    samples = parse_samples(select_metric(read_table(spark, samples_path, RAW_SAMPLES), spec.test, spec.metric))
    rows = snapshot_stats(samples, list(spec.keys), entry_date, days).select(*schema.fieldNames())
    rows = materialize(rows)
    replace_partitions(rows, table_path, SNAPSHOT_PARTITIONS, [(as_date(entry_date), days)])
    return rows


def metric_snapshot_job(spark: SparkSession, samples_path: str, table_path: str, entry_date,
                        days: int = 10) -> DataFrame:
    """Build the day's snapshot of every test, metric and unit, and replace it with all its columns."""
    rows = materialize(metric_snapshot(read_table(spark, samples_path, RAW_SAMPLES), entry_date, days))
    replace_partitions(rows, table_path, SNAPSHOT_PARTITIONS, [(as_date(entry_date), days)])
    return rows


def baseline_backfill_job(spark: SparkSession, snapshots: DataFrame, table_path: str,
                          replaced: list[tuple] | None = None) -> DataFrame:
    """Replace the snapshots of every (entry_date, window) in ``snapshots`` or ``replaced``."""
    rows = materialize(snapshots)
    replace_partitions(rows, table_path, SNAPSHOT_PARTITIONS, replaced)
    return rows


# ---------------------------------------------------------------------------------------------
# Ingestion of raw sample files.

REASONS = ["null_value", "nan_value", "negative_value", "null_labels"]


def validate_samples(samples: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation problem of a row, NULL for a valid row."""
    v = F.col("value")
    reason = (F.when(v.isNull(), "null_value").when(F.isnan(v), "nan_value").when(v < 0, "negative_value")
              .when(F.col("labels").isNull(), "null_labels"))
    return samples.withColumn("reason", reason)


def ingest_job(spark: SparkSession, source_path: str, samples_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Take in raw sample files: usable samples by UTC date, the others with a reason to quarantine.

    Files that do not fit the declared schema fail the job. Each sample is stored once, however
    often its files are taken in: the dates that occur in the input are rewritten with what was
    stored for them and the new rows, which win over stored ones. So late files add to their date, a
    corrected sample leaves the quarantine, and a rerun, also after a stop, gives the same tables.
    Returns the usable and the quarantined rows of the input.
    """
    check_schema(spark, source_path, RAW_SAMPLES)
    raw = spark.read.schema(RAW_SAMPLES).parquet(source_path)
    checked = stage(validate_samples(raw.dropDuplicates(["sample_uri"])).withColumn(
        "sample_date", utc_date_of_epoch("timestamp")), "checked-samples")
    dates = [r.sample_date for r in checked.select("sample_date").distinct().collect()]
    valid, bad = checked.where("reason IS NULL").drop("reason"), checked.where("reason IS NOT NULL")
    new = checked.select("sample_uri")
    for rows, path in ((bad, quarantine_path), (valid, samples_path)):
        stored = read_table(spark, path, rows.schema, missing_ok=True)
        stored = stored.where(F.col("sample_date").isin(dates)).join(new, "sample_uri", "left_anti")
        replace_partitions(stored.select(*rows.columns).unionByName(rows), path, ["sample_date"], [(d,) for d in dates])
    return valid, bad


INGESTED_COLUMNS = RAW_SAMPLES.fieldNames() + ["sample_date"]


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    from pyspark.sql.types import DateType, StructField, StructType

    schema = StructType(list(RAW_SAMPLES.fields) + [StructField("sample_date", DateType(), True)])
    return read_table(spark, path, schema)


def write_typed_view(typed: DataFrame, path: str) -> None:
    """Store typed samples partitioned by sample_date, replacing the dates present."""
    replace_partitions(stage(typed, "typed"), path, ["sample_date"])


def ingest_raw_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the stored raw sample table into a fresh date-partitioned sample table; the result.

    Valid rows are written below the session's work folder partitioned by sample_date, invalid
    ones to a quarantine folder beside them; returns the valid table as read back.
    """
    from sigmawatch.session import join_path, run_folder

    base = run_folder(spark, "ingest")
    samples_path, quarantine_path = join_path(base, "samples"), join_path(base, "quarantine")
    ingest_job(spark, join_path(tables_dir, "raw_samples.parquet"), samples_path, quarantine_path)
    return read_ingested(spark, samples_path).select(*INGESTED_COLUMNS)


def scheduled_alert_log(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The structured log records the scheduled run writes: one per alert row, as rows.

    Each record carries the logger name, the resource descriptor and a payload of a fixed
    message with the whole alert row under ``labels`` (throughput rows without a labels field).
    """
    from sigmawatch.plans.alerting import scheduled_alert_run

    return alert_log_records(scheduled_alert_run(spark, tables_dir, as_of=as_of))


def latency_baseline_table(spark: SparkSession, tables_dir: str, entry_date=None, days: int = 10) -> DataFrame:
    """The latency baseline table after the day's snapshot replaced its (entry_date, window).

    The stored snapshots are imported into a fresh table below the work folder, the
    day's snapshot job runs twice (a rerun changes nothing), and the current table is returned:
    every stored row of other days and windows unchanged, and the rebuilt rows for the day.
    """
    from sigmawatch.plans.common import run_date
    from sigmawatch.session import join_path, run_folder

    table = join_path(run_folder(spark, "baselines"), "latency")
    samples_path = join_path(tables_dir, "raw_samples.parquet")
    stored = read_table(spark, join_path(tables_dir, "latency_baselines.parquet"), LATENCY_BASELINES)
    day = run_date(entry_date, read_table(spark, samples_path, RAW_SAMPLES), "timestamp", "epoch")
    import_baselines(stored, table)
    baseline_snapshot_job(spark, samples_path, table, day, days)
    baseline_snapshot_job(spark, samples_path, table, day, days)
    return read_baseline_table(spark, table)
