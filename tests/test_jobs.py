"""End-to-end jobs with their sinks, on copies of the stored tables in a fresh folder."""

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, spark_rows
from sigmawatch.operators.detectors import LATENCY, detect_with_mark
from sigmawatch.operators.marks import last_alert_time
from sigmawatch.plans import alerting as A
from sigmawatch.plans import jobs as J
from sigmawatch.sources.readers import read_table
from sigmawatch.sources.schemas import LATENCY_BASELINES, NARROW_ALERTS, RAW_SAMPLES, WIDE_ALERTS
from sigmawatch.sources.sinks import AppendFailed

AS_OF = dt.date(2024, 3, 31)


def copy_table(spark, src, dst, schema):
    spark.read.schema(schema).parquet(src).write.parquet(dst)


def log_records(path):
    lines = []
    for f in sorted(set(glob.glob(os.path.join(path, "part-*")))):
        with open(f) as fh:
            lines += [json.loads(x) for x in fh if x.strip()]
    return lines


def test_scheduled_job_appends_logs_and_is_idempotent(spark, sf001, scratch):
    alerts = os.path.join(scratch, "alerts")
    log = os.path.join(scratch, "log")
    copy_table(spark, os.path.join(sf001, "narrow_alerts.parquet"), alerts, NARROW_ALERTS)
    before = spark.read.parquet(alerts).count()
    expected = spark_rows(A.scheduled_alert_run(spark, sf001, as_of=AS_OF))
    out = J.scheduled_alert_job(spark, os.path.join(sf001, "raw_samples.parquet"),
                                os.path.join(sf001, "latency_baselines.parquet"),
                                os.path.join(sf001, "throughput_baselines.parquet"), alerts, log, as_of=AS_OF,
                                event={"data": "ignored"})
    n = assert_same_rows(spark_rows(out.select(*expected[0])), expected)
    assert n > 0
    stored = read_table(spark, alerts, NARROW_ALERTS)
    assert stored.count() == before + n
    records = log_records(log)
    assert len(records) == n
    assert {r["payload"]["labels"]["sample_uri"] for r in records} == {r[expected[0].index("sample_uri")]
                                                                        for r in expected[1]}
    assert {len(r["payload"]["labels"]) for r in records} <= {17, 18}  # throughput rows carry 17 columns
    again = J.scheduled_alert_job(spark, os.path.join(sf001, "raw_samples.parquet"),
                                  os.path.join(sf001, "latency_baselines.parquet"),
                                  os.path.join(sf001, "throughput_baselines.parquet"), alerts, log, as_of=AS_OF)
    assert again.count() == 0
    assert read_table(spark, alerts, NARROW_ALERTS).count() == before + n
    assert len(log_records(log)) == n


def test_no_rows_touches_no_sink(spark, sf001, scratch):
    alerts = os.path.join(scratch, "alerts")
    log = os.path.join(scratch, "log")
    samples = read_table(spark, os.path.join(sf001, "raw_samples.parquet"), RAW_SAMPLES)
    base = read_table(spark, os.path.join(sf001, "latency_baselines.parquet"), LATENCY_BASELINES)
    out = J.narrow_detection_job(spark, samples, base, alerts, log, AS_OF, LATENCY)  # no alerts table: no mark
    assert out.count() == 0
    assert not os.path.exists(alerts) and not os.path.exists(log)


def test_failed_append_logs_nothing(spark, sf001, scratch):
    import shutil

    # A single Parquet file reads as the alerts table, but an append to a file path fails.
    alerts = os.path.join(scratch, "alerts.parquet")
    shutil.copyfile(os.path.join(sf001, "narrow_alerts.parquet"), alerts)
    samples = read_table(spark, os.path.join(sf001, "raw_samples.parquet"), RAW_SAMPLES)
    base = read_table(spark, os.path.join(sf001, "latency_baselines.parquet"), LATENCY_BASELINES)
    mark = last_alert_time(read_table(spark, alerts, NARROW_ALERTS), "sample_timestamp", test="ping",
                           metric="Average Latency")
    assert detect_with_mark(samples, base, AS_OF, LATENCY, mark).count() > 0
    log = os.path.join(scratch, "log")
    with pytest.raises(AppendFailed):
        J.narrow_detection_job(spark, samples, base, alerts, log, AS_OF, LATENCY)
    assert not os.path.exists(log)


def test_backfill_query_equals_day_by_day_runs(spark, sf001):
    from sigmawatch.sources.readers import Tables

    t = Tables(spark, sf001)
    got = A.backfill_latency_alerts(spark, sf001, first="2024-03-25", last="2024-03-31", k=1, p=0.05)
    mark = last_alert_time(t.narrow_alerts(), "sample_timestamp", test="ping", metric="Average Latency")
    spec = LATENCY.with_options(k=1, p=0.05)
    parts = []
    day = dt.date(2024, 3, 25)
    while day <= AS_OF:
        rows = detect_with_mark(t.raw_samples(), t.latency_baselines(), day, spec, mark).collect()
        parts += rows
        if rows:
            mark = max(mark, max(r.sample_timestamp for r in rows))
        day += dt.timedelta(days=1)
    assert len(parts) > 0
    assert_same_rows(spark_rows(got), (got.columns, [tuple(r) for r in parts]))


def test_backfill_job_appends_day_by_day(spark, sf001, scratch):
    alerts = os.path.join(scratch, "alerts")
    copy_table(spark, os.path.join(sf001, "narrow_alerts.parquet"), alerts, NARROW_ALERTS)
    spec = LATENCY.with_options(k=1, p=0.05)
    out = J.latency_backfill_job(spark, os.path.join(sf001, "raw_samples.parquet"),
                                 os.path.join(sf001, "latency_baselines.parquet"), alerts,
                                 os.path.join(scratch, "log"), "2024-03-25", "2024-03-31", spec)
    want = A.backfill_latency_alerts(spark, sf001, first="2024-03-25", last="2024-03-31", k=1, p=0.05)
    assert_same_rows(spark_rows(out.select(*want.columns)), spark_rows(want))
    assert out.groupBy("sample_uri").count().where("count > 1").count() == 0


def test_network_job_appends_returned_rows(spark, sf001, scratch):
    alerts = os.path.join(scratch, "wide")
    copy_table(spark, os.path.join(sf001, "wide_alerts.parquet"), alerts, WIDE_ALERTS)
    before = spark.read.parquet(alerts).count()
    test_type, machine = A._newest_wide_scope(read_table(spark, alerts, WIDE_ALERTS))
    out = J.network_history_job(spark, os.path.join(sf001, "typed_samples.parquet"), alerts, test_type, machine,
                                as_of=AS_OF, table_name="typed_samples")
    want = A.network_history_alerts(spark, sf001, as_of=AS_OF)
    n = assert_same_rows(spark_rows(out), spark_rows(want))
    stored = read_table(spark, alerts, WIDE_ALERTS)
    assert stored.count() == before + n
    assert dict(stored.dtypes)["mtu"] == "string"


def test_snapshot_job_replaces_only_its_day(spark, sf001, scratch):
    table = os.path.join(scratch, "latency_snapshots")
    stored = read_table(spark, os.path.join(sf001, "latency_baselines.parquet"), LATENCY_BASELINES)
    J.import_baselines(stored, table)
    rows = J.baseline_snapshot_job(spark, os.path.join(sf001, "raw_samples.parquet"), table, AS_OF, 10)
    J.baseline_snapshot_job(spark, os.path.join(sf001, "raw_samples.parquet"), table, AS_OF, 10)  # rerun
    current = J.read_baseline_table(spark, table)
    day = current.where((F.col("entry_date") == F.lit(AS_OF)) & (F.col("hist_range_days") == 10))
    assert_same_rows(spark_rows(day.select(*rows.columns)), spark_rows(rows))
    others = current.where(~((F.col("entry_date") == F.lit(AS_OF)) & (F.col("hist_range_days") == 10)))
    kept = stored.where(~((F.col("entry_date") == F.lit(AS_OF)) & (F.col("hist_range_days") == 10)))
    assert_same_rows(spark_rows(others.select(*kept.columns)), spark_rows(kept))


def test_ingest_splits_every_sample_once(spark, odd_dir, scratch):
    valid_path, bad_path = os.path.join(scratch, "samples"), os.path.join(scratch, "quarantine")
    valid, bad = J.ingest_job(spark, os.path.join(odd_dir, "raw_samples.parquet"), valid_path, bad_path)
    raw = spark.read.parquet(os.path.join(odd_dir, "raw_samples.parquet"))
    uris = {r[0] for r in raw.select("sample_uri").distinct().collect()}
    v = [r.sample_uri for r in J.read_ingested(spark, valid_path).collect()]
    b = [r.sample_uri for r in bad.collect()]
    assert len(v) == len(set(v)) and len(b) == len(set(b))
    assert set(v) | set(b) == uris and not (set(v) & set(b))
    reasons = {r.reason for r in bad.collect()}
    assert reasons <= set(J.REASONS) and "null_value" in reasons
    J.ingest_job(spark, os.path.join(odd_dir, "raw_samples.parquet"), valid_path, bad_path)  # rerun
    assert J.read_ingested(spark, valid_path).count() == len(v)


def test_ingest_rejects_files_that_do_not_fit(spark, scratch):
    from sigmawatch.sources.readers import SchemaMismatch

    bad = os.path.join(scratch, "bad_input")
    spark.createDataFrame([("ping", "x")], "test string, metric string").write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        J.ingest_job(spark, bad, os.path.join(scratch, "s"), os.path.join(scratch, "q"))


def test_dedupe_job_keeps_one_row_per_identity(spark, odd_dir, scratch):
    out_path = os.path.join(scratch, "deduped")
    out = J.dedupe_alerts_job(spark, os.path.join(odd_dir, "narrow_alerts.parquet"), out_path)
    src = spark.read.parquet(os.path.join(odd_dir, "narrow_alerts.parquet"))
    ident = ["sample_uri", "test", "metric"]
    assert out.count() == src.select(*ident).distinct().count()
    # Every kept row is one of the stored rows, unchanged.
    assert out.join(src, [out[c].eqNullSafe(src[c]) for c in src.columns], "left_anti").count() == 0
    again = J.dedupe_alerts_job(spark, out_path, os.path.join(scratch, "deduped2"))
    assert_same_rows(spark_rows(again), spark_rows(out))


def test_log_records_keep_null_fields(spark):
    from sigmawatch.sources.sinks import alert_log_records, log_lines

    df = spark.createDataFrame([("a", None)], "sample_uri string, labels string")
    line = json.loads(log_lines(alert_log_records(df, message="m")).first()[0])
    assert line["payload"] == {"message": "m", "labels": {"sample_uri": "a", "labels": None}}


def test_typed_view_written_by_sample_date(spark, sf001, scratch):
    from sigmawatch.plans.inspection import typed_view

    path = os.path.join(scratch, "typed")
    view = typed_view(read_table(spark, os.path.join(sf001, "raw_samples.parquet"), RAW_SAMPLES))
    J.write_typed_view(view, path)
    J.write_typed_view(view, path)  # rerun: replaces the dates
    assert any(name.startswith("sample_date=") for name in os.listdir(path))
    back = read_table(spark, path, view.schema)
    assert_same_rows(spark_rows(back.select(*view.columns)), spark_rows(view))


def test_scheduled_alert_log_has_one_record_per_alert(spark, sf001):
    rows = A.scheduled_alert_run(spark, sf001, as_of=AS_OF).collect()
    recs = J.scheduled_alert_log(spark, sf001, as_of=AS_OF).collect()
    assert len(recs) == len(rows) > 0
    assert {r.payload.labels.sample_uri for r in recs} == {r.sample_uri for r in rows}
    assert {r.payload.message for r in recs} == {"Sample alert"}


SAMPLE = ("ping", "Average Latency", 5.0, "us", 1711800000.0, "|ip_type:internal|", "u1", "r1")


def _upload(spark, path, *rows):
    spark.createDataFrame([SAMPLE[:2] + (v,) + SAMPLE[3:6] + (u, "r1") for u, v in rows], RAW_SAMPLES).write.parquet(path)
    return path


def test_corrected_sample_leaves_the_quarantine(spark, scratch):
    good, bad = os.path.join(scratch, "samples"), os.path.join(scratch, "quarantine")
    J.ingest_job(spark, _upload(spark, os.path.join(scratch, "a"), ("u1", None), ("u2", 1.0)), good, bad)
    J.ingest_job(spark, _upload(spark, os.path.join(scratch, "b"), ("u1", 3.0), ("u2", 1.0)), good, bad)
    assert {r.sample_uri for r in J.read_ingested(spark, good).collect()} == {"u1", "u2"}
    assert read_table(spark, bad, RAW_SAMPLES).count() == 0


def test_ingest_checks_every_file(spark, scratch):
    from sigmawatch.sources.readers import SchemaMismatch

    source = _upload(spark, os.path.join(scratch, "in"), ("u1", 1.0))
    spark.read.parquet(source).drop("value").write.mode("append").parquet(source)
    with pytest.raises(SchemaMismatch):
        J.ingest_job(spark, source, os.path.join(scratch, "s"), os.path.join(scratch, "q"))


def test_empty_snapshot_replaces_the_stored_one(spark, scratch):
    source = _upload(spark, os.path.join(scratch, "in"), ("u1", 1.0), ("u2", 2.0))
    table = os.path.join(scratch, "metric")
    first = J.metric_snapshot_job(spark, source, table, "2024-03-31")
    assert first.count() == 1
    assert_same_rows(spark_rows(read_table(spark, table, first.schema)), spark_rows(first))
    empty = os.path.join(scratch, "none")
    spark.createDataFrame([], RAW_SAMPLES).write.parquet(empty)
    J.metric_snapshot_job(spark, empty, table, "2024-03-31")
    assert read_table(spark, table, first.schema).count() == 0


def test_detection_reads_ingested_samples_and_built_snapshots(spark, sf001, scratch):
    source = os.path.join(sf001, "raw_samples.parquet")
    good, table = os.path.join(scratch, "samples"), os.path.join(scratch, "latency")
    for _ in range(2):
        J.ingest_job(spark, source, good, os.path.join(scratch, "quarantine"))
        J.baseline_snapshot_job(spark, good, table, "2024-03-25", 10)
    alerts = os.path.join(scratch, "alerts")
    copy_table(spark, os.path.join(sf001, "narrow_alerts.parquet"), alerts, NARROW_ALERTS)
    out = J.scheduled_alert_job(spark, good, table, os.path.join(sf001, "throughput_baselines.parquet"), alerts,
                                os.path.join(scratch, "log"), as_of=AS_OF)
    assert out.count() > 0
    assert out.groupBy("sample_uri", "test", "metric").count().where("count > 1").count() == 0


def test_future_sample_does_not_move_the_run_date(spark):
    from sigmawatch.plans.common import run_date

    times = spark.createDataFrame([(1711800000.0,), (4102444800.0,)], "timestamp double")
    assert run_date(None, times, "timestamp", "epoch") == dt.date(2024, 3, 30)
