"""The monitoring cycle as a whole, stopped at any step and run again, and table upgrades."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from frames import assert_same_rows, data_dir, duckdb_rows, spark_rows
from sigmawatch.operators.detectors import LATENCY
from sigmawatch.plans import jobs as J
from sigmawatch.plans import monitoring as M
from sigmawatch.plans import monitoring_sql as MS
from sigmawatch.sources.readers import Tables, read_table
from sigmawatch.sources.schemas import LATENCY_BASELINES, NARROW_ALERTS, RAW_SAMPLES, THROUGHPUT_BASELINES

DAY = "2024-03-31"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [(M.daily_monitoring_cycle, MS.DAILY_MONITORING_CYCLE_SQL),
                                        (M.narrow_alerts_upgrade, MS.NARROW_ALERTS_UPGRADE_SQL)])
def test_equals_sql(spark, query, sql, scale):
    folder = data_dir(scale)
    assert assert_same_rows(spark_rows(query(spark, folder)), duckdb_rows(sql, folder), rel=1e-7) > 0


def identities(rows):
    return sorted((r["sample_uri"], r["test"], r["metric"]) for r in rows)


def logged(store):
    lines = []
    for name in os.listdir(store.alert_log):
        if name.startswith("part"):
            with open(os.path.join(store.alert_log, name)) as f:
                lines += [json.loads(line)["payload"]["labels"] for line in f]
    return identities(lines)


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def tables(spark):
    """Two made-up series with quiet days and four breaches after the last alerts, stored twice."""
    labels = "|ip_type:internal|,|receiving_zone:b-east1-a|,|sending_thread_count:1|,|sending_zone:a-west1-b|,|vm_1_machine_type:n2|"
    day = dt.datetime(2024, 3, 31, tzinfo=dt.timezone.utc).timestamp()
    rows = []
    for test, metric, unit in (("ping", "Average Latency", "us"), ("iperf", "Throughput", "Mbits/sec")):
        for n in range(40):
            value = 900.0 + 10 * n if n in (1, 3) else 100.0 + n % 5
            rows.append((test, metric, value, unit, day + 40_000 - 21_600 * n, labels, f"{test}-{n}", f"run-{n}"))
        rows.append((test, metric, None, unit, day, labels, f"{test}-null", "run"))
        rows.append((test, metric, 5e6, unit, day, None, f"{test}-bare", "run"))
    root = tempfile.mkdtemp(prefix="sigmawatch-run-")
    tables = Tables(spark, root)
    spark.createDataFrame(rows + rows[:30], RAW_SAMPLES).coalesce(2).write.parquet(tables.path("raw_samples"))
    alerts = [{"test": t, "metric": m, "sample_uri": f"old-{t}", "sample_timestamp": day - 100_000, "labels": labels,
               "hist_entry_date": "2024-03-30"} for t, m in (("ping", "Average Latency"), ("iperf", "Throughput"))]
    spark.createDataFrame(alerts * 2, NARROW_ALERTS).coalesce(1).write.parquet(tables.path("narrow_alerts"))
    for name, schema in (("latency_baselines", LATENCY_BASELINES), ("throughput_baselines", THROUGHPUT_BASELINES)):
        stored = [{"entry_date": dt.date(2024, 3, d), "hist_range_days": 10, "sending_zone": "z", "hist_avg": 1.0} for d in (30, 31)]
        spark.createDataFrame(stored, schema).coalesce(1).write.parquet(tables.path(name))
    return tables


@pytest.fixture(scope="module")
def expected(spark, tables):
    return identities(M.daily_monitoring_cycle(spark, tables.root, DAY).collect())


def alerts_since(spark, store, tables):
    return identities(read_table(spark, store.alerts, NARROW_ALERTS).exceptAll(tables.narrow_alerts()).collect())


STOPS = [("baseline_snapshot_job", 1), ("baseline_snapshot_job", 2), ("replace_table", 1), ("append_narrow_alerts", 1),
         ("write_alert_log", 1), ("replace_table", 1)]


def test_cycle_that_stops_at_every_step_is_completed(spark, tables, expected, monkeypatch):
    """Each run gets one step further than the one before; the last but one repairs what was left."""
    store = M.new_store(spark, tables)
    for step, call in STOPS:
        calls, real = [], getattr(M, step)

        def stop(*args, **kwargs):
            calls.append(step)
            if len(calls) == call:
                raise Stopped
            return real(*args, **kwargs)

        with monkeypatch.context() as patched:
            patched.setattr(M, step, stop)
            with pytest.raises(Stopped):
                M.monitoring_cycle(spark, tables.path("raw_samples"), store, DAY)
    assert M.monitoring_cycle(spark, tables.path("raw_samples"), store, DAY).count() == 0
    assert len(expected) == 4 and alerts_since(spark, store, tables) == expected == logged(store)


def test_partly_appended_alerts_are_completed(spark, tables, expected, monkeypatch):
    """The newest alert arrives alone and raises the mark; the others still follow."""
    store, real = M.new_store(spark, tables), M.append_narrow_alerts

    def append_newest(alerts, path):
        real(alerts.orderBy(F.desc("sample_timestamp")).limit(1), path)
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(M, "append_narrow_alerts", append_newest)
        with pytest.raises(Stopped):
            M.monitoring_cycle(spark, tables.path("raw_samples"), store, DAY)
    M.monitoring_cycle(spark, tables.path("raw_samples"), store, DAY)
    assert alerts_since(spark, store, tables) == expected == logged(store)


def test_cycle_keeps_other_days_and_quarantines(spark, tables):
    store = M.new_store(spark, tables)
    M.monitoring_cycle(spark, tables.path("raw_samples"), store, DAY)
    others = ~((F.col("entry_date") == DAY) & (F.col("hist_range_days") == 10))
    assert_same_rows(spark_rows(read_table(spark, store.latency_baselines, LATENCY_BASELINES).where(others)),
                     spark_rows(tables.latency_baselines().where(others)))
    samples = read_table(spark, store.samples, RAW_SAMPLES)
    kept, held = samples.count(), read_table(spark, store.quarantine, StructType([*RAW_SAMPLES.fields, StructField("reason", StringType())]))
    assert held.where("reason IS NULL").count() == 0 and held.count() > 0
    assert kept + held.count() == tables.raw_samples().select("sample_uri").distinct().count()


def test_late_files_add_to_their_date(spark, tables, scratch):
    good, bad = os.path.join(scratch, "samples"), os.path.join(scratch, "quarantine")
    raw = tables.raw_samples()
    for part in range(2):
        path = os.path.join(scratch, f"upload{part}")
        raw.where(F.crc32("sample_uri") % 2 == part).write.parquet(path)
        J.ingest_job(spark, path, good, bad)
    whole = os.path.join(scratch, "whole")
    J.ingest_job(spark, tables.path("raw_samples"), whole, os.path.join(scratch, "other"))
    assert_same_rows(spark_rows(read_table(spark, good, RAW_SAMPLES)), spark_rows(read_table(spark, whole, RAW_SAMPLES)))


def test_rewritten_alerts_table_serves_detectors(spark, tables, scratch):
    """Repeats go in place, new columns come, and a detector reads and appends as before."""
    path = os.path.join(scratch, "alerts")
    M.replace_table(tables.narrow_alerts(), path)
    once = J.dedupe_alerts_job(spark, path)
    distinct = tables.narrow_alerts().select(*J.IDENTITY).distinct().count()
    assert once.count() == distinct == J.dedupe_alerts_job(spark, path).count()
    detailed = spark_rows(M.upgrade_alerts_job(spark, path, tables.raw_samples()))
    assert_same_rows(spark_rows(M.upgrade_alerts_job(spark, path, tables.raw_samples())), detailed)
    baselines = os.path.join(scratch, "baselines")
    J.baseline_snapshot_job(spark, tables.path("raw_samples"), baselines, DAY)
    found = J.narrow_detection_job(spark, tables.raw_samples(), J.read_baseline_table(spark, baselines), path,
                                   os.path.join(scratch, "log"), DAY, LATENCY.with_options(k=1))
    assert found.count() > 0
    both = read_table(spark, path, M.DETAILED_ALERTS)
    assert both.count() == distinct + found.count()
    assert both.where("baseline_after_sample IS NULL").count() == found.count()
    filled = M.upgrade_alerts_job(spark, path, tables.raw_samples())
    assert filled.where("baseline_after_sample IS NULL OR (test = 'ping' AND machine_type IS NULL)").count() == 0
