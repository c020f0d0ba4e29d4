"""The daily monitoring cycle over one store of tables, and upgrades of its alerts table.

A store is a folder with the tables that the cycle reads and writes. Every step can be repeated: a
cycle that stopped anywhere is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from sigmawatch.functions.labels import label_value
from sigmawatch.functions.timefmt import utc_date_of_epoch
from sigmawatch.operators.detectors import LATENCY, THROUGHPUT, detect_scopes
from sigmawatch.operators.marks import last_alert_time
from sigmawatch.plans.common import run_date
from sigmawatch.plans.jobs import (
    IDENTITY,
    as_of_date,
    baseline_snapshot_job,
    import_baselines,
    ingest_job,
    read_baseline_table,
)
from sigmawatch.session import join_path, run_folder
from sigmawatch.sources.readers import Tables, path_exists, read_table
from sigmawatch.sources.schemas import NARROW_ALERTS, RAW_SAMPLES
from sigmawatch.sources.sinks import alert_log_records, append_narrow_alerts, replace_table, write_alert_log


class Store:
    """Paths of one deployment's tables below a folder.

    ``outbox`` holds alerts that were found but may not have reached the alerts table and the log.
    """

    def __init__(self, root: str):
        self.samples = join_path(root, "samples")
        self.quarantine = join_path(root, "quarantine")
        self.latency_baselines = join_path(root, "latency_baselines")
        self.throughput_baselines = join_path(root, "throughput_baselines")
        self.alerts = join_path(root, "alerts")
        self.alert_log = join_path(root, "alert_log")
        self.outbox = join_path(root, "outbox")


LOGGED = "payload struct<labels: struct<sample_uri: string, test: string, metric: string>>"


def _not_in(rows: DataFrame, known: DataFrame) -> DataFrame:
    return rows.join(known, [rows[c].eqNullSafe(known[c]) for c in IDENTITY], "left_anti")


def deliver_alerts(spark: SparkSession, store: Store, *, interrupted: bool) -> DataFrame:
    """Append the outbox to the alerts table, write its log records, and empty it; returns its rows.

    After an interruption some rows may already be in either place; those are left out there.
    """
    found = read_table(spark, store.outbox, NARROW_ALERTS, missing_ok=True)
    if found.isEmpty():
        return found
    unsent = unlogged = found
    if interrupted:
        unsent = _not_in(found, read_table(spark, store.alerts, NARROW_ALERTS, missing_ok=True).select(*IDENTITY))
        if path_exists(spark, store.alert_log):
            unlogged = _not_in(found, spark.read.schema(LOGGED).json(store.alert_log).select("payload.labels.*"))
    append_narrow_alerts(unsent, store.alerts)
    write_alert_log(alert_log_records(unlogged), store.alert_log)
    replace_table(spark.createDataFrame([], NARROW_ALERTS), store.outbox)
    return found


def monitoring_cycle(spark: SparkSession, source_path: str, store: Store, as_of=None, days: int = 10) -> DataFrame:
    """One day's monitoring: take in samples, rebuild the day's baselines, raise and log new alerts.

    1. Alerts of an earlier cycle that stopped before it had appended and logged them all are.
    2. Raw sample files go to the sample table, unusable rows to the quarantine.
    3. The day's latency and throughput baselines replace those stored for the day and window.
    4. Stored samples newer than their scope's last alert are judged by their newest baselines.
    5. The result is first written to the outbox as a whole, then appended and logged. A stop in
       between would else raise the mark for some alerts and hide the others for good.

    Returns the rows appended for step 5. A rerun on the same input finds none.
    """
    day = as_of_date(as_of)
    deliver_alerts(spark, store, interrupted=True)
    ingest_job(spark, source_path, store.samples, store.quarantine)
    baseline_snapshot_job(spark, store.samples, store.latency_baselines, day, days)
    baseline_snapshot_job(spark, store.samples, store.throughput_baselines, day, days, throughput=True)
    alerts = read_table(spark, store.alerts, NARROW_ALERTS, missing_ok=True)
    scoped = [(spec.with_options(days=days), read_baseline_table(spark, path, throughput=spec is THROUGHPUT),
               last_alert_time(alerts, "sample_timestamp", test=spec.test, metric=spec.metric))
              for spec, path in ((LATENCY, store.latency_baselines), (THROUGHPUT, store.throughput_baselines))]
    found = detect_scopes(read_table(spark, store.samples, RAW_SAMPLES), scoped, day, order=False)
    replace_table(found, store.outbox)
    return deliver_alerts(spark, store, interrupted=False)


def new_store(spark: SparkSession, tables: Tables, name: str = "monitoring") -> Store:
    """A store in a new work folder, with the stored baselines and alerts and no samples yet."""
    store = Store(run_folder(spark, name))
    import_baselines(tables.latency_baselines(), store.latency_baselines)
    import_baselines(tables.throughput_baselines(), store.throughput_baselines)
    replace_table(tables.narrow_alerts(), store.alerts)
    return store


def daily_monitoring_cycle(spark: SparkSession, tables_dir: str, as_of=None, days: int = 10) -> DataFrame:
    """The alerts that one day's cycle raises when it takes in the whole raw sample table."""
    tables = Tables(spark, tables_dir)
    day = run_date(as_of, tables.raw_samples(), "timestamp", "epoch")
    return monitoring_cycle(spark, tables.path("raw_samples"), new_store(spark, tables), day, days)


# ---------------------------------------------------------------------------------------------
# Alerts with the dimensions that the narrow layout lacks.

ALERT_DIMENSIONS = {"machine_type": "vm_1_machine_type", "ip_type": "ip_type",
                    "sending_thread_count": "sending_thread_count"}

DETAILED_ALERTS = StructType([*NARROW_ALERTS.fields, *[StructField(c, StringType()) for c in ALERT_DIMENSIONS],
                              StructField("baseline_after_sample", BooleanType())])


def detailed_alerts(alerts: DataFrame, samples: DataFrame) -> DataFrame:
    """Alerts with their machine type, IP type and thread count, and whether their baseline is later
    than their sample.

    Dimensions come from the alert's labels or, where it has none, from its raw sample's. Only
    samples of such alerts are read further, one row each, so that copies do not multiply alerts.
    Dimensions that an alert already has stay.
    """
    bare = alerts.where("labels IS NULL")
    asked = bare.select("sample_uri").distinct()
    known = samples.join(asked, "sample_uri", "left_semi").groupBy("sample_uri").agg(F.max("labels").alias("_labels"))
    both = bare.join(known, "sample_uri", "left").unionByName(
        alerts.where("labels IS NOT NULL").withColumn("_labels", F.col("labels")))
    late = F.col("hist_entry_date") > utc_date_of_epoch("sample_timestamp").cast("string")
    return both.select(*NARROW_ALERTS.fieldNames(),
                       *[F.coalesce(F.col(c), label_value("_labels", key)).alias(c) for c, key in ALERT_DIMENSIONS.items()],
                       F.coalesce(late, F.lit(False)).alias("baseline_after_sample"))


def upgrade_alerts_job(spark: SparkSession, alerts_path: str, samples: DataFrame) -> DataFrame:
    """Rewrite the narrow alerts table with the columns of ``detailed_alerts``; returns the table.

    Detectors go on reading and appending their 18 columns; a later run fills in the others for
    rows appended since, and changes nothing else.
    """
    replace_table(detailed_alerts(read_table(spark, alerts_path, DETAILED_ALERTS), samples), alerts_path)
    return read_table(spark, alerts_path, DETAILED_ALERTS)


def narrow_alerts_upgrade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upgraded alerts table, from a copy of the stored one."""
    tables = Tables(spark, tables_dir)
    path = join_path(run_folder(spark, "upgrade"), "alerts")
    replace_table(tables.narrow_alerts(), path)
    return upgrade_alerts_job(spark, path, tables.raw_samples())
