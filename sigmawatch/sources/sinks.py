"""Writing alerts, log records and snapshots.

The alerts table is both an input (its newest alert is the high-water mark) and the output of a
run, so a result is materialized before the first write: appended rows, logged rows and returned
rows are then the same rows even if a task is recomputed after the append.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sigmawatch.session import join_path, work_dir
from sigmawatch.sources.readers import LEDGER, VERSION_COLUMN, append_folder, path_exists, version_folder
from sigmawatch.sources.schemas import NARROW_ALERTS, WIDE_ALERTS


class AppendFailed(RuntimeError):
    """An append to an alerts table did not complete; nothing is logged after it."""


def materialize(df: DataFrame) -> DataFrame:
    """Compute a result once into the session's checkpoint folder and cut its lineage.

    Uses a reliable checkpoint (``spark.checkpoint.dir``), which survives the loss of executors,
    unlike a local checkpoint or a cache.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the sink's columns by name in the sink's order; absent columns become NULL."""
    present = set(df.columns)
    cols: list[Column] = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def append_rows(df: DataFrame, path: str, schema: StructType) -> None:
    try:
        conform(df, schema).write.mode("append").parquet(append_folder(df.sparkSession, path))
    except Exception as exc:
        raise AppendFailed(f"append to {path} failed: {exc}") from exc


def append_narrow_alerts(alerts: DataFrame, path: str) -> None:
    """Append alert rows to the narrow alerts table by column name (throughput rows: labels NULL)."""
    append_rows(alerts, path, NARROW_ALERTS)


def append_wide_alerts(alerts: DataFrame, path: str) -> None:
    """Append the 24 wide columns; ``mtu`` is stored as text."""
    append_rows(alerts, path, WIDE_ALERTS)


def alert_log_records(alerts: DataFrame, *, message: str = "Sample alert", logger: str = "alerts",
                      resource_type: str = "global", location: str = "global",
                      namespace: str = "sigmawatch") -> DataFrame:
    """One structured record per alert: a fixed message with the whole alert row under ``labels``."""
    row = F.struct(*[F.col(c) for c in alerts.columns])
    return alerts.select(
        F.lit(logger).alias("logger"),
        F.struct(
            F.lit(resource_type).alias("type"),
            F.struct(F.lit(location).alias("location"), F.lit(namespace).alias("namespace")).alias("labels"),
        ).alias("resource"),
        F.struct(F.lit(message).alias("message"), row.alias("labels")).alias("payload"),
    )


def log_lines(records: DataFrame) -> DataFrame:
    """Records as JSON text, keeping NULL fields so every alert column is present."""
    return records.select(
        F.to_json(F.struct(*[F.col(c) for c in records.columns]), {"ignoreNullFields": "false"}).alias("value")
    )


def write_alert_log(records: DataFrame, path: str, batch_size: int = 100) -> None:
    """Append JSON-lines log files of at most ``batch_size`` records each, written by the executors."""
    (log_lines(records).write.mode("append").option("maxRecordsPerFile", batch_size).text(path))


# ---------------------------------------------------------------------------------------------
# Replacing partitions without deleting files: every write appends a new version of the
# partitions it replaces. A ledger beside the data names the version in force, so a partition can
# also become empty, and readers open only files in force. The ledger is written last: what a
# failed write leaves behind is never read.

def new_version() -> int:
    import time
    import uuid

    return int(time.time() * 1_000_000) * 1000 + uuid.uuid4().int % 1000


def write_version(df: DataFrame, path: str, partition_cols: list[str], version: int | None = None) -> int:
    """Append ``df`` as a new version of the partitions it holds; returns the version."""
    version = new_version() if version is None else version
    (df.withColumn(VERSION_COLUMN, F.lit(version).cast("long"))
     .write.mode("append").partitionBy(*partition_cols, VERSION_COLUMN).parquet(path))
    return version


def read_current(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Rows of the newest version of each partition of a versioned table, without the version."""
    newest = df.groupBy(*partition_cols).agg(F.max(VERSION_COLUMN).alias(VERSION_COLUMN))
    return df.join(newest, [df[c].eqNullSafe(newest[c]) for c in partition_cols]
                   + [df[VERSION_COLUMN] == newest[VERSION_COLUMN]], "left_semi").drop(VERSION_COLUMN)


def _set_in_force(spark: SparkSession, path: str, rows: list[tuple], schema: StructType) -> None:
    schema = schema.add(VERSION_COLUMN, "long").add("filled", "boolean")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(join_path(path, LEDGER))


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str],
                       replaced: list[tuple] | None = None) -> None:
    """Make ``df`` the content of its partitions of a table.

    ``replaced`` (values in order of ``partition_cols``) lists all partitions that ``df`` may hold;
    those without rows are empty afterwards. Without it, the partitions found in ``df`` are replaced.
    """
    version = write_version(df, path, partition_cols)
    keys = df.select(*partition_cols)
    if replaced is None:
        rows = [(*r, version, True) for r in keys.distinct().collect()]
    else:
        rows = [(*p, version, path_exists(df.sparkSession, version_folder(path, dict(zip(partition_cols, p)), version)))
                for p in set(replaced)]
    if rows:
        _set_in_force(df.sparkSession, path, rows, keys.schema)


def replace_table(df: DataFrame, path: str) -> None:
    """Make ``df`` the whole content of an unpartitioned table; ``df`` may be computed from that table.

    Later appends go to the new version. A reader with fewer columns than ``df`` has goes on
    working, and rows that a writer appends without the others hold NULL there.
    """
    version = new_version()
    df.write.parquet(version_folder(path, {}, version))
    _set_in_force(df.sparkSession, path, [(version, True)], StructType())


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write an intermediate result once as Parquet below the work folder and read it back.

    Multi-pass operators (several aggregates and joins over the same prepared rows) then read a
    compact columnar copy instead of recomputing the scan, parsing and repeat removal on every
    pass, and the plan's lineage is cut, so a lost executor recomputes from the staged files.
    """
    from sigmawatch.session import run_folder

    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
