"""Reading the sample, baseline and alert tables with declared schemas.

A table is a Parquet file or folder. ``Tables`` resolves the six tables below one folder as
``<folder>/<name>.parquet`` (override any of them with an explicit path). An alert table that
does not exist yet reads as empty, so a first run finds no high-water mark.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sigmawatch.session import join_path
from sigmawatch.sources.schemas import TABLE_SCHEMAS


VERSION_COLUMN = "_version"
LEDGER = "_ledger"


class SchemaMismatch(ValueError):
    """Raised when stored files do not fit the declared schema."""


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def check_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Fail unless every file stores every declared column under the same name and type."""
    problems = []
    for file in spark.read.parquet(path).inputFiles():
        stored = {f.name: f.dataType for f in spark.read.parquet(file).schema.fields}
        for f in schema.fields:
            if f.name not in stored:
                problems.append(f"{file}: missing column {f.name}")
            elif stored[f.name] != f.dataType:
                problems.append(f"{file}: column {f.name} is {stored[f.name].simpleString()}, "
                                f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def version_folder(path: str, partition: dict, version: int) -> str:
    """Where a version of a partition lies; a table without partitions has the one partition {}."""
    names = [f"{k}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for k, v in partition.items()]
    return join_path(path, *names, f"{VERSION_COLUMN}={version}")


def _current_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of the partition versions in force, for a table whose partitions are replaced."""
    ledger = spark.read.parquet(join_path(path, LEDGER))
    keys = [c for c in ledger.columns if c not in (VERSION_COLUMN, "filled")]
    newest = ledger.groupBy(*keys).agg(F.max(F.struct(VERSION_COLUMN, "filled")).alias("v")).collect()
    return [version_folder(path, {k: row[k] for k in keys}, row["v"][VERSION_COLUMN])
            for row in newest if row["v"]["filled"]]


def append_folder(spark: SparkSession, path: str) -> str:
    """Where new rows of an unpartitioned table go: its version in force if it was ever rewritten."""
    if not path_exists(spark, join_path(path, LEDGER)):
        return path
    (folder,) = _current_folders(spark, path)
    return folder


def read_table(spark: SparkSession, path: str, schema: StructType, *, strict: bool = False,
               missing_ok: bool = False) -> DataFrame:
    """Read Parquet with a declared schema; optionally fail on files that do not fit it.

    Of a table whose partitions are replaced by later writes, only rows in force are read.
    """
    if missing_ok and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    if strict:
        check_schema(spark, path, schema)
    if path_exists(spark, join_path(path, LEDGER)):
        folders = _current_folders(spark, path)
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.fieldNames())
    return spark.read.schema(schema).parquet(path)


def read_named_table(spark: SparkSession, name_or_path: str, schema: StructType | None = None) -> DataFrame:
    """A table chosen at run time: a catalog table or view name, or a Parquet path."""
    if "/" in name_or_path or name_or_path.endswith(".parquet"):
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(name_or_path)
    df = spark.table(name_or_path)
    return df if schema is None else df.select(*[f.name for f in schema.fields])


@dataclass
class Tables:
    """The tables of one deployment: a folder holding ``<name>.parquet`` for each table."""

    spark: SparkSession
    root: str
    paths: dict[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return self.paths.get(name) or join_path(self.root, f"{name}.parquet")

    def read(self, name: str, *, missing_ok: bool = False) -> DataFrame:
        return read_table(self.spark, self.path(name), TABLE_SCHEMAS[name], missing_ok=missing_ok)

    def raw_samples(self) -> DataFrame:
        return self.read("raw_samples")

    def typed_samples(self) -> DataFrame:
        return self.read("typed_samples")

    def latency_baselines(self) -> DataFrame:
        return self.read("latency_baselines")

    def throughput_baselines(self) -> DataFrame:
        return self.read("throughput_baselines")

    def narrow_alerts(self) -> DataFrame:
        return self.read("narrow_alerts", missing_ok=True)

    def wide_alerts(self) -> DataFrame:
        return self.read("wide_alerts", missing_ok=True)
