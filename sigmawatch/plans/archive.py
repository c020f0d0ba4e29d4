"""Old samples replaced by daily summaries from which long-term statistics stay exact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from sigmawatch.functions.labels import label_value
from sigmawatch.functions.timefmt import as_date
from sigmawatch.operators.samples import distinct_samples, with_sample_date
from sigmawatch.plans.change_impact import LABELS, SERIES
from sigmawatch.plans.common import run_date, tables
from sigmawatch.plans.jobs import read_ingested
from sigmawatch.session import join_path, run_folder
from sigmawatch.sources.readers import read_table
from sigmawatch.sources.sinks import replace_partitions, stage

SUMMARY = ["samples", "n", "mean", "m2", "min_value", "max_value"]
ARCHIVE = StructType([
    *[StructField(c, StringType()) for c in SERIES],
    *[StructField(c, LongType() if c in ("samples", "n") else DoubleType()) for c in SUMMARY],
    StructField("sample_date", DateType()), StructField("batch", LongType())])


def daily_summaries(samples: DataFrame) -> DataFrame:
    """One row per series and UTC date of stored samples: how many, and what any sum over days needs.

    ``n`` and all that follows leave out values that are NULL or NaN.
    """
    value = F.when(~F.isnan("value"), F.col("value"))
    parsed = distinct_samples(samples).select("test", "metric", "unit", *[label_value("labels", k).alias(c) for c, k in LABELS.items()],
                                              "sample_date", value.alias("value"))
    return parsed.groupBy(*SERIES, "sample_date").agg(
        F.count("*").alias("samples"), F.count("value").alias("n"), F.avg("value").alias("mean"),
        (F.var_pop("value") * F.count("value")).alias("m2"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def archive_job(spark: SparkSession, samples_path: str, archive_path: str, as_of, keep_days: int = 11) -> None:
    """Move samples of dates before ``as_of - keep_days`` from the sample table to the archive.

    First the summaries are written, then the dates are emptied in the sample table. A batch of a
    date is named by the samples that it sums up: a run after a stop in between writes the same batch
    again in place of the first, while samples that arrive for a date after its archiving become a batch
    of their own. After a stop, run the job again before new samples are taken in.
    """
    old = read_ingested(spark, samples_path).where(F.col("sample_date") < F.lit(as_date(as_of) - dt.timedelta(days=keep_days)))
    names = distinct_samples(old).groupBy("sample_date").agg(F.bit_xor(F.xxhash64("sample_uri")).alias("batch"))
    batches = [(row.sample_date, row.batch) for row in names.collect()]
    if not batches:
        return
    named = spark.createDataFrame(batches, "sample_date date, batch long")
    summaries = daily_summaries(old).join(F.broadcast(named), "sample_date").select(*ARCHIVE.fieldNames())
    replace_partitions(summaries, archive_path, ["sample_date", "batch"], batches)
    replace_partitions(old.limit(0), samples_path, ["sample_date"], [(day,) for day, _ in batches])


def long_term_stats(archive: DataFrame, samples: DataFrame) -> DataFrame:
    """Statistics of every series over archived and kept samples together.

    Daily parts are merged by their means and spreads, which loses no digits to large sums of squares.
    """
    kept = daily_summaries(samples).select(*SERIES, *SUMMARY, F.lit(False).alias("old"))
    parts = archive.select(*SERIES, *SUMMARY, F.lit(True).alias("old")).unionByName(kept)
    series = parts.groupBy(*SERIES).agg(
        F.sum(F.when(F.col("old"), F.col("samples")).otherwise(0)).alias("archived"),
        F.sum(F.when(F.col("old"), 0).otherwise(F.col("samples"))).alias("kept"), F.sum("n").alias("n"),
        (F.sum(F.col("n") * F.col("mean")) / F.nullif(F.sum("n"), F.lit(0))).alias("mean"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.collect_list(F.when(F.col("n") > 0, F.struct("n", "mean", "m2"))).alias("days"))
    spread = F.aggregate("days", F.lit(0.0), lambda total, d: total + d.m2 + d.n * F.pow(d["mean"] - F.col("mean"), 2.0))
    return series.select(*SERIES, "archived", "kept", "n", "mean", "min_value", "max_value",
                         F.when(F.col("n") > 1, F.sqrt(spread / (F.col("n") - 1))).alias("std_dev"))


def archive_old_samples(spark: SparkSession, tables_dir: str, as_of=None, keep_days: int = 11) -> DataFrame:
    """Long-term statistics of all series after the old part of the sample table went to an archive.

    The job runs on a copy of the stored samples in a new work folder.
    """
    raw, folder = tables(spark, tables_dir).raw_samples(), run_folder(spark, "archive")
    samples_path, archive_path = join_path(folder, "samples"), join_path(folder, "archive")
    replace_partitions(stage(with_sample_date(raw), "dated"), samples_path, ["sample_date"])
    archive_job(spark, samples_path, archive_path, run_date(as_of, raw, "timestamp", "epoch"), keep_days)
    return long_term_stats(read_table(spark, archive_path, ARCHIVE, missing_ok=True), read_ingested(spark, samples_path))
