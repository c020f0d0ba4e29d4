"""Raw sample selection and parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmawatch.functions.labels import label_columns
from sigmawatch.functions.timefmt import epoch_date_range, epoch_to_timestamp, utc_date_of_epoch

RAW_COLUMNS = ["test", "metric", "value", "unit", "timestamp", "labels", "sample_uri", "run_uri"]


def select_metric(samples: DataFrame, test: str, metric: str) -> DataFrame:
    """Samples of one test and metric, compared exactly (case and white space matter)."""
    return samples.where((F.col("test") == F.lit(test)) & (F.col("metric") == F.lit(metric)))


def select_metrics(samples: DataFrame, metrics: list[str]) -> DataFrame:
    return samples.where(F.col("metric").isin(*metrics))


def recent_samples(samples: DataFrame, as_of: dt.date, days: int = 2) -> DataFrame:
    """Samples whose UTC date lies in [as_of - days, as_of], both ends included."""
    return samples.where(epoch_date_range("timestamp", as_of - dt.timedelta(days=days), as_of))


def since_mark(samples: DataFrame, mark: float | None) -> DataFrame:
    """Samples strictly newer than the mark; a missing mark keeps everything."""
    return samples if mark is None else samples.where(F.col("timestamp") > F.lit(float(mark)))


def parse_samples(samples: DataFrame, *, keep: list[str] | None = None) -> DataFrame:
    """Raw columns plus ``thedate`` and every dimension read from the labels.

    Adds vm1/vm2/sending/receiving zones and regions, machine type, IP type and thread count.
    A missing label is NULL, so such a sample never joins a baseline.
    """
    keep = RAW_COLUMNS if keep is None else keep
    return samples.select(*keep, epoch_to_timestamp("timestamp").alias("thedate"),
                          *[c.alias(n) for n, c in label_columns("labels").items()])


def series_columns(samples: DataFrame) -> DataFrame:
    """Raw columns plus the route, machine and thread dimensions used to key series."""
    lab = label_columns("labels", vm=False)
    return samples.select(*samples.columns, *[c.alias(n) for n, c in lab.items()])


def distinct_samples(samples: DataFrame) -> DataFrame:
    """One row per sample_uri (stored copies are identical); combines map-side."""
    return samples.dropDuplicates(["sample_uri"])


def used_values(samples: DataFrame) -> DataFrame:
    """Rows whose value takes part in statistics: not NULL and not NaN."""
    return samples.where(F.col("value").isNotNull() & ~F.isnan("value"))


def with_sample_date(samples: DataFrame) -> DataFrame:
    return samples.withColumn("sample_date", utc_date_of_epoch("timestamp"))
