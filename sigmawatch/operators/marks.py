"""High-water marks: the time of the newest alert of a scope, the only record of progress.

A mark is one scalar per scope. It is computed eagerly, before anything is written, and enters
the sample scan as a literal, so Parquet can skip row groups and the result no longer depends on
the alerts table that the same run appends to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scope_filter(**equals: str) -> Column:
    cond = F.lit(True)
    for col, value in equals.items():
        cond = cond & (F.col(col) == F.lit(value))
    return cond


def last_alert_time(alerts: DataFrame, time_col: str, **scope: str):
    """Newest ``time_col`` among alerts of the scope (exact equality); None when there are none."""
    row = alerts.where(scope_filter(**scope)).agg(F.max(time_col).alias("mark")).first()
    return None if row is None else row["mark"]


def last_alert_instant(alerts: DataFrame, time_col: str, **scope: str) -> Column | None:
    """As ``last_alert_time`` for a timestamp column, returned as a timestamp literal.

    The mark travels as epoch microseconds, so it does not depend on the time zone of the Python
    process or of the session.
    """
    row = alerts.where(scope_filter(**scope)).agg(F.max(F.unix_micros(time_col)).alias("mark")).first()
    if row is None or row["mark"] is None:
        return None
    return F.timestamp_micros(F.lit(int(row["mark"])))


def narrow_marks(alerts: DataFrame) -> DataFrame:
    """Per (test, metric): newest sample_timestamp, as a timestamp too, and the alert count."""
    from sigmawatch.functions.timefmt import epoch_to_timestamp

    return (alerts.groupBy("test", "metric")
            .agg(F.max("sample_timestamp").alias("last_sample_timestamp"), F.count(F.lit(1)).alias("alerts"))
            .select("test", "metric", "last_sample_timestamp",
                    epoch_to_timestamp("last_sample_timestamp").alias("last_sample_time"), "alerts"))


def wide_marks(alerts: DataFrame) -> DataFrame:
    """Per (test, machine_type): newest sample_date, alert count and distinct samples."""
    return (alerts.groupBy("test", "machine_type")
            .agg(F.max("sample_date").alias("last_sample_date"), F.count(F.lit(1)).alias("alerts"),
                 F.countDistinct("sample_uri").alias("distinct_samples")))
