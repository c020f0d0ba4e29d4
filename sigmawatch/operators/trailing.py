"""Statistics of each series over the days before a day, from one row per series and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_stats(samples: DataFrame, keys: list[str], day: str = "day", value: str = "value") -> DataFrame:
    """Per series and day: ``n``, ``mean``, ``m2`` (sum of squared gaps to the mean) and ``most``."""
    return samples.groupBy(*keys, day).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"), (F.var_pop(value) * F.count(value)).alias("m2"),
        F.max(value).alias("most"))


def trailing_stats(daily: DataFrame, keys: list[str], days: int, day: str = "day") -> DataFrame:
    """Mean ``mu`` and sample deviation ``sigma`` over [day - days, day - 1], for days with two values there.

    A day's statistics go to each of the ``days`` that look back on it, where they are merged: first the
    common mean, then each day's spread around it. Rows for days without samples of their own occur too.
    """
    ahead = F.explode(F.sequence(F.date_add(day, 1), F.date_add(day, days)))
    merged = daily.select(*keys, ahead.alias(day), F.struct("n", "mean", "m2").alias("part")).groupBy(*keys, day).agg(
        F.collect_list("part").alias("parts"), F.sum("part.n").alias("n"),
        (F.sum(F.col("part.n") * F.col("part.mean")) / F.sum("part.n")).alias("mu")).where("n >= 2")
    spread = F.aggregate("parts", F.lit(0.0), lambda total, p: total + p.m2 + p.n * F.pow(p["mean"] - F.col("mu"), 2.0))
    return merged.select(*keys, day, "mu", F.sqrt(spread / (F.col("n") - 1)).alias("sigma"))
