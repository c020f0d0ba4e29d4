"""Stored baseline snapshots: choosing the one a series is judged against, and building them.

Picking the newest snapshot per series is an aggregate (``max`` of a struct ordered by date,
mean and deviation) rather than a window, so it combines map-side and a hot series does not land
in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigmawatch.functions.timefmt import as_date, epoch_date_range


def select_baseline_range(baselines: DataFrame, days: int) -> DataFrame:
    return baselines.where(F.col("hist_range_days") == F.lit(days))


def fresh_baselines(baselines: DataFrame, as_of: dt.date, max_age: int = 30) -> DataFrame:
    """Snapshots dated no earlier than ``as_of - max_age``; there is no upper limit."""
    return baselines.where(F.col("entry_date") >= F.lit(as_of - dt.timedelta(days=max_age)))


def _newest_struct() -> Column:
    # Newest date first; ties go to the larger mean, then the larger deviation (NULL loses).
    return F.max(F.struct("entry_date", "hist_avg", "std_dev")).alias("_pick")


def latest_baseline(baselines: DataFrame, keys: list[str]) -> DataFrame:
    """The newest snapshot per key tuple (NULL keys group together); all columns kept."""
    picked = baselines.groupBy(*keys).agg(_newest_struct())
    fields = [f"_pick.{c}" for c in ("entry_date", "hist_avg", "std_dev") if c not in keys]
    out = picked.select(*keys, *fields)
    return out.select(*[c for c in baselines.columns])


def usable_latest_baseline(baselines: DataFrame, keys: list[str], as_of: dt.date, days: int,
                           max_age: int = 30) -> DataFrame:
    """The snapshot a detector uses: window length ``days``, at most ``max_age`` days old, newest."""
    chosen = fresh_baselines(select_baseline_range(baselines, days), as_of, max_age)
    return latest_baseline(chosen, keys + ["hist_range_days"])


def one_per_day(baselines: DataFrame, keys: list[str]) -> DataFrame:
    """Exact repeats and same-day rivals reduced to one snapshot per series and day."""
    return latest_baseline(baselines, keys + ["hist_range_days", "entry_date"])


def validity_ranges(baselines: DataFrame, keys: list[str]) -> DataFrame:
    """Each snapshot with the days it is the newest of its series: [valid_from, valid_to].

    ``valid_to`` is the day before the series' next snapshot, NULL for the newest. The window runs
    over snapshots, one row per series and day, so its partitions stay small.
    """
    series = keys + ["hist_range_days"]
    daily = one_per_day(baselines, keys)
    order = Window.partitionBy(*series).orderBy("entry_date")
    nxt = F.lead("entry_date").over(order)
    return daily.withColumns({
        "valid_from": F.col("entry_date"),
        "valid_to": F.date_sub(nxt, 1),
    })


def point_in_time_baselines(baselines: DataFrame, keys: list[str], first: dt.date, last: dt.date,
                            days: int, max_age: int = 30) -> DataFrame:
    """For every day in [first, last], the snapshot valid on that day per series, as ``day``.

    A snapshot serves day d when it is the newest one dated on or before d and no older than
    ``max_age`` days. Each snapshot expands only to the days of [first, last] it serves, so the
    sample join becomes an equi-join on series and day.
    """
    scoped = select_baseline_range(baselines, days).where(
        (F.col("entry_date") >= F.lit(first - dt.timedelta(days=max_age))) & (F.col("entry_date") <= F.lit(last))
    )
    ranges = validity_ranges(scoped, keys)
    lo = F.greatest(F.col("valid_from"), F.lit(first))
    hi = F.least(
        F.coalesce(F.col("valid_to"), F.lit(last)),
        F.date_add(F.col("entry_date"), max_age),
        F.lit(last),
    )
    return (ranges.where(lo <= hi)
            .withColumn("day", F.explode(F.sequence(lo, hi)))
            .drop("valid_from", "valid_to"))


def snapshot_stats(samples: DataFrame, keys: list[str], entry_date: dt.date | str, days: int,
                   *, time_col: str = "timestamp", count_col: str | None = None) -> DataFrame:
    """Mean and sample deviation per series over [entry_date - days, entry_date - 1].

    ``samples`` are parsed raw samples. Copies of a sample count once; NULL and NaN values are
    ignored; NULL keys form their own group.
    """
    entry = as_date(entry_date)
    window = samples.where(epoch_date_range(time_col, entry - dt.timedelta(days=days), entry - dt.timedelta(days=1)))
    used = (window.dropDuplicates(["sample_uri"])
            .where(F.col("value").isNotNull() & ~F.isnan("value")))
    aggs = [F.avg("value").alias("hist_avg"), F.stddev_samp("value").alias("std_dev")]
    if count_col:
        aggs.append(F.count("value").alias(count_col))
    return (used.groupBy(*keys).agg(*aggs)
            .withColumns({"entry_date": F.lit(entry), "hist_range_days": F.lit(days).cast("long")}))
