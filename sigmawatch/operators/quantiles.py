"""Exact order statistics per group without holding a group's values in one buffer.

Spark's exact ``percentile`` keeps every distinct value of a group in its aggregation buffer, so one
hot group can exhaust a task. Here equal values are counted first and the counts dealt to ranges in
the order of group and value. The ranges' totals tell in which one a wanted rank lies, and only
there are counts added up one by one. Groups of every size go the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigmawatch.operators.ordering import in_ranges


def _same(left: DataFrame, right: DataFrame, keys: list[str], prefix: str) -> list[Column]:
    return [left[k].eqNullSafe(right[prefix + k]) for k in keys]


def order_statistics(df: DataFrame, keys: list[str], value: str, wanted: dict[str, Column], *,
                     ranges: int | None = None) -> DataFrame:
    """Per group: ``n`` and, for each name in ``wanted``, the value at that 1-based rank.

    ``wanted`` maps an output name to a rank expression of the column ``n`` (the group's count of
    non-NULL values); ranks outside 1..n give NULL.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v")).agg(F.count("*").alias("_count"))
    placed = in_ranges(counts, keys, [F.col("_v")], ranges)
    parts = placed.groupBy(*keys, "_range").agg(F.sum("_count").alias("_part"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*[F.col(k).alias("_p_" + k) for k in keys], F.col("_range").alias("_p_range"), "_part",
                         F.coalesce(F.sum("_part").over(earlier), F.lit(0)).alias("_before"), F.sum("_part").over(group).alias("n"))
    ranks = {name: rank.cast("long") for name, rank in wanted.items()}
    inside = [(rank > F.col("_before")) & (rank <= F.col("_before") + F.col("_part")) for rank in ranks.values()]
    # A group's first range is kept too, so that a group without any rank in reach has its row.
    hit = parts.where(F.greatest(F.col("_before") == 0, *inside))
    near = placed.join(hit, _same(placed, hit, keys, "_p_") + [placed["_range"] == hit["_p_range"]])
    upto = F.col("_before") + F.sum("_count").over(Window.partitionBy(*keys, "_range").orderBy("_v"))
    summed = near.select(*keys, "n", "_v", "_count", upto.alias("_upto"))
    found = {name: (rank > F.col("_upto") - F.col("_count")) & (rank <= F.col("_upto")) for name, rank in ranks.items()}
    return summed.groupBy(*keys, "n").agg(*[F.max(F.when(here, F.col("_v"))).alias(name) for name, here in found.items()])


def exact_median(df: DataFrame, keys: list[str], value: str, **kw) -> DataFrame:
    """Per group: ``n`` and the median (mean of the two middle values when n is even)."""
    n = F.col("n")
    stats = order_statistics(df, keys, value, {"_lo": F.floor((n + 1) / 2), "_hi": F.floor(n / 2) + 1}, **kw)
    return stats.select(*keys, "n", ((F.col("_lo") + F.col("_hi")) / 2).alias("median"))


def nearest_rank(df: DataFrame, keys: list[str], value: str, q: float, **kw) -> DataFrame:
    """Per group: ``n`` and the ceil(q * n)-th smallest value (at least the first)."""
    n = F.col("n")
    return order_statistics(df, keys, value, {"quantile": F.greatest(F.ceil(n * F.lit(q)), F.lit(1))}, **kw)
