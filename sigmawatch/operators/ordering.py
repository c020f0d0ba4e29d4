"""Position of each row within its series, in time order, without one task per series.

A window partitioned by series alone sends a whole series to one task; one hot route can hold a
large share of all rows. Here the rows of all series are dealt to range partitions in the order of
series and time, so that every range holds about as many rows as the others however hot a series
is. A window works inside each range; what a series brings along from earlier ranges comes from a
table with at most one row for each border between two ranges, since a border cuts one series.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigmawatch.sources.sinks import stage


def in_ranges(df: DataFrame, keys: list[str], order: list[Column], ranges: int | None = None) -> DataFrame:
    """``df`` with ``_range``, the number of its range partition in the order of series and ``order``.

    Written once, so that the ranges stay as they are for everything that reads them. ``order``
    should tell any two rows of a series apart: equal rows share a range. Without ``ranges``,
    Spark's number of shuffle partitions holds.
    """
    by = [*map(F.col, keys), *order]
    dealt = df.repartitionByRange(ranges, *by) if ranges else df.repartitionByRange(*by)
    return stage(dealt.withColumn("_range", F.spark_partition_id()), "ranges")


def bring_along(placed: DataFrame, keys: list[str], aggregate: Callable, value: Column, out: str) -> DataFrame:
    """Add ``out``: ``aggregate`` (a sum or maximum) of ``value`` over the series' rows in earlier ranges.

    NULL where the series begins in the row's own range.
    """
    parts = placed.groupBy(*keys, "_range").agg(aggregate(value).alias("_part"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    cut = parts.select(*[F.col(k).alias("_c_" + k) for k in keys], F.col("_range").alias("_c_range"),
                       aggregate("_part").over(earlier).alias(out), F.count("*").over(earlier).alias("_ranges"))
    cut = cut.where("_ranges > 0").drop("_ranges")
    same = [placed[k].eqNullSafe(cut["_c_" + k]) for k in keys] + [placed["_range"] == cut["_c_range"]]
    return placed.join(F.broadcast(cut), same, "left").drop("_c_range", *["_c_" + k for k in keys])


def number_rows(df: DataFrame, keys: list[str], time_col: str, tie_col: str, *, descending: bool = False,
                ranges: int | None = None, out: str = "pos") -> DataFrame:
    """Add ``out``: 1-based position of each row in its series ordered by (time, tie).

    ``descending`` numbers newest first. Keys may be NULL; NULLs form their own series.
    """
    order = [F.col(c).desc() if descending else F.col(c) for c in (time_col, tie_col)]
    placed = bring_along(in_ranges(df, keys, order, ranges), keys, F.sum, F.lit(1), "_before")
    inner = F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(*order))
    return placed.select(*df.columns, (inner + F.coalesce("_before", F.lit(0))).cast("long").alias(out))


def look_back(numbered: DataFrame, keys: list[str], span: int, aggs: dict[str, Column], pos: str = "pos",
              block: int = 100_000) -> DataFrame:
    """Aggregates over the ``span`` rows before each row of its series (fewer at the start).

    Rows are cut into blocks of ``block`` positions; the last ``span`` rows of each block are
    copied into the next block as a halo, so a window over (series, block) sees every row's full
    look-back while no task holds more than ``block + span`` rows of one series.
    """
    if span >= block:
        raise ValueError("span must be smaller than block")
    blk = F.floor((F.col(pos) - 1) / F.lit(block)).cast("long")
    in_halo = F.pmod(F.col(pos) - 1, F.lit(block)) >= F.lit(block - span)
    copies = F.when(in_halo, F.array(blk, blk + 1)).otherwise(F.array(blk))
    both = numbered.withColumn("_blk", F.explode(copies)).withColumn("_halo", F.col("_blk") != blk)
    w = Window.partitionBy(*keys, "_blk").orderBy(pos).rowsBetween(-span, -1)
    out = both.withColumns({name: agg.over(w) for name, agg in aggs.items()})
    return out.where(~F.col("_halo")).drop("_blk", "_halo")


def previous_in_series(df: DataFrame, keys: list[str], time_col: str, tie_col: str, carry: list[str],
                       *, ranges: int | None = None, prefix: str = "prev_") -> DataFrame:
    """Each row with the values of the row just before it in its series (NULL for the first).

    The first row of a range takes the last row that its series has in the ranges before.
    """
    order = [F.col(time_col), F.col(tie_col)]
    row = F.struct(time_col, tie_col, *[c for c in carry if c not in (time_col, tie_col)])
    placed = bring_along(in_ranges(df, keys, order, ranges), keys, F.max, row, "_last")
    inner = F.lag(row).over(Window.partitionBy(*keys, "_range").orderBy(*order))
    found = placed.select(*df.columns, F.coalesce(inner, "_last").alias("_previous"))
    return found.select(*df.columns, *[F.col(f"_previous.{c}").alias(prefix + c) for c in carry])


def running_max_in_series(df: DataFrame, keys: list[str], time_col: str, tie_col: str, value_col: str, out: str,
                          *, ranges: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value_col`` over the rows up to and including each row of its series.

    NULLs are skipped.
    """
    order = [F.col(time_col), F.col(tie_col)]
    placed = bring_along(in_ranges(df, keys, order, ranges), keys, F.max, F.col(value_col), "_most")
    upto = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return placed.select(*df.columns, F.greatest(F.max(value_col).over(upto), "_most").alias(out))


def running_sums(df: DataFrame, order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """Add, under each name in ``sums``, the total of its expression over all rows before a row.

    ``order`` arranges the whole table, not one series, and should tell any two different rows
    apart. Rows are dealt to range partitions and written once with the number of their range;
    a row's total is that of the ranges before its own, from a table of one row a range, and a
    window's within it. However the values are spread, a task holds one range at a time.
    """
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    placed = stage(ranged.withColumns({f"_v_{name}": value for name, value in sums.items()}), "ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_range").agg(*[F.sum(f"_v_{name}").alias(name) for name in sums]).select(
        F.col("_range").alias("_o_range"),
        *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_o_{name}") for name in sums])
    before = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = placed.withColumns({f"_i_{name}": F.coalesce(F.sum(f"_v_{name}").over(before), F.lit(0)) for name in sums})
    joined = inner.join(F.broadcast(offsets), F.col("_range") == F.col("_o_range"))
    return joined.select(*df.columns, *[(F.col(f"_i_{name}") + F.col(f"_o_{name}")).alias(name) for name in sums])
