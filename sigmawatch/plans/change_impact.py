"""Which measured series shifted at a date, such as that of a change to the network."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sigmawatch.functions.labels import label_value
from sigmawatch.functions.timefmt import as_date, utc_date_of_epoch
from sigmawatch.operators.ordering import bring_along, in_ranges, running_max_in_series, running_sums
from sigmawatch.operators.samples import distinct_samples, used_values
from sigmawatch.plans.common import tables
from sigmawatch.sources.sinks import stage

LABELS = {"sending_zone": "sending_zone", "receiving_zone": "receiving_zone", "machine_type": "vm_1_machine_type",
          "ip_type": "ip_type", "sending_thread_count": "sending_thread_count"}
SERIES = ["test", "metric", "unit", *LABELS]


@F.pandas_udf(DoubleType())
def both_tails(z: pd.Series) -> pd.Series:
    """Probability of a standard normal value at least as far from 0 as ``z``."""
    return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)))


def rank_sum_test(samples: DataFrame, key: str, ranges: int | None = None) -> DataFrame:
    """Per ``key``: a two-sided Mann-Whitney test of ``value`` between rows with ``later`` false and true.

    Equal values of a series are counted first. The counts are put in order over ranges of about
    equal size, so that no task holds a whole hot series, and all ranks follow from their running sums.
    Keys with values on one side only are left out. Returns n_before, n_after, median_before,
    median_after, higher (share of value pairs that rose, equal ones counting half) and p_value.
    """
    counts = samples.groupBy(key, "value").agg(F.count_if(~F.col("later")).alias("b"), F.count_if("later").alias("a"))
    placed = in_ranges(counts, [key], [F.col("value")], ranges)
    for side in ("b", "a"):
        placed = bring_along(placed, [key], F.sum, F.col(side), f"{side}_brought")
    inside = Window.partitionBy(key, "_range").orderBy("value")
    upto = {f"{side}_upto": F.sum(side).over(inside) + F.coalesce(f"{side}_brought", F.lit(0)) for side in ("b", "a")}
    ranked = stage(placed.withColumns(upto).select(key, "value", "b", "a", *upto), "ranked")

    tied = (F.col("b") + F.col("a")).cast("double")
    below = (F.col("b_upto") - F.col("b")).cast("double") + F.col("b") / 2
    totals = ranked.groupBy(key).agg(F.sum("b").alias("n_before"), F.sum("a").alias("n_after"), F.count("*").alias("values"),
                                     F.sum(F.col("a") * below).alias("rose"), F.sum(tied * tied * tied - tied).alias("ties")
                                     ).where("n_before > 0 AND n_after > 0")

    def middle(side: str, n: str) -> list:
        return [F.max(F.when((F.col(f"{side}_upto") >= rank) & (F.col(f"{side}_upto") - F.col(side) < rank), F.col("value")))
                for rank in (F.expr(f"({n} + 1) DIV 2"), F.expr(f"{n} DIV 2 + 1"))]

    (b_low, b_high), (a_low, a_high) = middle("b", "n_before"), middle("a", "n_after")
    all_totals = ["n_before", "n_after", "values", "rose", "ties"]
    found = ranked.join(totals, key).groupBy(key, *all_totals).agg(
        ((b_low + b_high) / 2).alias("median_before"), ((a_low + a_high) / 2).alias("median_after"))
    pairs, n = F.col("n_before").cast("double") * F.col("n_after"), (F.col("n_before") + F.col("n_after")).cast("double")
    spread = F.sqrt(pairs / 12 * (n + 1 - F.col("ties") / (n * (n - 1))))
    z = F.when(F.col("values") > 1, (F.col("rose") - pairs / 2) / spread).otherwise(0.0)
    return found.select(key, "n_before", "n_after", "median_before", "median_after", (F.col("rose") / pairs).alias("higher"),
                        both_tails(z).alias("p_value"))


def false_discovery(tests: DataFrame) -> DataFrame:
    """``tests`` with ``q_value``: their p_value adjusted by Benjamini-Hochberg over all rows.

    Works on the distinct p-values in ranges; only the number of rows comes to the Spark driver.
    """
    tests = stage(tests, "tests")
    counts = tests.groupBy("p_value").agg(F.count("*").alias("rows"))
    summed = running_sums(counts, [F.col("p_value")], {"before": F.col("rows")})
    # The adjusted value is the least of p * m / rank from here on, found as a running maximum from the largest p.
    scaled = summed.select((-F.col("p_value")).alias("down"), (
        -F.col("p_value") * F.lit(tests.count()) / (F.col("before") + F.col("rows"))).alias("least"))
    adjusted = running_max_in_series(scaled, [], "down", "least", "least", "most")
    return tests.join(adjusted.select((-F.col("down")).alias("p_value"), (-F.col("most")).alias("q_value")), "p_value").select(
        *tests.columns, "q_value")


def change_impact_report(spark: SparkSession, tables_dir: str, changed="2024-03-16", ranges: int | None = None) -> DataFrame:
    """Every series with values before and since the UTC date ``changed``, and how surely it shifted."""
    raw = tables(spark, tables_dir).raw_samples().select(
        "sample_uri", "value", F.struct("test", "metric", "unit", *[label_value("labels", key).alias(c) for c, key in LABELS.items()]
                                        ).alias("series"), (utc_date_of_epoch("timestamp") >= F.lit(as_date(changed))).alias("later"))
    tests = rank_sum_test(used_values(distinct_samples(raw)), "series", ranges)
    return false_discovery(tests).select(*[F.col(f"series.{c}").alias(c) for c in SERIES], "n_before", "n_after",
                                         "median_before", "median_after", "higher", "p_value", "q_value")
