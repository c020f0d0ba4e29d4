"""Shared helpers of the named queries: table access and the run date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmawatch.functions.timefmt import as_date, utc_date, utc_date_of_epoch
from sigmawatch.sources.readers import Tables


def tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def newest_day(df: DataFrame, column: str, kind: str) -> dt.date:
    """UTC date of the newest value of a column (epoch seconds, timestamp or date) up to now; a
    sample dated in the future doesn't count."""
    now = dt.datetime.now(dt.timezone.utc)
    limit = {"epoch": now.timestamp(), "timestamp": now}.get(kind, now.date())
    df = df.where(F.col(column) <= F.lit(limit))
    if kind == "epoch":
        expr = utc_date_of_epoch(F.max(column))
    elif kind == "timestamp":
        expr = utc_date(F.max(column))
    else:
        expr = F.max(column)
    day = df.agg(expr.alias("d")).first()["d"]
    if day is None:
        raise ValueError("cannot infer a run date from an empty table; pass as_of")
    return day


def run_date(as_of, df: DataFrame, column: str, kind: str) -> dt.date:
    """The run date: ``as_of`` when given, else the newest UTC day in the input (replays)."""
    if as_of is not None:
        return as_date(as_of)
    return newest_day(df, column, kind)
