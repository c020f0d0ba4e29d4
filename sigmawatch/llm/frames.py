"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmawatch.sources.sinks import stage

#: A side of at most so many short rows (a few numbers each, under 50 MB) may be broadcast.
BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """``df``, marked for broadcast if its counted rows are within the bound; else left to Spark."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


__all__ = ["BROADCAST_ROWS", "small_side", "stage"]
