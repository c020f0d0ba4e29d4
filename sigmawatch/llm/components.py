"""Connected components of a graph that is spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmawatch.llm.frames import stage


def _star(edges: DataFrame) -> DataFrame:
    """Tie every neighbour of a node to the node's smallest neighbour or itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    tied = both.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = least.select("a", F.col("m").alias("b"))
    return tied.unionByName(own).where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected with, for nodes of the edges.

    ``edges`` has two number columns, a and b. Each round ties all neighbours of a node to the
    smallest among them, until every edge leads to a root; distances shrink by about half a round.
    Only the number of unfinished edges comes to the Spark driver.
    """
    edges = stage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a <> b").distinct(), "edges")
    while True:
        # Finished: no node has two smaller neighbours, and no root has a smaller one itself.
        roots = edges.groupBy("a").agg(F.count("*").alias("n"))
        unfinished = edges.join(roots.withColumnRenamed("a", "b"), "b", "left_semi").limit(1).count() \
            or roots.where("n > 1").limit(1).count()
        if not unfinished:
            break
        edges = stage(_star(edges), "edges")
    ends = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return ends.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
