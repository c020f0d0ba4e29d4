"""The first later sample within a limit of its own for each of many events.

Joining every event with all later samples of its series would grow with their product. Instead the
samples of a series are grouped in time order into blocks, blocks into larger blocks, and so on, each
with its least and largest value. A search climbs from the event until a later block can hold a
match, then descends into it: a few equi-joins in all, however long the search reaches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmawatch.operators.ordering import running_sums
from sigmawatch.sources.sinks import stage


def _levels(moments: DataFrame, keys: list[str], fanout: int) -> list[DataFrame]:
    """Blocks of up to ``fanout`` children each, from blocks of single moments up to one per series."""
    levels, nodes = [], moments
    last = moments.agg(F.max("node")).first()[0] or 0
    while not levels or last:
        groups = nodes.groupBy(*keys, F.expr(f"node DIV {fanout}").alias("parent")).agg(
            F.sort_array(F.collect_list(F.struct("node", "least", "most", "t", "before"))).alias("children"),
            F.min("least").alias("least"), F.max("most").alias("most"), F.min("t").alias("t"), F.min("before").alias("before"))
        groups = stage(groups, "blocks")
        levels.append(groups.select(*[F.col(k).alias("_g_" + k) for k in keys], "parent", "children"))
        nodes = groups.withColumnRenamed("parent", "node").drop("children")
        last //= fanout
    return levels


def _first_child(after: Column) -> Column:
    """The first of ``children`` after a node that can hold a value within the event's limit."""
    return F.get(F.filter("children", lambda c: (c.node > after) & F.when(F.col("high"), c.least <= F.col("limit"))
                          .otherwise(c.most >= F.col("limit"))), F.lit(0))


def first_within(samples: DataFrame, events: DataFrame, keys: list[str], fanout: int = 256) -> DataFrame:
    """``events`` with ``found_t``, the time of the first later sample of the series within the
    event's limit, and ``passed``, the number of the series' samples between the two.

    ``samples`` have the keys, ``t`` and ``value``; events the keys, ``t``, ``limit`` and ``high``:
    at most the limit is wanted where ``high``, else at least. Without a match ``found_t`` is NULL and
    all later samples are counted. NULL keys match nothing.
    """
    moments = samples.groupBy(*keys, "t").agg(F.min("value").alias("least"), F.max("value").alias("most"),
                                              F.count("*").alias("n"))
    both = moments.withColumn("event", F.lit(None)).unionByName(
        events.select(*keys, "t", F.struct(*events.columns).alias("event")), allowMissingColumns=True)
    both = both.withColumn("n", F.coalesce("n", F.lit(0)))
    own = F.when(F.col("n") > 0, 1).otherwise(0)
    order = [*map(F.col, keys), F.col("t"), own.desc()]
    placed = stage(running_sums(both, order, {"node": own, "before": F.col("n")}), "placed")

    moments = placed.where("n > 0").select(*keys, (F.col("node") + 1).alias("node"), "least", "most", "t", "before", "n")
    levels = _levels(moments, keys, fanout)
    state = placed.where("n = 0").select("event.*", "node", "before").withColumns(
        {"hit": F.lit(None).cast(levels[0].schema["children"].dataType.elementType), "height": F.lit(None).cast("int")})
    carried = state.columns

    def look(state: DataFrame, level: DataFrame, parent: Column) -> DataFrame:
        same = [F.col(k) == F.col("_g_" + k) for k in keys]
        return state.join(level, [*same, parent == F.col("parent")], "left")

    for height, level in enumerate(levels):
        above = F.expr(f"node DIV {fanout}")
        state = look(state, level, F.when(F.col("hit").isNull(), above)).withColumn("next", _first_child(F.col("node")))
        state = state.withColumns({"height": F.when(F.col("next").isNotNull(), height).otherwise(F.col("height")),
                                   "hit": F.coalesce("hit", "next"), "node": above}).select(*carried)
    for height in reversed(range(len(levels) - 1)):
        lower = F.col("height") > height
        state = look(state, levels[height], F.when(lower, F.col("hit.node"))).withColumn(
            "hit", F.when(lower, _first_child(F.lit(-1))).otherwise(F.col("hit"))).select(*carried)
    ends = moments.groupBy(*[F.col(k).alias("_g_" + k) for k in keys]).agg(F.max(F.col("before") + F.col("n")).alias("end"))
    state = state.join(ends, [F.col(k) == F.col("_g_" + k) for k in keys], "left")
    passed = F.coalesce("hit.before", "end", "before") - F.col("before")
    return state.select(*events.columns, F.col("hit.t").alias("found_t"), passed.alias("passed"))
