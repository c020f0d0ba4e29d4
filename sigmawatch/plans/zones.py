"""Reports on zones: which ones explain a day's alerts, and the fastest ways between them."""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmawatch.functions.labels import label_value
from sigmawatch.functions.timefmt import epoch_to_timestamp, utc_date_of_epoch
from sigmawatch.operators.samples import distinct_samples, select_metric, used_values
from sigmawatch.plans.common import tables
from sigmawatch.sources.sinks import stage

#: Sending and receiving zones whose pairs are compared in one task.
ZONES = 200
#: Share of a latency below which a difference comes from the order of adding up.
ROUNDING = 1e-12


def _blame(routes: pd.DataFrame) -> pd.DataFrame:
    """Number and zone of the incident of each route of one day: again and again the zone with the
    most open routes takes them all. Of several such zones the one with the smaller name does."""
    open_routes = defaultdict(set)
    for row, ends in enumerate(zip(routes["s_zone"], routes["r_zone"])):
        for zone in ends:
            open_routes[zone].add(row)
    queue = [(-len(rows), zone) for zone, rows in open_routes.items()]
    heapq.heapify(queue)
    incident, blamed, found = [0] * len(routes), [""] * len(routes), 0
    while queue:
        expected, zone = heapq.heappop(queue)
        rows = open_routes[zone]
        if len(rows) != -expected:
            # Another zone has taken some of its routes since.
            if rows:
                heapq.heappush(queue, (-len(rows), zone))
            continue
        found += 1
        for row in list(rows):
            incident[row], blamed[row] = found, zone
            for end in (routes["s_zone"].iat[row], routes["r_zone"].iat[row]):
                open_routes[end].discard(row)
    return routes.assign(incident=incident, zone=blamed)


def incidents(alerts: DataFrame) -> DataFrame:
    """Each day's alerts by the few zones that explain them: one row per day and blamed zone.

    Only a day's distinct routes meet in one task, at most the square of the number of zones however
    many alerts there are. Alerts without a zone or time are left out.
    """
    routed = stage(alerts.na.drop(subset=["s_zone", "r_zone", "sample_timestamp"]).groupBy(
        utc_date_of_epoch("sample_timestamp").alias("day"), "s_zone", "r_zone", "sample_uri", "test", "metric").agg(
        F.min("sample_timestamp").alias("first"), F.max("sample_timestamp").alias("last")), "routed-alerts")
    routes = routed.select("day", "s_zone", "r_zone").distinct().groupBy("day").applyInPandas(
        _blame, "day date, s_zone string, r_zone string, incident long, zone string")
    routes = stage(routes, "blamed-routes")
    once = routed.join(routes, ["day", "s_zone", "r_zone"]).groupBy("day", "zone", "incident", "sample_uri", "test", "metric").agg(
        F.min("first").alias("first"), F.max("last").alias("last"))
    counted = once.groupBy("day", "zone", "incident").agg(
        F.count("*").alias("alerts"), F.min("first").alias("first"), F.max("last").alias("last"))
    sizes = routes.groupBy("day", "zone").agg(F.count("*").alias("routes"))
    return counted.join(sizes, ["day", "zone"]).select(
        "day", "zone", "incident", "routes", "alerts", epoch_to_timestamp("first").alias("first_alert"),
        epoch_to_timestamp("last").alias("last_alert"))


def alert_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents of the stored narrow alerts: a faulty zone is one incident instead of many alerts."""
    return incidents(tables(spark, tables_dir).narrow_alerts())


def _faster(group: pd.DataFrame) -> pd.DataFrame:
    """Pairs of one block that two known paths join faster than the known one, with the zone between.

    Latencies that differ by less than ROUNDING of themselves are equal, as the same legs give slightly
    different sums when added in another order. Of equally fast paths the one with the fewest legs
    counts, so none runs in a circle.
    """
    first, onward = group[group["first"]], group[~group["first"]]
    starts, relays, ends = np.unique(first["a"]), np.intersect1d(first["b"], onward["a"]), np.unique(onward["b"])

    def matrix(paths: pd.DataFrame, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        paths = paths[paths["a"].isin(rows) & paths["b"].isin(columns)]
        at = np.searchsorted(rows, paths["a"]), np.searchsorted(columns, paths["b"])
        ms, legs = np.full((len(rows), len(columns)), np.inf), np.zeros((len(rows), len(columns)), np.int64)
        ms[at], legs[at] = paths["ms"], paths["legs"]
        return ms, legs

    to_relay, from_relay = matrix(first, starts, relays), matrix(onward, relays, ends)
    known, _ = matrix(first, starts, ends)
    known[starts[:, None] == ends] = -np.inf
    best, legs, relay = np.full(known.shape, np.inf), np.zeros(known.shape, np.int64), np.zeros(known.shape, np.int64)
    for k in range(len(relays)):
        ms, n = (to[:, k, None] + on[k] for to, on in zip(to_relay, from_relay))
        better = (ms < best * (1 - ROUNDING)) | ((ms <= best * (1 + ROUNDING)) & (n < legs))
        best[better], legs[better], relay[better] = ms[better], n[better], k
    row, column = np.nonzero(best < known * (1 - ROUNDING))
    return pd.DataFrame({"a": starts[row], "b": ends[column], "relay": relays[relay[row, column]],
                         "ms": best[row, column], "legs": legs[row, column]})


def fastest_paths(legs: DataFrame) -> DataFrame:
    """The fastest path between every two zones that legs (sending_zone, receiving_zone, ms) join.

    Each round puts two known paths together, so paths of up to 2 ** n legs are known after n rounds.
    It ends when no pair got faster. The pairs are dealt in blocks of ZONES by ZONES zones, each worked
    out in one task from the paths that begin or end in it; only pairs that got faster are written out.
    """
    pair = ["sending_zone", "receiving_zone"]
    ends = legs.select(F.explode(F.array(*pair)).alias("zone")).distinct()
    zones = stage(ends.select("zone", F.monotonically_increasing_id().alias("id")), "zones")
    blocks = max(1, -(-zones.count() // ZONES))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    paths = stage(legs.join(zones.toDF("sending_zone", "a"), "sending_zone").join(zones.toDF("receiving_zone", "b"), "receiving_zone")
                  .select("a", "b", *pair, "ms", F.lit(1).cast("long").alias("legs"), F.array().cast("array<string>").alias("relays")), "paths")
    while True:
        known = paths.select("a", "b", "ms", "legs")
        first = known.select("*", F.lit(True).alias("first"), F.expr(f"pmod(hash(a), {blocks})").alias("row"), every.alias("column"))
        onward = known.select("*", F.lit(False).alias("first"), every.alias("row"), F.expr(f"pmod(hash(b), {blocks})").alias("column"))
        faster = stage(first.unionByName(onward).groupBy("row", "column").applyInPandas(
            _faster, "a long, b long, relay long, ms double, legs long"), "faster")
        if faster.isEmpty():
            return paths.select(*pair, "ms", "relays")
        before = paths.select("a", F.col("b").alias("relay"), "sending_zone", F.col("receiving_zone").alias("zone"),
                              F.col("relays").alias("before"))
        after = paths.select(F.col("a").alias("relay"), "b", "receiving_zone", F.col("relays").alias("after"))
        joined = faster.join(before, ["a", "relay"]).join(after, ["relay", "b"]).select(
            "a", "b", *pair, "ms", "legs", F.concat("before", F.array("zone"), "after").alias("relays"))
        paths = stage(paths.join(faster, ["a", "b"], "left_anti").unionByName(joined), "paths")


def fastest_zone_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lowest mean ping latency between any two zones, directly or through others."""
    ping = select_metric(tables(spark, tables_dir).raw_samples(), "ping", "Average Latency").where("unit = 'ms'")
    samples = used_values(distinct_samples(ping.select(
        "sample_uri", "value", *[label_value("labels", c).alias(c) for c in ("sending_zone", "receiving_zone")])))
    legs = stage(samples.where("value >= 0 AND value < double('infinity') AND sending_zone <> receiving_zone")
                 .groupBy("sending_zone", "receiving_zone").agg(F.avg("value").alias("ms")), "legs")
    return fastest_paths(legs).join(legs.withColumnRenamed("ms", "direct_ms"), ["sending_zone", "receiving_zone"], "left").select(
        "sending_zone", "receiving_zone", "direct_ms", F.col("ms").alias("best_ms"), "relays")
