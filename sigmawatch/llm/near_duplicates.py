"""Near-duplicate documents by a forest of sorted MinHash signatures.

Each document's set of word shingles gets a signature of minimum hashes. A tree of the forest is
one order of these hashes; documents that agree on a tree's first hashes are neighbours in its
sorted order. Neighbours are gathered into clusters. A cluster that fits into a task is compared
there on its full shingle sets. A larger one is sorted by every tree, which brings the documents
with the longest common signature prefixes together, as deep as the region needs. The runs of the
first trees' orders are compared first, each with the documents that agree with most others, which
connects most of a large group of copies. Then the neighbours in all trees that were not compared
and that no link connects yet are compared as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmawatch.llm import bytetext
from sigmawatch.llm.components import components
from sigmawatch.llm.frames import small_side, stage
from sigmawatch.session import join_path

TREES, DEPTH = 20, 3
#: Bytes kept of each minimum hash: two sets agree on a tree by chance once in 2**48 pairs.
HASH_BYTES = 2
MULTIPLIERS = bytetext.mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)
#: A run compared in one task has at most so many documents and shingles.
RUN_DOCS, RUN_SHINGLES = 600, 3_000_000
#: Trees whose runs are compared whole; of the others only what is not connected by then.
FIRST_TREES = 4
#: Documents per large cluster that take part in all of its first runs.
HUBS = 8


def shingle_sets(block: bytetext.Block, width: int,
                 table: np.ndarray = bytetext.SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, end to end, and the rows' bounds in them."""
    found, bounds = bytetext.shingles(bytetext.words(block, table), width)
    for a, b in zip(bounds[:-1], bounds[1:]):
        found[a:b].sort()
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    return found[new], np.concatenate(([0], np.cumsum(new)))[bounds]


def set_keys(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit key for each row's set; 0 for an empty set."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(bytetext.mix(sets ^ MULTIPLIERS[0]))))
    sizes = np.diff(bounds).astype(np.uint64)
    keys = bytetext.mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes * MULTIPLIERS[1])
    return np.where(sizes > 0, keys, np.uint64(0)).view(np.int64)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, the set's key and its signature for every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in bytetext.blocks(batch.column(1)):
                sets, bounds = shingle_sets(block, width)
                filled = np.diff(bounds) > 0
                least = np.zeros((block.rows, TREES * DEPTH), f">u{HASH_BYTES}")
                if filled.any():
                    for j, multiplier in enumerate(MULTIPLIERS):
                        lowest = np.minimum.reduceat(sets * multiplier, bounds[:-1][filled])
                        least[filled, j] = bytetext.mix(lowest) >> np.uint64(64 - 8 * HASH_BYTES)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, block.rows), pa.array(np.diff(bounds)),
                    pa.array(set_keys(sets, bounds)), pa.array([row.tobytes() for row in least], pa.binary())],
                    names=["doc_id", "n_shingles", "key", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, key long, signature binary")


def _tree(t: int | str) -> str:
    return f"substring(signature, {HASH_BYTES * DEPTH} * {t} + 1, {HASH_BYTES * DEPTH})"


def _region(t: int | str) -> str:
    """Name of a row's region in a tree: the rows that agree on the tree's first hashes."""
    return f"xxhash64({t}, {_tree(t)})"


def clusters(sketched: DataFrame) -> DataFrame:
    """key, root and weight (how many documents share its regions) of sets that have neighbours."""
    regions = sketched.where("n_shingles > 0").select(
        "key", F.explode(F.array(*[F.expr(_region(t)) for t in range(TREES)])).alias("region"))
    shared = stage(regions.groupBy("region").agg(
        F.min("key").alias("root"), F.max("key").alias("other"), F.count("*").alias("weight")).where("root <> other"), "regions")
    # The least and the greatest key are all that a region of two has; only larger ones are looked up.
    pairs = shared.where("weight = 2").select(F.explode(F.array("root", "other")).alias("key"), "root", "weight")
    larger = shared.where("weight > 2").select("region", "root", "weight")
    members = regions.join(small_side(larger, larger.count()), "region").select("key", "root", "weight")
    near = stage(pairs.unionByName(members).groupBy("key", "root").agg(F.sum("weight").alias("weight")), "near")
    found = components(near.select(F.col("key").alias("a"), F.col("root").alias("b")))
    weights = near.groupBy("key").agg(F.sum("weight").alias("weight"))
    return weights.join(found.withColumnRenamed("node", "key"), "key")


def runs(sketched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """run and key: which sets are to be compared with each other in one task; and the places of
    the sets of large clusters that have neighbours: key, root, length of a run, tree, region, run."""
    sets = sketched.groupBy("key").agg(F.min("n_shingles").alias("n_shingles"))
    members = stage(clusters(sketched).join(sets, "key"), "members")
    sizes = members.groupBy("root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    large = f"n > {RUN_DOCS} OR shingles > {RUN_SHINGLES}"
    whole = members.join(sizes.where(f"NOT ({large})"), "root").select(F.col("root").alias("run"), "key")

    split = stage(members.join(sizes.where(large), "root").select("key", "root", "weight", F.expr(
        f"greatest(2, least({RUN_DOCS}, CAST({RUN_SHINGLES} * n / shingles AS INT)))").alias("length")), "split")
    signatures = sketched.join(small_side(split.select("key"), split.count()), "key", "left_semi").groupBy("key").agg(
        F.min("signature").alias("signature"))
    placed = split.join(signatures, "key").withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))).select(
        "key", "root", "length", "tree", F.expr(_region("tree")).alias("region"),
        F.expr(f"concat({_tree('tree')}, signature)").alias("place"))
    shared = placed.groupBy("region").agg(F.count("*").alias("n")).where("n > 1")
    ordered = (placed.join(shared, "region", "left_semi")
               .repartitionByRange("root", "tree", "place").sortWithinPartitions("root", "tree", "place")
               .withColumn("row", F.monotonically_increasing_id()))
    numbered = stage(ordered.select("key", "root", "length", "tree", "region",
                                    F.expr("xxhash64(root, tree, row div length)").alias("run")), "ordered")
    first = numbered.where(F.col("tree") < FIRST_TREES)
    hubs = split.groupBy("root", F.expr(f"pmod(key, {HUBS})")).agg(F.max(F.struct("weight", "key")).alias("hub"))
    common = first.select("root", "run").distinct().join(hubs, "root").select("run", F.col("hub.key").alias("key"))
    return stage(whole.unionByName(first.select("run", "key")).unionByName(common).distinct(), "runs"), numbered


def open_regions(ordered: DataFrame, found: DataFrame) -> DataFrame:
    """run and key for neighbours that were not compared yet, if links don't connect them.

    A region that lies in one run of its tree is compared there. Regions that were cut are taken
    together by their largest connected part, so that a pair meets once and not in every tree;
    the sets outside that part are compared with all, in blocks of half a run each.
    """
    members = ordered.join(found.select("key", F.col("root").alias("part")), "key", "left").withColumn(
        "part", F.coalesce("part", "key"))
    parts = members.groupBy("region", "part").agg(
        F.count("*").alias("n"), F.min("run").alias("low"), F.max("run").alias("high"), F.min("tree").alias("tree"))
    regions = parts.groupBy("region").agg(
        F.max(F.struct("n", "part")).alias("most"), F.count("*").alias("parts"), F.min("low").alias("low"),
        F.max("high").alias("high"), F.min("tree").alias("tree"),
    ).where(f"parts > 1 AND (low <> high OR tree >= {FIRST_TREES})").selectExpr(
        "region", "low = high AS whole", "IF(low = high, low, most.part) AS place", "most.part AS most")
    rows = stage(members.join(regions, "region").groupBy("place", "key").agg(
        F.expr("bool_or(part <> most)").alias("rest"), F.expr("bool_and(whole)").alias("whole"),
        F.min("length").alias("length")), "open")
    sizes = rows.groupBy("place").agg(
        F.count("*").alias("n"), F.expr("count_if(rest)").alias("n_rest"), F.min("length").alias("length"),
        F.expr("bool_and(whole)").alias("whole")).selectExpr(
        "place", "IF(whole OR n <= length, 1, ceil(2 * n / length)) AS blocks",
        "IF(whole OR n <= length, 1, ceil(2 * n_rest / length)) AS rest_blocks")
    placed = rows.join(sizes, "place")
    every = placed.selectExpr("key", "place", "pmod(xxhash64(key), blocks) AS block",
                              "explode(sequence(0, rest_blocks - 1)) AS rest_block")
    rest = placed.where("rest").selectExpr("key", "place", "explode(sequence(0, blocks - 1)) AS block",
                                           "pmod(xxhash64(key), rest_blocks) AS rest_block")
    return stage(every.unionByName(rest).selectExpr("xxhash64(place, block, rest_block) AS run", "key").distinct(),
                 "runs")


def full_sets(docs: DataFrame, wanted: DataFrame, rows: int, width: int) -> DataFrame:
    """key, runs and shingles (packed 64-bit hashes) of the wanted sets, each read from one document.

    ``wanted`` has key, runs and _id, the document. A set carries the runs that it is compared in, so
    that it need not be moved to meet them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in bytetext.blocks(batch.column(2)):
                sets, bounds = shingle_sets(block, width)
                keys = set_keys(sets, bounds)
                want = np.asarray(batch.column(0).slice(block.first, block.rows))
                hit = np.flatnonzero(keys == want)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[hit]), batch.column(1).take(pa.array(block.first + hit)),
                    pa.array([sets[bounds[i] : bounds[i + 1]].tobytes() for i in hit], pa.binary())],
                    names=["key", "runs", "shingles"])

    texts = docs.join(small_side(wanted, rows), F.col("doc_id").cast("long") == wanted["_id"])
    return texts.select("key", "runs", "text").mapInArrow(run, "key long, runs array<long>, shingles binary")


def linked(sets: list[np.ndarray], share: int) -> np.ndarray:
    """For each set the first set that it is connected with by pairs whose intersection is at least
    ``share`` percent of their union; pairs are counted exactly."""
    sizes = np.array([len(s) for s in sets])
    _, place, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = often > 1
    column = np.cumsum(common) - 1
    kept = common[place]
    rows, columns = np.repeat(np.arange(len(sets)), sizes)[kept], column[place[kept]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(columns, (first, first + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[rows[a:b], columns[a:b] - first] = 1
        both += part @ part.T
    link = 100 * both >= share * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(link, True)
    label = np.arange(len(sets))
    while True:
        new = np.where(link, label[None, :], len(sets)).min(1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def links(compared: DataFrame, share: int) -> DataFrame:
    """Edges between the connected sets of each run."""
    def compare(run: pd.DataFrame) -> pd.DataFrame:
        keys = run["key"].to_numpy()
        first = linked([np.frombuffer(x, np.uint64) for x in run["shingles"]], share)
        moved = first != np.arange(len(keys))
        return pd.DataFrame({"a": keys[moved], "b": keys[first[moved]]})

    return compared.groupBy("run").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, share: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Two documents are linked if their sets of ``width``-word shingles have at least ``share``
    percent in common. ``component_id`` is the smallest doc_id that links lead to; the row with
    that doc_id is kept. A document without words is linked with nothing. Rows that repeat a
    doc_id each get their own result; a null doc_id never is the smallest unless all are null.
    """
    docs = docs.select("doc_id", "text")
    sketched = stage(sketches(docs, width), "sketches")
    compared, ordered = runs(sketched)
    later = ordered.select("key", F.lit(None).cast("long").alias("run")).distinct()
    places = compared.unionByName(later).groupBy("key").agg(F.collect_list("run").alias("runs"))
    wanted = stage(sketched.groupBy("key").agg(F.min("doc_id").alias("_id")).join(places, "key"), "wanted")
    numbers = wanted.agg(F.coalesce(F.sum(F.size("runs") + 1), F.lit(0))).first()[0]
    sets = stage(full_sets(docs, wanted, numbers, width), "sets")
    near = stage(links(sets.select(F.explode("runs").alias("run"), "key", "shingles"), share), "links")
    found = components(near).withColumnRenamed("node", "key")
    left = open_regions(ordered, found)
    more = links(sets.drop("runs").join(small_side(left, left.count()), "key"), share)
    found = components(found.select(F.col("key").alias("a"), F.col("root").alias("b")).unionByName(more)
                       ).withColumnRenamed("node", "key")
    rows = sketched.drop("signature").join(found, "key", "left").withColumn(
        "root", F.coalesce("root", "key"))
    least = rows.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "root", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def shingle_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 85 percent in common."""
    docs = spark.read.parquet(join_path(tables_dir, "documents.parquet"))
    return near_duplicates(docs, width=3, share=85)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with one document of each near-duplicate group (five-word shingles, 80 percent)."""
    found = near_duplicates(docs)
    gone = stage(found.where("NOT kept").select(F.col("doc_id").alias("_gone")).distinct(), "gone")
    return docs.join(small_side(gone, gone.count()), F.col("doc_id") == F.col("_gone"), "left_anti")
