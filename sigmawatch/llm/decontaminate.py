"""Benchmark items hidden in documents, found by the share of their shingles a document contains.

An item is short and a document may be long, so their sets are nearly disjoint even where the
document holds the whole item. Items are therefore partitioned by the size of their shingle set,
and each partition keeps just as many minimum hashes per item as its sizes need: a document that
contains the asked share of an item contains at least one of them. Such documents are candidates,
and for them the containment is counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmawatch.llm import bytetext
from sigmawatch.llm.frames import small_side, stage
from sigmawatch.llm.near_duplicates import shingle_sets
from sigmawatch.session import join_path

#: Items are compared in blocks of at most so many shingles; every block meets all documents.
BLOCK_SHINGLES = 2_000_000
FILTER_BITS = 22


class Index:
    """The minimum hashes of a block of items, with the items' full shingle sets behind them."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], share: int):
        self.ids, self.sets = ids, sets
        partition = np.array([len(s).bit_length() for s in sets])
        hashes, owners = [], []
        for p in np.unique(partition):
            members = np.flatnonzero(partition == p)
            length = max(len(sets[i]) for i in members) * (100 - share) // 100 + 1
            for i in members:
                least = np.sort(bytetext.mix(sets[i]))[:length]
                hashes.append(least)
                owners.append(np.full(len(least), i))
        found, owner = np.concatenate(hashes), np.concatenate(owners)
        order = np.argsort(found, kind="stable")
        self.hashes, self.owners = found[order], owner[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def candidates(self, found: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Distinct (row, item) pairs of which the row's shingles hit a minimum hash of the item."""
        mixed = bytetext.mix(found)
        maybe = np.flatnonzero(self.filter[mixed >> np.uint64(64 - FILTER_BITS)])
        first = np.searchsorted(self.hashes, mixed[maybe], "left")
        count = np.searchsorted(self.hashes, mixed[maybe], "right") - first
        starts = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        pairs = np.repeat(rows[maybe], count) * len(self.ids) + self.owners[starts]
        return np.unique(pairs)


def _index_blocks(items: DataFrame, width: int, share: int) -> Iterator[Index]:
    ids: list[int] = []
    sets: list[np.ndarray] = []
    held = 0
    for row in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        for block in bytetext.blocks(pa.array([row.text], pa.string())):
            found, _ = shingle_sets(block, width, bytetext.PLAIN)
            if len(found) and row.item_id is not None:
                ids.append(row.item_id)
                sets.append(found)
                held += len(found)
        if held >= BLOCK_SHINGLES:
            yield Index(ids, sets, share)
            ids, sets, held = [], [], 0
    if ids:
        yield Index(ids, sets, share)


def contained_items(docs: DataFrame, items: DataFrame, width: int = 5, share: int = 80) -> DataFrame:
    """doc_id, item_id, n_shared and n_shingles for every item of which a document contains at
    least ``share`` percent of the distinct ``width``-word shingles.

    Words are runs of letters and digits with A-Z folded, so punctuation doesn't matter. An item
    with fewer words is found only in a document with just these words; an item or document
    without words, or an item without an id, is never found. Repeated rows give repeated results.
    """
    schema = "doc_id long, item_id long, n_shared long, n_shingles long"
    columns = ["doc_id", "item_id", "n_shared", "n_shingles"]
    source = docs.select(F.col("doc_id").cast("long"), "text")
    # An empty range has no tasks; an empty list would start Python workers of its own.
    out = docs.sparkSession.range(0).select(*[F.col("id").alias(c) for c in columns])
    for index in _index_blocks(items, width, share):
        held = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            index = held.value
            for batch in batches:
                for block in bytetext.blocks(batch.column(1)):
                    found, bounds = bytetext.shingles(bytetext.words(block, bytetext.PLAIN), width)
                    rows = np.repeat(np.arange(block.rows), np.diff(bounds))
                    hits = []
                    for pair in index.candidates(found, rows):
                        row, item = divmod(int(pair), len(index.ids))
                        shared = int(np.isin(index.sets[item], found[bounds[row] : bounds[row + 1]]).sum())
                        if 100 * shared >= share * len(index.sets[item]):
                            hits.append((block.first + row, index.ids[item], shared, len(index.sets[item])))
                    if hits:
                        at, *rest = zip(*hits)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(at)), *(pa.array(c, pa.int64()) for c in rest)],
                            names=columns)

        out = out.unionByName(source.mapInArrow(run, schema))
    return out


def _benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(join_path(tables_dir, "benchmark.parquet"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    docs = spark.read.parquet(join_path(tables_dir, "documents.parquet"))
    return contained_items(docs, _benchmark(spark, tables_dir))


def drop_leaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that contain no benchmark item."""
    found = contained_items(docs, _benchmark(spark, tables_dir))
    leaked = stage(found.select(F.col("doc_id").alias("_leaked")).distinct(), "leaked")
    return docs.join(small_side(leaked, leaked.count()), F.col("doc_id") == F.col("_leaked"), "left_anti")
