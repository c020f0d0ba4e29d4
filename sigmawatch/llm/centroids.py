"""Exact integer k-means that skips most distances by way of a few fixed pivots.

Vectors become integers, so that means and distances are exact and a rerun gives the same clusters.
Every vector's distances to the pivots are stored once. By the triangle inequality, a vector is at
least as far from a centroid as their distances to any one pivot differ; only centroids which that
does not rule out are compared with the vector itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmawatch.llm.frames import stage
from sigmawatch.session import join_path

#: Integer components stay below this, so that squared distances of up to 64 of them fit in 64 bits.
LIMIT = 1 << 27


def integer_vectors(table: DataFrame, size: int, scale: int, *, vec_id: str, vector: str) -> DataFrame:
    """``vec_id`` and ``v``, the components times ``scale`` rounded down, of the usable vectors."""
    usable = (F.size(vector) == size) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LIMIT / scale, F.lit(False)))
    return table.where(F.coalesce(usable, F.lit(False))).select(
        F.col(vec_id).alias("vec_id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("v"))


def squared(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    gap = rows - point
    return np.einsum("ij,ij->i", gap, gap)


def spread_pivots(candidates: np.ndarray, n: int) -> np.ndarray:
    """``n`` of the candidates that lie far from each other: each next is the farthest from all before."""
    chosen = [0]
    far = squared(candidates, candidates[0])
    while len(chosen) < min(n, len(candidates)):
        chosen.append(int(far.argmax()))
        far = np.minimum(far, squared(candidates, candidates[chosen[-1]]))
    return candidates[chosen]


def matrix(column: pa.Array, kind: type) -> np.ndarray:
    """An Arrow column of lists of one length as a two-dimensional array."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return flat.reshape(len(column), -1)


def nearest(rows: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid (ties: the smaller number) and its squared distance."""
    marks = np.sqrt([squared(pivots, c) for c in centroids])
    least = np.zeros((len(centroids), len(rows)))
    for p in range(len(pivots)):
        np.maximum(least, np.abs(to_pivots[:, p] - marks[:, p, None]), out=least)
    cluster = least.argmin(axis=0)
    gap = rows - centroids[cluster]
    best = np.einsum("ij,ij->i", gap, gap)
    for number, centroid in enumerate(centroids):
        # Roots are rounded, so a bound must exceed the best distance by a little more to rule out.
        near = np.flatnonzero((least[number] <= np.sqrt(best) * (1 + 1e-9) + 1e-9) & (cluster != number))
        distance = squared(rows[near], centroid)
        closer = (distance < best[near]) | ((distance == best[near]) & (number < cluster[near]))
        best[near[closer]] = distance[closer]
        cluster[near[closer]] = number
    return cluster, best


def _pivot_task(pivots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("v"), np.int64)
            table = np.sqrt(np.stack([squared(rows, p) for p in pivots], axis=1))
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(pivots), table.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "to_pivots"])

    return task


def _sum_task(centroids: np.ndarray, pivots: np.ndarray):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            rows = matrix(batch.column("v"), np.int64)
            cluster, _ = nearest(rows, matrix(batch.column("to_pivots"), float), centroids, pivots)
            counts += np.bincount(cluster, minlength=len(centroids))
            for number in np.unique(cluster):
                sums[number] += rows[cluster == number].sum(axis=0)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(used, pa.int32()), "n": counts[used],
            "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    return task


def _label_task(centroids: np.ndarray, pivots: np.ndarray):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(matrix(batch.column("v"), np.int64), matrix(batch.column("to_pivots"), float),
                                        centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    return task


def centroid_clusters(table: DataFrame, k: int = 16, rounds: int = 3, n_pivots: int = 8, size: int = 64,
                      scale: int = 64, seed: int = 1, *, vec_id: str = "vec_id",
                      vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of each usable vector, and the final centroids.

    Centroids start as the ``k`` vectors whose ids have the smallest hashes. A round moves each to
    the mean of its vectors, rounded down; one without vectors stays. After the last round the
    vectors are assigned once more. Distances are in units of 1 / ``scale``.

    Vectors of another length, with a null or non-finite component or with one of 2**27 / ``scale``
    or more (whose squared distances would not fit in 64 bits) are left out. Repeated rows are
    vectors of their own. With fewer than ``k`` usable vectors there are as many centroids as
    vectors, and with none the result is empty. Other columns are ignored.
    """
    vectors = integer_vectors(table, size, scale, vec_id=vec_id, vector=vector)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(rank.asc_nulls_last(), "v").select("v").limit(max(k, 8 * n_pivots)).collect()
    if not first:
        empty = table.sparkSession.createDataFrame([], f"vec_id {kind}, cluster int, distance long")
        return empty, np.zeros((0, size), np.int64)
    seeds = np.array([row.v for row in first], np.int64)
    centroids, pivots = seeds[:k], spread_pivots(seeds, n_pivots)
    stored = stage(vectors.mapInArrow(_pivot_task(pivots), f"vec_id {kind}, v array<int>, to_pivots array<double>"),
                   "pivot-distances")
    for _ in range(rounds):
        parts = stored.select("v", "to_pivots").mapInArrow(_sum_task(centroids, pivots), "cluster int, n long, sums array<long>")
        moved = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(
            *[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums")).collect()
        centroids = centroids.copy()
        for row in moved:
            centroids[row.cluster] = [total // row.n for total in row.sums]
    return stored.mapInArrow(_label_task(centroids, pivots), f"vec_id {kind}, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every usable embedding, with the spread of its cluster and of all of them."""
    table = spark.read.parquet(join_path(tables_dir, "embeddings.parquet"))
    found, centroids = centroid_clusters(table)
    found = stage(found, "clusters")
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    inertia = sum(row.cluster_inertia for row in spread)
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    facts = spark.createDataFrame([(row.cluster, row.cluster_inertia, inertia, digests[row.cluster]) for row in spread],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
