"""Runs of lines that occurred before, in an earlier document or earlier in the same one.

A text is its sequence of line ids, and all texts together have one suffix array over these ids. Lines
that occur once end every repeated run, so they are left out first, with what is too short between them.
Prefix doubling then ranks the runs of 1, 2, 4, ... lines at all places that are left: a run of twice the
length is ranked by the ranks of its halves. Places that agree on a run of any length agree on the ranks of
two overlapping halves. They are an interval of the suffix array with that common prefix; its earliest
place stays, and the run goes at all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigmawatch.llm import bytetext
from sigmawatch.llm.frames import small_side, stage
from sigmawatch.operators.ordering import running_sums
from sigmawatch.session import join_path

LAST = (1 << 63) - 1
#: A document is known by its id and a hash of its id and text, as ids may repeat.
DOC = ["doc", "hash"]


def _keyed(docs: DataFrame) -> list:
    return [F.coalesce(docs["doc_id"].cast("long"), F.lit(LAST)).alias("doc"), F.xxhash64(docs["doc_id"], docs["text"]).alias("hash")]


def text_lines(block: bytetext.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """ids, word counts, line numbers and owning rows of the lines that have a word."""
    breaks = np.flatnonzero(block.data == 10)
    row_starts = block.bounds[:-1]
    starts = np.concatenate((row_starts, breaks + 1))
    rows = np.concatenate((np.arange(block.rows), np.searchsorted(block.bounds, breaks, "right") - 1))
    order = np.lexsort((starts, rows))
    starts, rows = starts[order], rows[order]
    ends = np.append(starts[1:], 0)
    last = np.append(rows[1:] != rows[:-1], True)
    ends = np.where(last, block.bounds[rows + 1], ends - 1)
    first = np.searchsorted(rows, np.arange(block.rows))
    numbers = np.arange(len(rows)) - first[rows]
    inside = np.concatenate(([False], bytetext.SPACED[block.data]))
    begins = inside[1:] & ~inside[:-1]
    begins[block.bounds[:-1][block.bounds[:-1] < len(begins)]] = inside[1:][
        block.bounds[:-1][block.bounds[:-1] < len(begins)]]
    counted = np.concatenate(([0], np.cumsum(begins)))
    n_words = counted[ends] - counted[starts]
    ids = bytetext.span_hashes(bytetext.prefix_hashes(block.data), starts, ends)
    full = n_words > 0
    return ids[full], n_words[full], numbers[full], rows[full]


def line_table(docs: DataFrame) -> DataFrame:
    """doc, hash, place, number, id and words of every line that has a word.

    ``number`` counts all lines of the text, ``place`` only these.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in bytetext.blocks(batch.column(2)):
                ids, n_words, numbers, rows = text_lines(block)
                places = np.arange(len(rows)) - np.searchsorted(rows, rows)
                at = pa.array(block.first + rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array(places), pa.array(numbers),
                     pa.array(ids.view(np.int64)), pa.array(n_words)], names=[*DOC, "place", "number", "id", "words"])

    return docs.select(*_keyed(docs), "text").mapInArrow(
        run, "doc long, hash long, place long, number long, id long, words long")


def shared_places(lines: DataFrame, min_words: int) -> DataFrame:
    """Lines that occur more than once and lie among enough others, with the shortest runs that have
    ``min_words`` words from them on (``ahead``) and up to them (``back``), or NULL.

    Every longer repeated run is a union of such runs.
    """
    often = lines.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id")
    # Equal rows of the table are one document.
    known = lines.join(often, "id").repartition(*DOC).dropDuplicates([*DOC, "place"])
    stretch = F.col("place") - F.row_number().over(Window.partitionBy(*DOC).orderBy("place"))
    inside = Window.partitionBy(*DOC, "stretch")
    counted = known.withColumn("stretch", stretch).withColumns({
        "upto": F.sum("words").over(inside.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)),
        "total": F.sum("words").over(inside)}).where(F.col("total") >= min_words).withColumn("before", F.col("upto") - F.col("words"))
    ahead = inside.orderBy("before").rangeBetween(0, min_words - 1)
    back = inside.orderBy("upto").rangeBetween(1 - min_words, 0)

    def run(first, last, from_line, to_line):
        return F.struct(first.alias("first"), last.alias("last"), from_line.alias("from_line"), to_line.alias("to_line"))

    return counted.select(
        *DOC, "place", "id",
        F.when(F.max("upto").over(ahead) - F.col("before") >= min_words,
               run(F.col("place"), F.max("place").over(ahead), F.col("number"), F.max("number").over(ahead))).alias("ahead"),
        F.when(F.col("upto") - F.min("before").over(back) >= min_words,
               run(F.min("place").over(back), F.col("place"), F.min("number").over(back), F.col("number"))).alias("back"))


def doubled(ranks: DataFrame, size: int) -> DataFrame:
    """Ranks of the runs of ``2 * size`` lines from those of ``size``: doc, hash, place and rank.

    Runs that occur once are left out, as nothing longer can repeat them. A rank is the number of
    different smaller runs, summed up over ranges of their sorted order.
    """
    second = ranks.select(*DOC, (F.col("place") - size).alias("place"), F.col("rank").alias("second"))
    pairs = stage(ranks.withColumnRenamed("rank", "first").join(second, [*DOC, "place"]), "pairs")
    often = pairs.groupBy("first", "second").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    ranked = running_sums(often, [F.col("first"), F.col("second")], {"rank": F.lit(1)})
    return stage(pairs.join(ranked, ["first", "second"]).select(*DOC, "place", "rank"), "ranks")


def repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """doc, hash and the numbers (from 0) of the lines to delete, for documents that have any.

    A line goes if it lies in a run of lines with at least ``min_words`` words that also begins
    earlier: in a document with a smaller doc_id, or higher up in the same one. Lines without words
    don't interrupt a run; those inside it are listed too. Equal rows count as one document. Different
    texts with one doc_id are in order of their hashes, and a null doc_id counts as the largest.
    """
    places = stage(shared_places(line_table(docs), min_words), "places")
    runs = places.select(*DOC, F.explode(F.array("ahead", "back")).alias("run")).where("run IS NOT NULL").select(
        *DOC, "run.*", (F.col("run.last") - F.col("run.first") + 1).alias("length"))
    longest = runs.agg(F.max("length")).first()[0] or 1
    ranks, size, named = places.select(*DOC, "place", F.col("id").alias("rank")), 1, []
    while True:
        begin = ranks.select(*DOC, F.col("place").alias("first"), F.col("rank").alias("begin"))
        end = ranks.select(*DOC, (F.col("place") + size - 1).alias("last"), F.col("rank").alias("end"))
        named.append(runs.where(f"length >= {size} AND length < {2 * size}").join(begin, [*DOC, "first"]).join(end, [*DOC, "last"]))
        if 2 * size > longest:
            break
        ranks, size = doubled(ranks, size), 2 * size
    found = stage(reduce(DataFrame.unionByName, named).select(
        "length", "begin", "end", F.struct(*DOC, "first").alias("at"), "from_line", "to_line"), "runs")
    interval = ["length", "begin", "end"]
    sources = found.groupBy(*interval).agg(F.min("at").alias("source"), F.max("at").alias("final")).where("source < final")
    later = found.join(sources.drop("final"), interval).where("at > source").select("at.*", "from_line", "to_line")
    # Overlapping runs become one, so that a document's list is no longer than its text.
    order = Window.partitionBy(*DOC).orderBy("from_line", "to_line")
    reached = F.max("to_line").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = later.withColumn("new", F.coalesce(F.col("from_line") > reached, F.lit(True)).cast("int"))
    merged = apart.withColumn("part", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy(*DOC, "part").agg(
        F.min("from_line").alias("a"), F.max("to_line").alias("b"))
    return merged.groupBy(*DOC).agg(F.flatten(F.collect_list(F.sequence("a", "b"))).alias("gone"))


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without repeated lines, and ``n_gone``, how many lines each document lost.

    Lines without words stay. Nulls and texts without repeats stay as they are. Other columns are
    untouched; columns named n_gone are replaced.
    """
    gone = stage(repeated_lines(docs.select("doc_id", "text"), min_words).select(
        F.col("doc").alias("_doc"), F.col("hash").alias("_hash"), F.col("gone").alias("_gone")), "gone")
    size = gone.agg(F.coalesce(F.sum(F.size("_gone")), F.lit(0))).first()[0]
    docs = docs.drop("n_gone")
    doc, text_hash = _keyed(docs)
    marked = docs.join(small_side(gone, size), (doc == F.col("_doc")) & (text_hash == F.col("_hash")), "left")
    marked = marked.withColumn("_lines", F.when(F.col("_gone").isNotNull(), F.split("text", "\n"))).withColumn(
        "_gone", F.filter("_gone", lambda i: F.get("_lines", i.cast("int")).rlike(r"[^\x20\x09-\x0D]")))
    left = F.expr("""array_join(transform(array_except(sequence(0L, size(_lines) - 1L), _gone),
                                          i -> _lines[int(i)]), '\n')""")
    return marked.select(
        *[F.when(F.col("_gone").isNull(), F.col(c)).otherwise(left).alias(c) if c == "text" else F.col(c) for c in docs.columns],
        F.coalesce(F.size("_gone"), F.lit(0)).alias("n_gone"))


def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines that occurred before, and how many lines went."""
    docs = spark.read.parquet(join_path(tables_dir, "documents.parquet"))
    return drop_repeated_lines(docs.select("doc_id", "text"))


def keep_new_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without repeated lines; those of which no word is left go."""
    left = drop_repeated_lines(docs)
    return left.where("n_gone = 0 OR text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'").drop("n_gone")
