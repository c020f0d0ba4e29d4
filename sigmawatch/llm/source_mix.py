"""Mixing the sources of a corpus to target weights, down to the word.

Each source's documents are put in a random order that depends on their ids alone. The running
number of words in that order tells where a source's budget ends: documents before the cut are
taken whole, the one on it in part, and a source that is smaller than its budget starts again from
the first document. All work is done by built-in functions, and no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmawatch.llm.frames import small_side, stage
from sigmawatch.operators.ordering import running_sums
from sigmawatch.session import join_path

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words; each is first cut down to one letter, so that no list of words is made."""
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), WORD, "w")
    return F.length(F.translate(marks, " \t\n\x0b\x0c\r", "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """``source``, ``source_size``, ``before`` (words of the sources ahead of it) and ``target``.

    Sources share the total by weight. One whose share exceeds ``max_epochs`` times its size stops
    there, and the rest goes to the others by weight. In the order of size to weight, such sources
    come first: the running sums up to a source tell what would be left for it and those after it.
    """
    totals = stage(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    in_order = running_sums(totals, [F.col("source").asc_nulls_last()], {"place": F.lit(1), "before": F.col("source_size")})
    weighed = in_order.withColumns({
        "weight": F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("place") % len(weights) + 1).cast("int")),
        "most": F.col("source_size") * max_epochs}).drop("place")
    filled = stage(running_sums(
        weighed, [F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()],
        {"full_weight": F.col("weight"), "full_words": F.col("most")}), "filled")
    words, weight = filled.agg(F.sum("source_size"), F.sum("weight")).first()
    words, weight = words or 0, weight or 0

    def share(rest_words: Column, rest_weight: Column) -> Column:
        return rest_words * F.col("weight") / rest_weight

    full = F.col("most") < share(F.lit(words) - F.col("full_words"), F.lit(weight) - F.col("full_weight"))
    used_words, used_weight = filled.where(full).agg(F.sum("most"), F.sum("weight")).first()
    others = share(F.lit(float(words - (used_words or 0))), F.lit(weight - (used_weight or 0)))
    return filled.select("source", "source_size", "before",
                         F.when(full, F.col("most").cast("double")).otherwise(others).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 11, *,
                doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """How many words of each document a mix of the same total size takes.

    ``weights`` go to the sources in code point order, again from the first after the last; a null
    source comes last. Returns, under these names whatever the input's are, doc_id, source, size
    (words), source_size, target (words wanted of the source), start (words of the source ahead of
    the document in the random order) and taken (words, repeats counted).

    A null or empty text has no words and nothing is taken from it; a null id is an id like any
    other. Repeated rows count as documents of their own. Other columns are ignored, and without
    documents there are no rows.
    """
    if max_epochs < 1 or not weights or min(weights) <= 0:
        raise ValueError("weights must be positive and max_epochs at least 1")
    sizes = stage(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                              word_count(text).alias("size")), "sizes")
    targets = stage(source_targets(sizes, weights, max_epochs), "targets")
    keyed = sizes.withColumn("key", F.xxhash64(F.lit(seed), "doc_id"))
    order = [F.col("source").asc_nulls_last(), F.col("key"), F.col("doc_id"), F.col("size")]
    placed = running_sums(keyed, order, {"reached": F.col("size")})
    budgets = targets.select(F.col("source").alias("of"), "source_size", "before", "target",
                             F.round("target").cast("long").alias("budget"))
    joined = placed.join(small_side(budgets, targets.count()), F.col("source").eqNullSafe(F.col("of")))
    start = F.col("reached") - F.col("before")
    epochs = F.when(F.col("source_size") > 0, F.expr("budget DIV source_size")).otherwise(0)
    last = F.col("budget") - epochs * F.col("source_size") - start
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", last))
    return joined.select("doc_id", "source", "size", "source_size", "target", start.alias("start"),
                         taken.cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all documents by source weights 1, 2, 3 takes of each."""
    docs = spark.read.parquet(join_path(tables_dir, "documents.parquet"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "start")
