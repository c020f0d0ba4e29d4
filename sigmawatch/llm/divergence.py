"""How far the word use of a corpus's sources lies apart, pair by pair and term by term.

Terms are counted by source in one pass. Every two sources of a language are then compared by a
merge of their sorted term lists: the shorter list is looked up in the longer one, so the terms of
both, of either one and of neither are each priced by their own rule. All arithmetic is on integers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from sigmawatch.llm.frames import stage
from sigmawatch.session import join_path

#: Shares are counted in units of one in so many.
UNIT = 1_000_000_000
#: Terms of one stretch of ids are merged at a time, so a task holds two lists of this length at most.
TERMS_PER_BLOCK = 1 << 16
#: A long text is cut at a space into pieces of about this many bytes.
PIECE_BYTES = 4 << 20
#: Counts of so many different terms are kept in a task before they are handed on.
HELD_TERMS = 400_000

#: Terms are made of ASCII letters, folded to lower case, and of all bytes beyond ASCII.
FOLDED = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))

PAIR = ["lang", "source", "other"]
COUNTS = "lang string, source string, term string, n long, docs long"


def pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded size."""
    text = text.translate(FOLDED)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _handed_on(groups: dict) -> pa.RecordBatch:
    langs, sources, terms, counts, docs = [], [], [], [], []
    for (lang, source), (n, d) in groups.items():
        # The row without a term tells that the group exists.
        langs += [lang] * (len(n) + 1)
        sources += [source] * (len(n) + 1)
        terms += [None, *n]
        counts += [0, *n.values()]
        docs += [0, *map(d.__getitem__, n)]
    return pa.RecordBatch.from_pydict({
        "lang": pa.array(langs, pa.string()), "source": pa.array(sources, pa.string()),
        "term": pa.array(terms, pa.binary()).cast(pa.string()), "n": pa.array(counts, pa.int64()),
        "docs": pa.array(docs, pa.int64())})


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term by language and source, and the documents that hold it."""
    groups: dict = defaultdict(lambda: (Counter(), Counter()))
    held = 0
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
            counts, docs = groups[lang, source]
            held -= len(counts)
            seen: set[bytes] = set()
            for terms in pieces(text.as_py()):
                counts.update(terms)
                seen.update(terms)
            docs.update(seen)
            held += len(counts)
            if held > HELD_TERMS:
                yield _handed_on(groups)
                groups.clear()
                held = 0
    if groups:
        yield _handed_on(groups)


def share(count: str, total: str, n_terms: str) -> Column:
    """A term's share of its group in units, each count raised by 2 so that none is 0."""
    return F.expr(f"1 + (CAST({UNIT} AS DECIMAL(10, 0)) * CAST({count} + 2 AS DECIMAL(20, 0))) "
                  f"DIV CAST({total} + 2 * {n_terms} AS DECIMAL(20, 0))")


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def merge(one: tuple, other: tuple) -> tuple[int, int]:
    """The price of all terms that either list holds, and how many those are.

    A list is (term ids, the terms' shares, the share of a term that its source never uses); ids
    ascend and occur once.
    """
    if len(one[0]) > len(other[0]):
        one, other = other, one
    (ids, near, no_near), (far_ids, far, no_far) = one, other
    place = np.searchsorted(far_ids, ids)
    both = np.zeros(len(ids), bool)
    inside = place < len(far_ids)
    both[inside] = far_ids[place[inside]] == ids[inside]
    alone = np.ones(len(far_ids), bool)
    alone[place[both]] = False
    value = price(near[both], far[place[both]]).sum() + price(near[~both], no_far).sum() + price(no_near, far[alone]).sum()
    return int(value), int(len(ids) + alone.sum())


def merge_pair(left: pa.Table, right: pa.Table) -> pa.Table:
    """One block of the term lists of two sources; a source without terms there has no row."""
    row = (left if left.num_rows else right).select([*PAIR, "unused", "other_unused"]).slice(0, 1).to_pylist()[0]

    def terms(side: pa.Table, unused: str) -> tuple:
        lists = [side[c].combine_chunks().flatten().to_numpy() for c in ("ids", "shares")]
        return (*lists, row[unused])

    value, met = merge(terms(left, "unused"), terms(right, "other_unused"))
    return pa.table({**{c: [row[c]] for c in PAIR}, "value": pa.array([value], pa.int64()), "met": pa.array([met], pa.int64())})


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10, *, lang: str = "lang",
                      source: str = "source", text: str = "text") -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    A language keeps the terms found in at least ``min_docs`` of its documents. With p and q a
    term's shares in two groups, (p - q)^2 / (p + q) is its part of their distance. Returns lang,
    source, part, item, value and rank: in part 'pair' the distance to each other source, farthest
    first; in part 'term' the ``top_terms`` that the source uses most beyond its language as a whole.

    A null language, source or text counts as ''. Groups without kept terms still have their
    pairs, at distance 0 if the language keeps none. Repeated rows are documents of their own. Other
    columns are ignored, and without documents there are no rows.
    """
    filled = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name)
                           for name, c in (("lang", lang), ("source", source), ("text", text))])
    counted = stage(filled.mapInArrow(count_terms, COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    kept = stage(counted.where("term IS NOT NULL").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= min_docs)
        .select("lang", "term", "lang_n", F.monotonically_increasing_id().alias("id")), "kept-terms")
    used = stage(counted.join(kept, ["lang", "term"]).select("lang", "source", "term", "id", "n", "lang_n"), "used-terms")

    languages = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stage(counted.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left")
                   .join(languages, "lang", "left").na.fill(0), "term-groups")

    priced = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "id", share("n", "total", "n_terms").alias("p"),
        share("lang_n", "lang_total", "n_terms").alias("q"))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    terms = priced.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                          F.expr("(p - q) * (p - q) DIV (p + q)").alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)

    blocks = priced.groupBy("lang", "source", F.expr(f"id DIV {TERMS_PER_BLOCK}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("id", "p"))).alias("list")).select(
        "lang", "source", "block", F.col("list.id").alias("ids"), F.col("list.p").alias("shares"))
    blocks = stage(blocks, "term-lists")
    # A language without kept terms has nothing to share.
    unused = groups.withColumn("unused", F.when(F.col("n_terms") > 0, share("0", "total", "n_terms")))
    others = unused.select("lang", F.col("source").alias("other"), F.col("unused").alias("other_unused"))
    pairs = unused.select("lang", "source", "n_terms", "unused").join(others, "lang").where(F.col("source") < F.col("other"))
    pairs = stage(pairs, "source-pairs")

    def lists_of(side: str) -> GroupedData:
        listed = pairs.join(blocks.withColumnRenamed("source", side), ["lang", side])
        named = [F.col(c).alias(c) for c in (*PAIR, "block", "unused", "other_unused", "ids", "shares")]
        return listed.select(*named).groupBy(*PAIR, "block")

    merged = lists_of("source").cogroup(lists_of("other")).applyInArrow(
        merge_pair, "lang string, source string, other string, value long, met long")
    merged = merged.groupBy(*PAIR).agg(F.sum("value").alias("value"), F.sum("met").alias("met"))
    # Terms that neither source uses all have the same price.
    neither = F.expr("(n_terms - met) * ((unused - other_unused) * (unused - other_unused) DIV (unused + other_unused))")
    apart = pairs.join(merged, PAIR, "left").na.fill(0, ["value", "met"]).withColumn(
        "value", F.col("value") + F.coalesce(neither, F.lit(0)))
    both = apart.select("lang", F.explode(F.array(F.struct("source", F.col("other").alias("item")),
                                                  F.struct(F.col("other").alias("source"), F.col("source").alias("item"))
                                                  )).alias("way"), "value")
    distances = both.select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "value").withColumn(
        "rank", F.row_number().over(best))
    return distances.unionByName(terms)


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between all sources of each language, and the terms that mark each source."""
    return source_divergence(spark.read.parquet(join_path(tables_dir, "documents.parquet")))
