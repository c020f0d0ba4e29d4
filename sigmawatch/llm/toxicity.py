"""Toxicity of texts by two Kneser-Ney word models, one of toxic and one of ordinary documents.

A document's raw score is the mean over its words, each given the word before it, of how far the
log-likelihood ratio clearly exceeds the text's usual one: a language or topic that one class
happens to hold more of shifts all words of a text alike, and says nothing about toxicity.
Word pairs that a model has rarely seen fall back to the word's continuation counts, and rare words
to the counts that both models share, where the ratio is even. A logistic curve, fitted to
labelled documents that the models haven't counted, turns the raw score into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmawatch.llm import bytetext
from sigmawatch.llm.frames import stage
from sigmawatch.session import join_path

#: Labelled documents of each class that a model is fitted to, at most: those with the least id hashes.
SAMPLE_DOCS = 8000
#: Words, and word pairs, that a model knows by itself, at most; the most frequent ones.
MODEL_ENTRIES = 200_000
#: Rarer words and pairs are left to the shared counts.
LEAST_COUNT = 4
DISCOUNT = 0.75
SHARED = 2.0
#: A word speaks for toxicity by what its ratio has beyond the text's median and this.
CLEAR = 1.0
#: Labelled documents that fit the curve rather than the counts: one in so many.
CURVE_SHARE = 4


def _pairs(block: bytetext.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's hash, that of the word before it in its text (or 0), and its row."""
    found = bytetext.words(block, bytetext.PLAIN)
    before = np.concatenate((np.zeros(min(1, len(found.hashes)), np.uint64), found.hashes[:-1]))
    starts = found.bounds[:-1][np.diff(found.bounds) > 0]
    before[starts] = 0
    return before, found.hashes, np.repeat(np.arange(block.rows), np.diff(found.bounds))


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return bytetext.mix(before * np.uint64(3) + word)


def pair_counts(labelled: DataFrame) -> DataFrame:
    """toxic, before, word and n for every word pair of the labelled texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.asarray(batch.column(0))
            for block in bytetext.blocks(batch.column(1)):
                before, word, rows = _pairs(block)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(labels[block.first + rows]), pa.array(before.view(np.int64)),
                     pa.array(word.view(np.int64))], names=["toxic", "before", "word"])

    return labelled.select(F.col("toxic").cast("int"), "text").mapInArrow(
        run, "toxic int, before long, word long").groupBy("toxic", "before", "word").agg(F.count("*").alias("n"))


def _by_class(counts: DataFrame, keys: list[str], **sums) -> pd.DataFrame:
    """The most frequent entries with one column for each class and sum; bounded, so driver-sized."""
    columns = [F.sum(F.when(F.col("toxic") == c, value).otherwise(0)).alias(f"{name}{c}")
               for name, value in sums.items() for c in (0, 1)]
    return (counts.groupBy(*keys).agg(F.sum("n").alias("n"), *columns).where(F.col("n") >= LEAST_COUNT)
            .orderBy(F.desc("n"), *keys).limit(MODEL_ENTRIES).toPandas())


@dataclass
class Model:
    """Log-likelihood ratios by sorted hashes: of words alone and of word pairs."""

    words: np.ndarray
    alone: np.ndarray
    pairs: np.ndarray
    together: np.ndarray
    slope: float = 1.0
    middle: float = 0.0

    def raw(self, block: bytetext.Block) -> np.ndarray:
        """Mean clear excess of each row's word ratios over their median; 0 without words."""
        before, word, rows = _pairs(block)
        ratio = _looked_up(self.words, self.alone, word)
        keys = _pair_keys(before, word)
        place = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        ratio = np.where(self.pairs[place] == keys, self.together[place], ratio)
        counts = np.bincount(rows, minlength=block.rows)
        middle = np.cumsum(counts) - counts + counts // 2
        ranked = np.append(ratio[np.lexsort((ratio, rows))], 0.0)
        excess = np.clip(ratio - ranked[middle][rows] - CLEAR, 0, None)
        return np.bincount(rows, excess, block.rows) / np.maximum(counts, 1)

    def score(self, raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (raw - self.middle), -50, 50)))


def _looked_up(keys: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    place = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[place] == asked, values[place], 0.0)


def _sorted(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Arrays in order of the keys, with an entry that no text hits so that none is empty."""
    keys = np.append(keys, np.uint64(1))
    order = np.argsort(keys)
    return keys[order], np.append(values, 0.0)[order]


def count_model(counts: DataFrame) -> Model:
    """Kneser-Ney ratios from word-pair counts of both classes.

    A word alone counts by the different words that it follows. ``SHARED`` counts go to both models
    in proportion to their sizes (of a pair: to what its word alone lets expect), so they tell the
    models apart only where these have seen more than that.
    """
    counts = stage(counts, "pair-counts")
    one = F.lit(1)
    word = _by_class(counts, ["word"], kinds=one).set_index("word")
    history = _by_class(counts, ["before"], total=F.col("n")).set_index("before")
    pair = _by_class(counts, ["before", "word"], n=F.col("n"))
    kinds = {row["toxic"]: row["count"] for row in counts.groupBy("toxic").count().collect()}
    size = np.array([kinds.get(c, 0) + 1.0 for c in (0, 1)])
    alone = _ratio(word[["kinds0", "kinds1"]].to_numpy(), np.tile(size / size.sum(), (len(word), 1)), size)

    pair = pair[pair.word.isin(word.index) & pair.before.isin(history.index)]
    total = history.loc[pair.before, ["total0", "total1"]].to_numpy() + 1.0
    expected = total * np.exp(np.column_stack((np.zeros(len(pair)), pd.Series(alone, word.index).loc[pair.word])))
    together = _ratio(pair[["n0", "n1"]].to_numpy(), expected / expected.sum(1, keepdims=True), total)
    keys = _pair_keys(*(pair[c].to_numpy(np.int64).view(np.uint64) for c in ("before", "word")))
    return Model(*_sorted(word.index.to_numpy(np.int64).view(np.uint64), alone), *_sorted(keys, together))


def _ratio(seen: np.ndarray, expected: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of class 1 against class 0 from discounted and shared counts."""
    chance = ((seen - DISCOUNT).clip(min=0) + SHARED * expected) / total
    return np.log(chance[:, 1] / chance[:, 0])


def fit_curve(model: Model, raw: np.ndarray, toxic: np.ndarray) -> None:
    """Set the curve that makes the labels likeliest, both classes counting alike.

    Without both classes there is none; then a text without clear words scores below 0.5.
    """
    if not 0 < toxic.sum() < len(toxic):
        model.middle = CLEAR
        return
    weight = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    spread = raw.std() or 1.0
    x = np.column_stack(((raw - raw.mean()) / spread, np.ones(len(raw))))
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        slope = x.T @ (weight * (toxic - p)) - 0.1 * w
        w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    if w[0] > 0:
        model.slope, model.middle = w[0] / spread, raw.mean() - w[1] * spread / w[0]


def _scored(docs: DataFrame, model: Model, column: str, curve: bool) -> DataFrame:
    kept = [c for c in docs.columns if c not in ("text", column)]
    schema = docs.select(*kept).schema.add(column, "double")
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [held.value.raw(b) for b in bytetext.blocks(batch.column(batch.schema.get_field_index("text")))]
            raw = np.concatenate(parts) if parts else np.zeros(0)
            columns = {c: batch.column(batch.schema.get_field_index(c)) for c in kept}
            yield pa.RecordBatch.from_pydict(columns | {column: pa.array(held.value.score(raw) if curve else raw)})

    return docs.mapInArrow(run, schema)


def even_sample(labelled: DataFrame, by: str) -> DataFrame:
    """Equally many rows of both classes, at most SAMPLE_DOCS of each, in order of a hash of ``by``.

    Counts of different word pairs grow more slowly than texts do, so models of unequal amounts of
    text would tell frequent words apart that are used alike.
    """
    sizes = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    size = min(SAMPLE_DOCS, sizes.get(0, 0), sizes.get(1, 0))
    return labelled.where("toxic = 0").orderBy(F.xxhash64(by), by).limit(size).unionByName(
        labelled.where("toxic = 1").orderBy(F.xxhash64(by), by).limit(size))


def fit(labelled: DataFrame) -> Model:
    """A model of labelled documents (text, toxic as 0 or 1), of which it takes a bounded sample.

    Without examples of both classes every text gets the same score, below 0.5. Rows without a label are left out.
    """
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic"))
    sample = stage(even_sample(stage(rows, "labelled"), "text"), "sample")
    for_curve = F.coalesce(F.pmod(F.xxhash64("text"), F.lit(CURVE_SHARE)) == 0, F.lit(True))
    model = count_model(pair_counts(sample.where(~for_curve)))
    seen = _scored(sample.where(for_curve).select("text", "toxic"), model, "raw", curve=False).toPandas()
    fit_curve(model, seen.raw.to_numpy(), seen.toxic.to_numpy())
    return model


def toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) in place of the text; a text without words gets the score of
    even odds between the models."""
    return _scored(docs, model, "score", curve=True)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model of the labelled ones; a fifth of all is held out."""
    docs = spark.read.parquet(join_path(tables_dir, "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(join_path(tables_dir, "labels.parquet")).select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    chosen = even_sample(labels.where(~held_out).distinct(), "doc_id")
    model = fit(docs.join(F.broadcast(chosen), "doc_id"))
    return toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
