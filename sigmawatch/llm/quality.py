"""Quality rules whose outcomes are stored as bits and judged by versioned policies.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per
failed rule, so a changed policy, or the question what a single rule costs, needs no second look at
the texts: both are bitwise operations on the ledger. All work is done by built-in functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmawatch.session import join_path

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"


class Rule(NamedTuple):
    """A document fails the rule where ``fails`` is true; the rule's place in RULES is its bit."""

    name: str
    fails: str


#: Append only: stored ledgers refer to a rule by its place.
RULES = (
    Rule("too_few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbol_heavy", "10 * n_symbols > word_chars"),
    Rule("repeated_lines", "n_lines >= 4 AND 100 * n_dup_lines > 30 * n_lines"),
    Rule("short_mean_word", "word_chars < 2 * n_words"),
    Rule("long_mean_word", "word_chars > 20 * n_words"),
)


class Policy(NamedTuple):
    """Rules whose failure rejects a document by itself, by name."""

    version: str
    rejecting: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << i for i, rule in enumerate(RULES) if rule.name in self.rejecting)


BASE_POLICY = Policy("base", ("too_few_words", "repeated_phrases"))
DEFAULT_POLICY = Policy("2", tuple(rule.name for rule in RULES))

#: Low bits of a packed window that hold its place; longer texts take the other way.
PLACE_BITS = 20
LOW = (1 << PLACE_BITS) - 1


def _repeat_words() -> Column:
    """Words that lie in a three-word window found at least twice in the text.

    ``_hashes`` has a hash of each word. Window hashes are packed with their places and sorted in
    ``_packed``, so equal windows become neighbours, listed in ``_pairs``. Where packing would
    confuse two windows, repeated windows are looked up one by one instead.
    """
    def at(j: str) -> str:
        return f"int({j} & {LOW}L)"

    def same(k: int) -> str:
        return f"get(_hashes, {at('p.a')} + {k}) = get(_hashes, {at('p.b')} + {k})"

    return F.expr(f"""
        CASE WHEN size(_hashes) <= {LOW} AND forall(_pairs, p -> {same(0)} AND {same(1)} AND {same(2)})
        THEN CAST(size(array_distinct(flatten(transform(_pairs, p -> array(
                 {at('p.a')}, {at('p.a')} + 1, {at('p.a')} + 2,
                 {at('p.b')}, {at('p.b')} + 1, {at('p.b')} + 2))))) AS LONG)
        ELSE aggregate(
                 array(transform(slice(_hashes, 1, size(_hashes) - 2),
                       (h, i) -> xxhash64(h, get(_hashes, i + 1), get(_hashes, i + 2)))),
                 0L, (_, windows) -> aggregate(
                     array(sort_array(windows)), 0L, (__, ranked) -> aggregate(
                         array(array_distinct(filter(ranked, (h, j) -> h = get(ranked, j + 1)))),
                         0L, (___, again) -> CAST(size(array_distinct(flatten(transform(
                             filter(sequence(0, size(windows) - 1), i -> array_contains(again, windows[i])),
                             i -> array(i, i + 1, i + 2))))) AS LONG))))
        END""")


def measurements(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words in
    place of the text. A null or empty text measures 0 everywhere."""
    kept = [c for c in docs.columns if c != text]
    out = docs.select(*kept, F.coalesce(text, F.lit("")).alias("_text"))
    out = out.select(
        *kept,
        F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)).alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD)).alias("_lines"),
        F.regexp_count("_text", F.lit(SYMBOL)).cast("long").alias("n_symbols"))
    out = out.select(
        *kept,
        F.transform("_words", lambda word: F.xxhash64(word)).alias("_hashes"),
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"))
    out = out.withColumn("_packed", F.expr(f"""
        CASE WHEN size(_hashes) < 4 THEN array() ELSE sort_array(transform(
            slice(_hashes, 1, size(_hashes) - 2),
            (h, i) -> xxhash64(h, get(_hashes, i + 1), get(_hashes, i + 2)) & ~{LOW}L | i)) END"""))
    out = out.withColumn("_pairs", F.expr(f"""
        transform(filter(sequence(0, size(_packed)), j -> (get(_packed, j) ^ get(_packed, j + 1)) BETWEEN 0 AND {LOW}),
                  j -> struct(_packed[j] AS a, _packed[j + 1] AS b))"""))
    return out.withColumn("n_repeat_words", _repeat_words()).drop("_words", "_hashes", "_packed", "_pairs")


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measurements of each document and ``failed``, the bits of the rules that it fails.

    Other columns of ``docs`` stay, the text apart; a column named as a measurement is replaced.
    """
    made = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "failed")
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")))
    return measurements(docs.drop(*made), text).withColumn("failed", bits)


def accepts(policy: Policy, failed: str = "failed") -> Column:
    """Whether the policy keeps a ledger row."""
    return F.col(failed).bitwiseAND(F.lit(policy.mask)) == 0


def ablations(rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """For each rule of the policy: documents failing it, and those that only it rejects.

    The ledger is first counted by its bits, of which there are at most 2 ** len(RULES) values.
    """
    counts = rows.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, r in enumerate(RULES) if policy.mask >> i & 1])
    each = counts.select("bits", "count", F.explode(rules).alias("r"))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("n_only"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and the default policy's verdict for every document."""
    docs = spark.read.parquet(join_path(tables_dir, "documents.parquet")).select("doc_id", "text")
    rows = ledger(docs)
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~accepts(BASE_POLICY)).alias("base_failed"), accepts(DEFAULT_POLICY).alias("kept"),
        "n_lines", "failed")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the default policy, with their columns as they are."""
    judged = ledger(docs.select("text", F.struct("*").alias("_row")))
    # A filter would be pushed below the measurements, each copied wherever another one uses it.
    kept = judged.select(F.explode(F.when(accepts(DEFAULT_POLICY), F.array("_row"))).alias("_row"))
    return kept.select("_row.*")
