"""Secrets in texts: known forms, and strings that look random rather than named.

Besides the known forms, a long string counts as a secret if a character Markov model of random
strings explains it better than one of ordinary identifiers, by the mean log-likelihood ratio of its
character pairs. Both models are counted from labelled samples. All work is done by built-in
functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmawatch.session import join_path

#: Kinds in the order in which spans with equal starts are listed, each with its pattern, the group
#: whose length counts, the least length, and a cheap condition that every text with a match meets.
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
     "(contains({0}, ':') OR contains({0}, '='))"),
    ("access", r"(AKIA[A-Z0-9]+)", 1, 20, "contains({0}, 'AKIA')"),
    ("hex", r"([0-9a-f]{24,})", 1, 24, "true"),
)
#: Strings that the models judge.
CANDIDATE = r"([A-Za-z0-9+/_=-]{20,})"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
SIZE = len(ALPHABET) + 1
#: The models are counted from at most so many documents, those with the smallest id hashes.
SAMPLE_DOCS = 4000
#: Weight of a character's own share in the chances after another, in pairs.
LEAN = 20
#: Least mean log-likelihood ratio, in nats a character pair.
LEAST_RATIO = 0.5


def found(text: str, pattern: str, group: int, least: int, kind: int, guard: str = "true") -> Column:
    """(start, kind, end, value) of each match in code points, in order, end exclusive. Matches are
    leftmost and don't overlap; those whose group is shorter than ``least`` are dropped."""
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return F.expr(f"""
        CASE WHEN {guard.format(text)} AND {text} RLIKE '{quoted}' THEN aggregate(
            arrays_zip(split({text}, '{quoted}', -1), regexp_extract_all({text}, '{quoted}', 0),
                       regexp_extract_all({text}, '{quoted}', {group})),
            struct(0 AS at, CAST(array() AS array<struct<start:int,kind:int,end:int,value:string>>) AS spans),
            (s, m) -> struct(
                s.at + length(m.`0`) + coalesce(length(m.`1`), 0) AS at,
                CASE WHEN length(m.`2`) >= {least} THEN array_append(s.spans, struct(
                    s.at + length(m.`0`) AS start, {kind} AS kind,
                    s.at + length(m.`0`) + length(m.`1`) AS end, m.`2` AS value))
                ELSE s.spans END AS spans),
            s -> s.spans)
        ELSE CAST(array() AS array<struct<start:int,kind:int,end:int,value:string>>) END""")


def known(text: str) -> Column:
    """Spans of the known forms by start and kind."""
    return F.array_sort(F.concat(*[found(text, p, g, n, i, guard) for i, (_, p, g, n, guard) in enumerate(KINDS)]))


def pair_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of random against ordinary for every pair of character classes.

    ``samples`` has text and random (boolean). Only counts come to the driver, at most two for
    each of the SIZE * SIZE pairs.
    """
    place = f"locate(substr(text, i + %d, 1), '{ALPHABET}')"
    pairs = samples.where("length(text) > 1").select("random", F.explode(F.expr(
        f"transform(sequence(1, length(text) - 1), i -> {place % 0} * {SIZE} + {place % 1})")).alias("pair"))
    counts = {True: [0] * SIZE**2, False: [0] * SIZE**2}
    for row in pairs.where("random IS NOT NULL").groupBy("random", "pair").count().collect():
        counts[row["random"]][row["pair"]] += row["count"]
    chances = {kind: _chances(found) for kind, found in counts.items()}
    return [math.log(r / p) for r, p in zip(chances[True], chances[False])]


def _chances(pairs: list[int]) -> list[float]:
    """The chance of every character after every other; rare ones lean on the character's own share."""
    alone = [sum(pairs[b::SIZE]) + 0.5 for b in range(SIZE)]
    out = []
    for a in range(SIZE):
        row = pairs[a * SIZE : (a + 1) * SIZE]
        out += [(n + LEAN * s / sum(alone)) / (sum(row) + LEAN) for n, s in zip(row, alone)]
    return out


def samples_from(docs: DataFrame, limit: int = SAMPLE_DOCS) -> DataFrame:
    """Labelled samples: values of the known forms that mix letters and digits are random, words of
    letters are ordinary, by themselves and put together with others and numbers as in names of
    files and functions, and so are characters in a row as in rulers."""
    ids = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.join(F.broadcast(ids), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"))
    random = texts.select(F.explode(F.transform(known("text"), lambda s: s["value"])).alias("text")).where(
        "text RLIKE '[0-9]' AND text RLIKE '[A-Za-z]'")
    words = texts.select(F.explode(F.regexp_extract_all(
        "text", F.lit(r"\b([A-Za-z]+(?:[_-][A-Za-z]+)*)\b"), F.lit(1))).alias("word"))
    number = F.expr("pmod(xxhash64(word), CASE WHEN length(word) % 2 = 0 THEN 10 ELSE 10000000000 END)")
    named = F.concat("word", F.initcap("word"), F.lit("_"), number, F.lit("_"), "word", F.lit("_v"), number % 10)
    ruler = F.concat(F.repeat(F.substring("word", 1, 1), F.lit(3)), F.lit("---"))
    plain = words.select(F.explode(F.array("word", named, ruler)).alias("text"))
    return random.withColumn("random", F.lit(True)).unionByName(plain.withColumn("random", F.lit(False)))


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` with ``secrets``: start, kind, end and value of every span, by start and kind.

    Kind counts the known forms from 0; the next number stands for random-looking strings, which
    don't overlap a known form; rulers and numbers, without a letter, are none. Null and empty texts have none. A column of that name is replaced.
    """
    table = "array(" + ",".join(f"{r:.4f}D" for r in ratios) + ")"
    out = docs.drop("secrets").withColumn("_text", F.coalesce("text", F.lit("")))
    out = out.withColumns({"_known": known("_text"), "_maybe": found("_text", CANDIDATE, 1, 1, len(KINDS))})
    place = f"locate(substr(m.value, i + %d, 1), '{ALPHABET}')"
    return out.withColumn("secrets", F.expr(f"""
        array_sort(concat(_known, filter(_maybe, m ->
            m.value RLIKE '[A-Za-z]' AND NOT exists(_known, k -> k.start < m.end AND m.start < k.end)
            AND aggregate(sequence(1, length(m.value) - 1), 0D,
                          (s, i) -> s + {table}[{place % 0} * {SIZE} + {place % 1}])
                >= {LEAST_RATIO} * (length(m.value) - 1))))""")).drop("_text", "_known", "_maybe")


def _listed(spans: str) -> str:
    names = ", ".join(f"'{name}'" for name, *_ in (*KINDS, ("random",)))
    return f"array_join(transform({spans}, s -> concat_ws(':', array({names})[s.kind], s.start, s.end)), ',')"


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, their digest, and all spans."""
    docs = spark.read.parquet(join_path(tables_dir, "documents.parquet")).select("doc_id", "text")
    rows = find_secrets(docs, pair_ratios(samples_from(docs)))
    counts = [F.expr(f"CAST(size(filter(secrets, s -> s.kind = {i})) AS LONG)").alias(f"n_{name}")
              for i, (name, *_) in enumerate(KINDS)]
    base = _listed(f"filter(secrets, s -> s.kind < {len(KINDS)})")
    return rows.select("doc_id", *counts, F.sha2(F.expr(base), 256).alias("base_sha256"),
                       F.expr(_listed("secrets")).alias("spans"))
