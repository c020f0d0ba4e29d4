"""Source mixing: targets against a step-by-step sharing, and what is taken against the targets."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from sigmawatch.llm import source_mix

SCHEMA = "doc_id long, text string, source string, budget string, size string, key int"


def shared(sizes, weights, epochs):
    """Share by weight; stop sources at their limit and share the excess again, until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_ = {}, set(order)
    while open_:
        rest = sum(sizes.values()) - sum(target.values())
        share = {s: Fraction(rest * weight[s], sum(weight[o] for o in open_)) for s in open_}
        over = {s for s in open_ if share[s] > epochs * sizes[s]}
        target |= {s: epochs * sizes[s] for s in over} if over else share
        open_ = open_ - over if over else set()
    return target


@pytest.fixture(scope="module")
def rows():
    made = [(i, "w " * (i % 7 + 1), f"s{i % 5}", "x", "y", 1) for i in range(120)]
    made += [(1000 + i, "a\tb\nc\x0bd é é " * 40, "big", None, None, None) for i in range(90)]
    made += [(2000, "one two", "tiny", None, None, None), (2001, None, "tiny", None, None, None),
             (2002, "", "empty", None, None, None), (2003, "x y z", None, None, None, None),
             (None, "x y z", None, None, None, None), (2003, "x y z", None, None, None, None)]
    return made


@pytest.mark.parametrize("weights, epochs", [((1, 2, 3), 3), ((5,), 1), ((1, 1000), 2)])
def test_targets_and_taken_words(spark, rows, weights, epochs):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = source_mix.mix_sources(docs, weights, epochs).collect()
    words = Counter()
    for row in rows:
        words[row[2]] += len((row[1] or "").replace(" ", "_").split())
    want = shared(words, weights, epochs)
    assert len(got) == len(rows)
    taken = Counter()
    for r in got:
        assert r.source_size == words[r.source] and r.target == pytest.approx(float(want[r.source]))
        assert 0 <= r.taken <= epochs * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in words)


def test_reruns_agree_and_sources_are_cut_once(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    first = sorted(map(str, source_mix.mix_sources(docs).collect()))
    assert first == sorted(map(str, source_mix.mix_sources(docs.repartition(9)).collect()))
    part = source_mix.mix_sources(docs).where((F.col("size") > 0) & (F.col("taken") % F.greatest("size", F.lit(1)) != 0))
    assert part.groupBy("source").count().where("count > 1").count() == 0


def test_without_documents(spark):
    assert source_mix.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        source_mix.mix_sources(spark.createDataFrame([], SCHEMA), max_epochs=0)
