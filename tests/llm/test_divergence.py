"""The audit of sources against direct sums over all terms of small made-up documents."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from sigmawatch.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
SCHEMA = "text string, lang string, source string, value int, rank int, other string"


def direct(rows, min_docs, top):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    out = []
    for lang in held:
        terms = [t for t, n in held[lang].items() if n >= min_docs]

        def shares(group):
            size = sum(group[t] for t in terms) + 2 * len(terms)
            return {t: 1 + 10**9 * (group[t] + 2) // size for t in terms}

        def price(p, q):
            return (p - q) ** 2 // (p + q)

        mine = {s: g for (held_by, s), g in counts.items() if held_by == lang}
        share, whole = {s: shares(g) for s, g in mine.items()}, shares(sum(mine.values(), Counter()))
        for s, p in share.items():
            pairs = [(sum(price(p[t], q[t]) for t in terms), o) for o, q in share.items() if o != s]
            marks = [(price(p[t], whole[t]), t) for t in terms if mine[s][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", marks)):
                found.sort(key=lambda item: (-item[0], item[1].encode()))
                kept = found[:top] if part == "term" else found
                out += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(kept, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["the", "The", "été", "naïve", "x", "日本", "don't", "a1b", "ÀB", *("w" + c * 2 for c in "abcdefghij")]
    made = [(" ".join(rng.choices(words[n % 5:], k=rng.randrange(40))), ("en", "fr")[n % 2], f"s{n % 4}") for n in range(120)]
    return made + [(None, None, None), ("", "en", "silent"), ("rare words only", "de", "one"), ("other", "de", "two"),
                   ("the " * 3000, "en", "s0"), made[0], made[0], ("the x", "en", None)]


@pytest.mark.parametrize("piece, block", [(4 << 20, 1 << 16), (64, 2)])
def test_equals_direct_sums(spark, rows, monkeypatch, piece, block):
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", block)
    docs = spark.createDataFrame([(*r, 1, 1, "x") for r in rows], SCHEMA).repartition(5)
    got = divergence.source_divergence(docs, min_docs=4, top_terms=3).collect()
    assert sorted(map(tuple, got)) == direct(rows, 4, 3)
    cut = [w for part in divergence.pieces("Ab cé".encode() * 90) for w in part]
    monkeypatch.setattr(divergence, "PIECE_BYTES", piece)
    assert [w for part in divergence.pieces("Ab cé".encode() * 90) for w in part] == cut


def test_without_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_of_huge_counts(spark):
    total, terms = 5 * 10**17, 10**9
    counts = spark.createDataFrame([(c, total, terms) for c in (0, 1, 10**15, 3 * 10**17 - 7)], "c long, t long, v long")
    got = counts.select("c", divergence.share("c", "t", "v").alias("p")).collect()
    assert all(r.p == 1 + 10**9 * (r.c + 2) // (total + 2 * terms) for r in got)


def test_counts_handed_on_early_add_up(rows, monkeypatch):
    texts, langs, sources = zip(*rows)
    batch = pa.RecordBatch.from_pydict({"text": pa.array([t or "" for t in texts]), "lang": pa.array(langs), "source": pa.array(sources)})

    def total():
        found = defaultdict(lambda: [0, 0])
        for part in divergence.count_terms(iter([batch])):
            for r in part.to_pylist():
                found[r["lang"], r["source"], r["term"]][0] += r["n"]
                found[r["lang"], r["source"], r["term"]][1] += r["docs"]
        return found

    whole = total()
    monkeypatch.setattr(divergence, "HELD_TERMS", 7)
    assert total() == whole
