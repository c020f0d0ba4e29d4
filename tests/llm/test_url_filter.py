"""Filed patterns against running every pattern on every URL; all URLs are made up."""

import random
import re

import pytest

from sigmawatch.llm import url_filter

PIECES = ["ads", "ad", "server", "click", "bait", "x", "news", "casino", "42", "é"]


def test_ten_thousand_patterns_equal_trying_all(spark):
    rng = random.Random(9)
    urls = {"http://" + ".".join(rng.choices(PIECES, k=3)) + rng.choice("/?#-") + rng.choice(["-", "/", ""]).join(
        rng.choices(PIECES, k=4)) for _ in range(250)} | {"HTTP://ADS.X/NEWS", "ads", "", "http://ads"}
    patterns = {rng.choice(["//", "^", "*^", "/"]) + "".join(
        rng.choice(PIECES) + rng.choice("-./^*") for _ in range(rng.randint(1, 4))) for _ in range(40_000)}
    patterns = [p for p in sorted(patterns) if url_filter.pattern_tokens(p)][:10_000]
    assert len(patterns) == 10_000
    rare = [p for p in patterns if len(p) > 14]
    for tried in (patterns, rare):
        got = url_filter.matched_urls(spark.createDataFrame([(u,) for u in urls], "url string"), tried).collect()
        together = [re.compile(url_filter.pattern_regex(p)) for p in tried]
        want = {u for u in urls if any(r.search(u.lower()) for r in together)}
        assert sorted(r.url for r in got) == sorted(want)


def test_default_patterns(spark):
    want = {"http://ad-server.example.net/x": "block", "http://www.click-bait.net/a": "block", "http://clickbait.io": "block",
            "http://my.adult-pages.net/": "block", "http://adults.net/": "allow", "http://news.net/poker": "allow",
            "http://POKER.net/": "block", None: "allow", "": "allow", "casino": "allow", "http://casinos.net/a\nb": "allow"}
    rows = [(n, u, "x", "x") for n, u in enumerate([*want, *want])]
    pages = spark.createDataFrame(rows, "page_id int, url string, rule string, token string")
    got = url_filter.judge_urls(pages)
    assert sorted(got.columns) == ["by_pattern", "host", "page_id", "path", "rule", "token", "url", "verdict"]
    assert sorted((r.page_id, r.verdict) for r in got.collect()) == [(n, want[u]) for n, u, *_ in rows]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
    with pytest.raises(ValueError):
        url_filter.matched_urls(pages.select("url"), ["*any*"])
