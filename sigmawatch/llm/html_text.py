"""The main text of web pages, without what surrounds it.

A page's markup tells its article from menus, adverts and the like. What the markup does not tell is
found by comparing the pages of a host: their token streams are joined, the suffix array of the
joined stream brings equal passages together, and long token runs that most pages of the host share
are removed as boilerplate.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sigmawatch.llm.frames import small_side, stage
from sigmawatch.llm.url_filter import url_host
from sigmawatch.session import join_path

#: A tag, a comment, a declaration, or an element whose content isn't markup.
MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>?"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S | re.I)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SURROUNDING = frozenset("nav footer aside form header menu dialog button select".split())
#: Words that tell the same of any element as its class, id or role.
SURROUNDING_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner menu nav navbar navigation "
    "breadcrumb breadcrumbs sidebar footer comment comments disqus cookie cookies consent notice notices "
    "newsletter subscribe share sharing social related popup modal contentinfo complementary search".split())
#: Words that may stand beside them in a name, as in site-footer; related-work is another thing.
PLAIN_NAMES = frozenset(
    "site page main global top bottom left right header box bar block area wrap wrapper container widget section "
    "list item items link links button buttons form text posts articles".split())
ATTRIBUTES = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
#: Which open elements end where another begins, though no tag says so, and what they do not end beyond.
BLOCKS = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                   "main nav ol p pre section table ul".split())
ENDED_BY = (
    (BLOCKS, {"p"}, {"td", "th", "table", "button"}), ({"li"}, {"li"}, {"ul", "ol"}), ({"dt", "dd"}, {"dt", "dd"}, {"dl"}),
    ({"td", "th"}, {"td", "th"}, {"tr", "table"}), ({"tr", "tbody", "tfoot"}, {"tr"}, {"table"}),
)
#: Stands between blocks while a page is read.
BREAK = "\0"
#: Shortest token run that counts as boilerplate, and pages of a host that share one suffix array.
RUN_TOKENS, HOST_PAGES = 8, 200
#: Marked-up articles lose repeated blocks only on hosts of so many different pages: on fewer, most
#: pages may share a passage by chance.
ARTICLE_PAGES = 10


def page_blocks(source: str) -> tuple[list[str], list[str]]:
    """Texts of the blocks inside the page's articles (or else its main element), and of all blocks
    outside of menus, headers, footers, sidebars, notices, adverts, forms and comments."""
    parts: dict[str, list[str]] = {"article": [], "main": [], "rest": []}
    open_tags: list[str] = []
    hidden_at: int | None = None
    at = 0

    def close(depth: int) -> None:
        nonlocal hidden_at
        del open_tags[depth:]
        if hidden_at is not None and depth <= hidden_at:
            hidden_at = None

    def add(text: str) -> None:
        if hidden_at is None and text:
            parts["rest"].append(text)
            for kind in ("article", "main"):
                if kind in open_tags:
                    parts[kind].append(text)

    for found in MARKUP.finditer(source):
        add(html.unescape(source[at : found.start()]) if found.start() > at else "")
        at = found.end()
        if not found[3]:
            continue
        tag = found[3].lower()
        if tag not in INLINE:
            add(BREAK)
        if found[2]:
            if tag in open_tags:
                close(_last(open_tags, {tag}))
            continue
        for begun, ended, border in ENDED_BY:
            if tag in begun and (depth := _last(open_tags, ended)) > _last(open_tags, border):
                close(depth)
        if tag not in VOID and not found[4].endswith("/"):
            if hidden_at is None and _surrounds(tag, found[4], "article" in open_tags):
                hidden_at = len(open_tags)
            open_tags.append(tag)
    add(html.unescape(source[at:]))
    main = parts["article"] or parts["main"]
    return _lines(main), [] if main else _lines(parts["rest"])


def _surrounds(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in SURROUNDING and not (in_article and tag == "header"):
        return True
    if tag in ("html", "body", "main") or not attributes:
        return False
    for name, value in ATTRIBUTES.findall(attributes):
        if name.lower() in ("class", "id", "role"):
            for given in value.strip("\"'").lower().split():
                words = set(re.split(r"[-_]+", given))
                if words & SURROUNDING_NAMES and words <= SURROUNDING_NAMES | PLAIN_NAMES:
                    return True
    return False


def _last(open_tags: list[str], wanted: set[str]) -> int:
    """The depth of the innermost open element among the wanted ones, or -1."""
    return next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i] in wanted), -1)


def _lines(parts: list[str]) -> list[str]:
    """One text a block, white space turned into single spaces."""
    blocks = "".join(BREAK if p is BREAK else p.replace(BREAK, " ") for p in parts).split(BREAK)
    return [text for b in blocks if (text := " ".join(b.split()))]


def suffix_array(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in order of their suffixes, and the rank of each place, by prefix doubling until
    suffixes differ or agree on RUN_TOKENS tokens."""
    ranks = np.unique(tokens, return_inverse=True)[1].astype(np.int64)
    length = 1
    while length < RUN_TOKENS:
        step = min(length, RUN_TOKENS - length)
        following = np.concatenate((ranks[step:] + 1, np.zeros(min(step, len(ranks)), np.int64)))
        ranks = np.unique(ranks * (len(ranks) + 2) + following, return_inverse=True)[1].astype(np.int64)
        length += step
    return np.argsort(ranks, kind="stable"), ranks


def shared_runs(texts: pa.Array, least: int) -> tuple[list[str], list[int], list[int]]:
    """The runs of RUN_TOKENS tokens that stand in more than ``least`` of the texts, in how many, and
    how many tokens those texts have in all."""
    words = pc.split_pattern(texts, " ")
    tokens = words.flatten()
    lengths = pc.list_value_length(words).to_numpy(zero_copy_only=False)
    numbers = np.arange(len(texts))
    ends = np.cumsum(lengths + 1) - 1
    stream = np.empty(len(tokens) + len(texts), np.int64)
    stream[ends] = -1 - numbers  # no run crosses texts
    stream[np.arange(len(tokens)) + np.repeat(numbers, lengths)] = tokens.dictionary_encode().indices.to_numpy()
    text_of = np.repeat(numbers, lengths + 1)
    order, ranks = suffix_array(stream)
    first = np.diff(ranks[order], prepend=-1) != 0
    once = order[first | (np.diff(text_of[order], prepend=-1) != 0)]  # a text counts once for a run
    counts = np.bincount(ranks[once])
    sizes = np.bincount(ranks[once], lengths[text_of[once]]).astype(np.int64)
    starts = order[first]
    found = (counts > least) & (starts + RUN_TOKENS <= ends[text_of[starts]])
    runs = [" ".join(tokens.slice(at - text_of[at], RUN_TOKENS).to_pylist()) for at in starts[found]]
    return runs, counts[found].tolist(), sizes[found].tolist()


def without_runs(blocks: list[str], runs: set[str], whole_blocks: bool) -> str:
    """The text of the blocks without the tokens that any of the runs covers, or only without the
    blocks that they cover wholly."""
    tokens = [token for block in blocks for token in block.split(" ")]
    keep, covered = [], 0
    for at in range(len(tokens)):
        if " ".join(tokens[at : at + RUN_TOKENS]) in runs:
            covered = at + RUN_TOKENS
        keep.append(at >= covered)
    if not whole_blocks:
        return " ".join(token for token, kept in zip(tokens, keep) if kept)
    ends = list(accumulate(block.count(" ") + 1 for block in blocks))
    return " ".join(block for block, start, end in zip(blocks, [0, *ends], ends) if any(keep[start:end]))


def _different_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text of a host once a task, so that many copies of a page do not gather in one group."""
    seen: set[tuple[str, int]] = set()
    for batch in batches:
        rows = []
        for host, groups, source in zip(*(batch.column(i).to_pylist() for i in range(3))):
            article, rest = page_blocks(source)
            text = " ".join(article or rest)
            if text and (key := (host, hash(text))) not in seen:
                seen.add(key)
                rows.append((host, groups, text))
        columns = zip(*rows) if rows else ([], [], [])
        types = {"host": pa.string(), "groups": pa.int64(), "text": pa.string()}
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))


def _runs_of_group(group: pa.Table) -> pa.Table:
    """Runs that may stand on most pages of the host, and a row without a run for the number of pages."""
    texts = pc.unique(group["text"])
    one_group = group["groups"][0].as_py() == 1
    runs, pages, tokens = shared_runs(texts, max(len(texts) // 2, 1) if one_group else len(texts) // 8)
    return pa.table({"host": pa.array([group["host"][0].as_py()] * (len(runs) + 1), pa.string()),
                     "run": pa.array([None, *runs], pa.string()), "pages": pa.array([len(texts), *pages], pa.int64()),
                     "tokens": pa.array([None, *tokens], pa.int64())})


def boilerplate(pages: DataFrame) -> DataFrame:
    """The token runs that more than half of a host's different pages share, from ``host`` and ``html``.

    ``in_articles`` tells whether they are boilerplate in marked-up articles too. They are not on hosts
    of few pages, nor where they make up most of the pages that have them: those are copies.

    Texts of a large host are dealt into groups by their hash, each with a suffix array of its own, so
    no task holds a whole host. A run is counted in every group where over an eighth of the
    pages have it; one that most pages of the host share is far above that in each of them.
    """
    groups = F.ceil(F.approx_count_distinct(F.xxhash64("html")) / HOST_PAGES)
    large = stage(pages.groupBy("host").agg(groups.alias("groups")).where("groups > 1"), "large_hosts")
    texts = (pages.where("html != ''").join(small_side(large, large.count()), "host", "left")
             .select("host", F.coalesce("groups", F.lit(1)).alias("groups"), "html")
             .mapInArrow(_different_texts, "host string, groups long, text string")
             .withColumn("part", F.expr("pmod(xxhash64(text), groups)")))
    found = texts.groupBy("host", "part").applyInArrow(
        _runs_of_group, "host string, run string, pages long, tokens long")
    counts = found.groupBy("host", "run").agg(F.sum("pages").alias("pages"), F.sum("tokens").alias("tokens"))
    of_host = F.max(F.when(F.col("run").isNull(), F.col("pages"))).over(Window.partitionBy("host"))
    return (counts.withColumn("host_pages", of_host).where("run is not null and 2 * pages > host_pages")
            .groupBy("host").agg(F.collect_list("run").alias("runs"), (
                (F.max("host_pages") >= ARTICLE_PAGES) & (2 * F.count("*") <= F.sum("tokens") / F.sum("pages"))
            ).alias("in_articles")))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, sources, in_articles = (batch[name].to_pylist() for name in ("host", "html", "in_articles"))
        runs: dict[str, set[str]] = {}
        texts = []
        for at, (host, source, in_article) in enumerate(zip(hosts, sources, in_articles)):
            article, rest = page_blocks(source or "")
            if in_article or (rest and in_article is not None):  # null: the host has no runs
                if host not in runs:
                    runs[host] = set(batch["runs"][at].as_py())
                texts.append(without_runs(article or rest, runs[host], whole_blocks=bool(article)))
            else:
                texts.append(" ".join(article or rest))
        yield pa.RecordBatch.from_arrays([batch["page"], pa.array(texts, pa.string())], ["page", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, each page's main text, in place of ``html``.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by one space. Runs of tokens that most pages of the host share are left out; an article
    loses only whole blocks of them. A null or empty page has an empty text.
    """
    others = [c for c in pages.columns if c not in ("html", "text")]
    keyed = pages.select(F.struct(*others).alias("page"), url_host(F.coalesce("url", F.lit(""))).alias("host"), "html")
    runs = stage(boilerplate(keyed.select("host", "html")), "boilerplate")
    size = runs.agg(F.coalesce(F.sum(F.size("runs")), F.lit(0))).first()[0]
    schema = StructType([keyed.schema["page"], StructField("text", StringType())])
    return keyed.join(small_side(runs, size), "host", "left").mapInArrow(_read, schema).select("page.*", "text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length in code points."""
    pages = spark.read.parquet(join_path(tables_dir, "pages.parquet")).select("page_id", "url", "html")
    return main_texts(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
