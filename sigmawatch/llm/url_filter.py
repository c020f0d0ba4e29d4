"""URL verdicts from host and path rules and from pattern rules that few URLs have to try.

A pattern can only match a URL that holds all of its whole tokens, so it is filed under the token
that fewest URLs hold. URLs look up their own tokens, and only the patterns filed there run as
regular expressions, however many there are. All work is done by built-in functions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmawatch.llm.frames import small_side
from sigmawatch.session import join_path


class PlaceRule(NamedTuple):
    """A verdict for a host with all subdomains and for paths with this beginning."""

    verdict: str
    place: str


PLACE_RULES = (
    PlaceRule("allow", "org/"),
    PlaceRule("block", "example.org/es/"),
    PlaceRule("block", "example.org/en/1"),
    PlaceRule("allow", "com/fr/"),
    PlaceRule("block", "com/de/"),
)

#: Hosts that sell, gamble or farm links rather than publish text. ``^`` stands for the border of a
#: token, ``*`` for anything within one part of the URL; all else is meant as it is, in either case.
PATTERNS = (
    "//*^cheap-pills^", "//*^cheap-meds^", "//*^cheap-watches^", "//*^viagra^", "//*^spam-farm^", "//*^link-farm^",
    "//*^casino^", "//*^poker^", "//*^free-bets^", "//*^free-downloads^", "//*^free-money^", "//*^free-prizes^",
    "//*^ad-server^", "//*^ads-server^", "//*^ad-tracker^", "//*^ad-tracking^", "//*^clickbait^", "//*^click-bait^",
    "//*^adult-", "//*^porn^", "//*^xxx^",
)

TOKEN = r"[a-z0-9]+"
BORDER = "(?:(?<![a-z0-9])|(?![a-z0-9]))"


def pattern_regex(pattern: str) -> str:
    """The regular expression that a pattern means, for lower-case URLs."""
    parts = re.split(r"([*^])", pattern.lower())
    return "".join({"*": "[^/?#]*", "^": BORDER}.get(part, re.escape(part)) for part in parts)


def pattern_tokens(pattern: str) -> list[str]:
    """Tokens that every match of the pattern holds whole: those with a border on either side."""
    return re.findall(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", pattern.lower())


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z folded."""
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _fits(rule: PlaceRule, host: Column, path: Column) -> Column:
    domain, _, start = rule.place.partition("/")
    return ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)


def place_rule(rules: tuple[PlaceRule, ...], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of verdict and place, or null."""
    out = F.lit(None).cast("struct<verdict:string,place:string>")
    for rule in sorted(rules, key=lambda r: len(r.place)):
        out = F.when(_fits(rule, host, path), F.struct(
            F.lit(rule.verdict).alias("verdict"), F.lit(rule.place).alias("place"))).otherwise(out)
    return out


def matched_urls(urls: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Those of the distinct ``url`` that match a pattern.

    A pattern is filed under that of its tokens which fewest URLs hold. URLs are joined with the file
    on their tokens, and only the patterns met there are tried.
    """
    for pattern in patterns:
        if not pattern_tokens(pattern):
            raise ValueError(f"pattern {pattern!r} holds no whole token to file it under")
    # As one literal, the patterns become rows without a Python process.
    listed = json.dumps([{"regex": pattern_regex(p), "tokens": pattern_tokens(p)} for p in patterns])
    rules = urls.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(listed), "array<struct<regex: string, tokens: array<string>>>")))
    filed = rules.select("regex", F.explode("tokens").alias("token")).distinct()
    held = urls.select("url", F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("url"), F.lit(TOKEN), F.lit(0)))).alias("token"))
    asked = small_side(filed.select("token").distinct(), len(patterns))
    counts = held.join(asked, "token").groupBy("token").agg(F.count("*").alias("n"))
    index = filed.join(counts, "token").groupBy("regex").agg(F.min(F.struct("n", "token")).alias("rarest"))
    index = index.select("regex", F.col("rarest.token").alias("token"))
    met = held.join(small_side(index, len(patterns)), "token")
    return met.where(F.rlike(F.lower("url"), F.col("regex"))).select("url").distinct()


def judge_urls(pages: DataFrame, places: tuple[PlaceRule, ...] = PLACE_RULES,
               patterns: Sequence[str] = PATTERNS) -> DataFrame:
    """``pages`` with host, path, rule, verdict (allow or block) and by_pattern.

    The longest fitting place rule decides; where none fits, a URL that matches a pattern is blocked
    and any other allowed. A null URL, or one without ``://``, has an empty host and path and is
    allowed. Existing columns with these names are replaced, and every row keeps its others.
    """
    made = ("host", "path", "rule", "verdict", "by_pattern")
    url = F.coalesce(F.col("url"), F.lit(""))
    matched = matched_urls(pages.where("url LIKE '%://%'").select("url").distinct(), patterns)
    matched = matched.select(F.col("url").alias("_matched"))
    out = pages.drop(*made).join(matched, F.col("url") == F.col("_matched"), "left")
    out = out.withColumns({"host": url_host(url), "path": url_path(url), "by_pattern": F.col("_matched").isNotNull()})
    out = out.withColumn("_rule", place_rule(places, F.col("host"), F.col("path")))
    return out.withColumns({
        "rule": F.col("_rule.place"),
        "verdict": F.coalesce("_rule.verdict", F.when(F.col("by_pattern"), "block").otherwise("allow")),
    }).drop("_rule", "_matched")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    pages = spark.read.parquet(join_path(tables_dir, "pages.parquet")).select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "by_pattern")
