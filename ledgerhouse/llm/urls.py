"""URL parsing, allow/block rule matching and host link graph extraction."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.frames import named, text_or_empty
from ledgerhouse.llm.words import let
from ledgerhouse.operators.joins import lookup
from ledgerhouse.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Also match comments and scripts, without capturing a host, so that links inside them are skipped.
_LINKED_HOST = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+))"""
)
_MAIN_CONTENT = r"(?is)<(article|main)(?:\s[^<>]*+)?>(.*?)(?:</\1|\z)"
_TAG = r"<[^<>]*+>"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """An allow or block rule that matches URLs by host (including subdomains) and path prefix."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is none."""
    return _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``. Empty if the URL has no ``://``."""
    return F.regexp_extract(url, _HOST_AND_PATH, 2)


def longest_matching_rule(
    host: Column, path: Column, rules: Iterable[UrlRule]
) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Block rules win ties."""
    cases = []
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        is_match = F.concat(F.lit("."), host).endswith(
            "." + rule.host
        ) & path.startswith(rule.path)
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("name"),
            F.lit(rule.verdict).alias("verdict"),
        )
        cases.append(F.when(is_match, rule_struct))
    return F.coalesce(*cases, F.lit(None).cast("struct<name: string, verdict: string>"))


def extract_host_links(
    pages_df: DataFrame, *, url: str = "url", html: str = "html"
) -> DataFrame:
    """Extract edges between distinct ``source`` and ``target`` hosts. ``weight`` is the number of linking pages."""
    targets = F.transform(
        F.regexp_extract_all(text_or_empty(html), F.lit(_LINKED_HOST), 1), _ascii_lower
    )
    return (
        pages_df.select(
            extract_host(text_or_empty(url)).alias("source"),
            F.explode(F.array_distinct(targets)).alias("target"),
        )
        .filter("source <> '' AND target <> '' AND source <> target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def infer_republication_links(
    pages_df: DataFrame,
    *,
    url: str = "url",
    html: str = "html",
    crawl_order: str = "page_id",
    min_bytes: int = 200,
) -> DataFrame:
    """Infer edges from each host that republishes an article to its original host, as in ``extract_host_links``.

    Mirrors and scrapers implicitly endorse their sources without linking to them. An article is the text of a page's
    first ``article`` or ``main`` element with tags stripped. Articles shorter than ``min_bytes`` are ignored because
    short notices can match by chance. The original host has the lowest ``crawl_order``, with nulls last and ties
    broken by hostname. An article on ``n`` hosts produces ``n - 1`` edges. Pages with no host or article produce none.
    Only digests are shuffled, not the article text.
    """
    article = F.regexp_replace(
        F.regexp_extract(text_or_empty(html), _MAIN_CONTENT, 2), _TAG, ""
    )
    digest = let(
        article, lambda text: F.when(F.octet_length(text) >= min_bytes, F.md5(text))
    )
    articles_df = pages_df.select(
        digest, extract_host(text_or_empty(url)), named(crawl_order)
    ).toDF("article", "source", "crawled")
    articles_df = materialize(articles_df).filter(
        "article IS NOT NULL AND source <> ''"
    )
    origin = F.min(F.struct(F.isnull("crawled"), "crawled", "source"))["source"]
    origins_df = (
        articles_df.groupBy("article")
        .agg(origin.alias("target"), F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    republished_df = lookup(articles_df, origins_df, "article", "inner").filter(
        "source <> target"
    )
    return republished_df.groupBy("source", "target").agg(F.count("*").alias("weight"))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())
