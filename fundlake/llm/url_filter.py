"""Rule-based URL filtering that propagates blocks to the aliases of blocked URLs.

A blocked page can also be reached through URLs that redirect to it or declare it as their
canonical URL. Redirects and canonical links are edges between URLs, and each connected component
of that graph is a group of aliases. If a rule blocks one member, the whole group is blocked,
except for the members that a rule explicitly allows.
"""

import re
from collections.abc import Iterator
from contextlib import suppress
from functools import reduce
from html.parser import HTMLParser
from string import ascii_uppercase
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.workers import quoted_column, columns_except, with_arrow_columns
from fundlake.operators.components import find_component_roots
from fundlake.operators.joins import adaptive_join
from fundlake.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Match comments and scripts too, so that any tags inside them are skipped.
_LINK_TAG_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta|base)\s[^<>]*>))"
_META_REFRESH_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "blocked_alias")


def extract_page_links(
    pages: DataFrame, *, url: str = "url", html: str = "html"
) -> DataFrame:
    """Extract canonical links and meta refresh redirects as ``source`` and absolute ``target``.

    Pages with a null URL or content produce no rows, and malformed target URLs are dropped.
    """
    tags = F.array_join(
        F.regexp_extract_all(quoted_column(html), F.lit(_LINK_TAG_PATTERN), 1), " <"
    )
    page_tags = pages.select(
        quoted_column(url).alias("source"), F.explode(F.array(tags)).alias("tags")
    )
    page_tags = page_tags.where(
        page_tags.source.isNotNull() & page_tags.tags.rlike("(?i)canonical|refresh")
    )
    page_targets = with_arrow_columns(
        page_tags,
        [page_tags.tags, page_tags.source],
        _extract_link_targets,
        "targets array<string>",
    )
    return page_targets.select("source", F.explode("targets").alias("target"))


def classify_urls(
    pages: DataFrame, rules: DataFrame, links: DataFrame, *, url: str = "url"
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each row's URL.

    ``rules`` has a ``host``, a ``path`` and an ``action`` (allow or block); rules without a host or
    with any other action are ignored. A rule matches its host and all subdomains by path prefix.
    The longest matching rule takes precedence, and ties resolve to allow.

    ``links`` holds ``source`` and ``target`` pairs from ``extract_page_links`` and from crawler
    redirects. Their URLs need not appear in ``pages``, and scheme and fragment are ignored. A URL
    that matches no rule is blocked if it has a blocked alias, and allowed otherwise;
    ``blocked_alias`` holds the lexicographically smallest such alias.
    A URL that is null or lacks ``://`` has an empty host and path, and is allowed.
    """
    links = materialize(links.select("source", "target"))
    page_rows = pages.select(
        quoted_column(url).cast("string").alias("url"),
        F.struct(*columns_except(pages, _OUTPUT_COLUMNS)).alias("row"),
    )
    urls = (
        page_rows.select("url")
        .union(links.selectExpr("explode(array(source, target))"))
        .distinct()
    )
    urls_with_rules = materialize(_with_matching_rule(urls, rules))
    alias_verdict = F.when(F.col("blocked_alias").isNull(), ALLOW).otherwise(BLOCK)
    verdicts = _with_blocked_alias(urls_with_rules, links)
    verdicts = verdicts.withColumn("verdict", F.coalesce("action", alias_verdict))
    return adaptive_join(page_rows, verdicts, ["url"], "left").select(
        "row.*", *_OUTPUT_COLUMNS
    )


def _parse_url(url: Column) -> tuple[Column, Column, Column]:
    """Split a URL into its lowercased host, path and query string (including the ``?``)."""
    url = F.coalesce(url, F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    return _lower_ascii(host), path, query


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_uppercase.lower())


def _normalize_url(url: Column) -> Column:
    """Normalize a URL, dropping its scheme and fragment. Return null if it has no host."""
    host, path, query = _parse_url(url)
    return F.concat(
        F.nullif(host, F.lit("")), F.when(path == "", "/").otherwise(path), query
    )


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each URL's best matching rule, joining on host suffixes to scale to large rule sets."""
    rules = rules.where(
        F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        _lower_ascii(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "action",
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    host, path, _ = _parse_url(urls.url)
    urls = urls.withColumns({"host": host, "path": path})
    suffixes = [
        F.substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)
    ]
    matches = (
        urls.withColumn("domain", F.explode(F.array_distinct(F.array(*suffixes))))
        .join(rules, "domain")
        .where("startswith(path, prefix)")
        .withColumn("rule", F.concat("domain", "prefix"))
    )
    best_matches = matches.groupBy("url").agg(
        F.expr("min(struct(-length(rule), action, rule)) AS best")
    )
    return adaptive_join(urls, best_matches, ["url"], "left").select(
        "url", "host", "path", "best.rule", "best.action"
    )


def _with_blocked_alias(urls: DataFrame, links: DataFrame) -> DataFrame:
    edges = links.select(
        _normalize_url(links.source), _normalize_url(links.target)
    ).toDF("node", "other")
    urls_with_roots = adaptive_join(
        urls.withColumn("node", _normalize_url(urls.url)),
        find_component_roots(edges),
        ["node"],
        "left",
    ).withColumn("root", F.coalesce("root", "node"))
    blocked_by_root = urls_with_roots.where(F.col("action") == BLOCK).groupBy("root")
    blocked_aliases = blocked_by_root.agg(F.min("url").alias("blocked_alias"))
    return adaptive_join(urls_with_roots, blocked_aliases, ["root"], "left")


class _LinkParser(HTMLParser):
    def __init__(self, tags: str):
        super().__init__()
        self.bases, self.targets = [], []
        self.feed(f"<{tags}")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: (value or "").strip() for name, value in reversed(attrs)}
        if tag == "base" and attributes.get("href"):
            self.bases.append(attributes["href"])
        elif tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
            self.targets.append(attributes.get("href"))
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            if refresh_match := _META_REFRESH_PATTERN.match(
                attributes.get("content", "")
            ):
                self.targets.append(refresh_match[1].strip())


def _extract_link_targets(tags: pa.Array, sources: pa.Array) -> list[list[list[str]]]:
    return [
        [
            list(_resolve_links(*page))
            for page in zip(tags.to_pylist(), sources.to_pylist())
        ]
    ]


def _resolve_links(tags: str, source: str) -> Iterator[str]:
    parser = _LinkParser(tags)
    for target in filter(None, parser.targets):
        with suppress(ValueError):
            yield reduce(urljoin, [source, *parser.bases[:1], target])
