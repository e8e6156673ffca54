"""Filter URLs with block and allow rules, propagating blocks to a page's aliases.

Redirects and canonical links identify two URLs as the same page. The connected components of those links form alias
groups, and a block on one member propagates transitively to the rest of its group.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    every,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substring_index,
    when,
)

from nestlake.functions.text import ascii_lower
from nestlake.llm.texts import sanitize_text
from nestlake.operators.graph import connected_components
from nestlake.operators.joins import lookup
from nestlake.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

# Captures the host, path and query after the first ``://``.
_URL_PARTS = "://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched only to be skipped; group 1 captures a tag that may declare an alias.
_ALIAS_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"|((?:base\s|(?:link|meta)\s(?=[^<>]*?(?:canonical|refresh)))[^<>]*))"
)
_ATTRIBUTE = re.compile(r"""(?<![\w-])([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""")
_CHAR_REFERENCE = re.compile(r"&#?\w{1,32};")
_REFRESH_TARGET = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


def evaluate_urls(
    pages_df: DataFrame, rules_df: DataFrame, redirects_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per page: ``page_id``, ``host``, ``path``, matched ``rule``, ``verdict`` and ``alias_group``.

    ``rules_df`` follows :data:`RULE_SCHEMA`. A rule matches its host and all subdomains by path prefix; the longest
    match wins, and allow wins ties. Rules containing nulls are ignored. ``redirects_df`` optionally adds ``source`` and
    ``target`` URLs from a crawl log to the canonical links and refresh tags found anywhere in the pages' HTML.

    A direct rule match always takes precedence. An unmatched page is blocked if one of its aliases is blocked and none
    is explicitly allowed. ``alias_group`` is the smallest normalized URL in the group, or null if there are no aliases.
    URL comparison ignores scheme and fragment. A URL that is null or lacks ``://`` has an empty host and path and is
    allowed. Null HTML yields no links, and duplicate rows each get a verdict.
    """
    parsed_df = materialize(
        pages_df.select("page_id", "url", _extract_alias_urls().alias("targets"))
    )
    links_df = parsed_df.select(
        col("url").alias("source"), explode("targets").alias("target")
    )
    if redirects_df is not None:
        links_df = links_df.union(redirects_df.select("source", "target"))
    normalized_links_df = links_df.select(
        *[_normalize_url(column).alias(column) for column in ("source", "target")]
    )
    edges_df = materialize(normalized_links_df.filter("source != target").distinct())
    nodes_df = edges_df.select(
        explode(array("source", "target")).alias("node")
    ).distinct()
    aliases_df = connected_components(nodes_df, edges_df).selectExpr(
        "node AS address", "component AS alias_group"
    )

    addresses_df = parsed_df.select("page_id", _normalize_url("url").alias("address"))
    # Force a sort-merge join: this grows with the page count but compresses so well that Spark might broadcast it.
    matches_df = materialize(
        _match_best_rules(addresses_df.select("address").union(nodes_df), rules_df)
    ).hint("merge")
    all_blocked = every(col("verdict") == BLOCK).alias("blocked")
    groups_df = (
        aliases_df.join(matches_df, "address").groupBy("alias_group").agg(all_blocked)
    )
    joined_df = addresses_df.join(matches_df, "address", "left").join(
        lookup(aliases_df, groups_df, ["alias_group"]), "address", "left"
    )
    verdict = coalesce("verdict", when(col("blocked"), BLOCK), lit(ALLOW))
    return joined_df.select(
        "page_id",
        *_extract_host_and_path("address"),
        "rule",
        verdict.alias("verdict"),
        "alias_group",
    )


def _normalize_url(url_col: str) -> Column:
    """Strip the scheme and fragment and ASCII-lowercase the host. Return null if the URL has no ``://``."""
    host, path, query = (
        regexp_extract(url_col, _URL_PARTS, group) for group in (1, 2, 3)
    )
    return when(col(url_col).contains("://"), concat(ascii_lower(host), path, query))


def _extract_host_and_path(address_col: str) -> list[Column]:
    url = concat_ws("", lit("://"), address_col)
    return [
        regexp_extract(url, _URL_PARTS, 1).alias("host"),
        regexp_extract(url, _URL_PARTS, 2).alias("path"),
    ]


def _match_best_rules(addresses_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the best matching ``rule`` and its ``verdict`` for each distinct ``address`` that has a match.

    Addresses are expanded to the host suffixes and path prefix lengths used by the rules, so matching needs only
    equi-joins. This scales to any number of rules and avoids a cross product of a host's rules and pages.
    """
    rules_df = rules_df.select(
        ascii_lower("host").alias("host"), "path", "verdict"
    ).dropna()
    max_labels, invalid_verdict = rules_df.agg(
        F.max(size(split("host", r"\."))),
        F.max(when(~col("verdict").isin(ALLOW, BLOCK), col("verdict"))),
    ).first()
    if invalid_verdict is not None:
        raise ValueError(
            f"a verdict must be {ALLOW!r} or {BLOCK!r}, not {invalid_verdict!r}"
        )
    suffixes = array(
        *[
            substring_index("host", ".", -n_labels)
            for n_labels in range(1, (max_labels or 1) + 1)
        ]
    )
    prefix_lengths_df = rules_df.select(
        "host", length("path").alias("length")
    ).distinct()
    matches_df = (
        addresses_df.filter(col("address").isNotNull())
        .select("address", *_extract_host_and_path("address"))
        .withColumn("host", explode(array_distinct(suffixes)))
        .join(prefix_lengths_df, "host")
        .withColumn("path", left("path", "length"))
        .join(rules_df, ["host", "path"])
        .withColumn("rule", concat("host", "path"))
    )
    best_match = F.min(struct(-length("rule"), "verdict", "rule")).alias("best")
    return (
        matches_df.groupBy("address")
        .agg(best_match)
        .select("address", "best.rule", "best.verdict")
    )


def _extract_alias_urls() -> Column:
    """Extract the absolute alias URLs that a page declares. Only the few candidate tags are passed to Python."""

    def resolve_batch(urls: pa.Array, tags: pa.Array) -> pa.Array:
        targets = [
            list(_resolve_alias_urls(url, page_tags or ()))
            for url, page_tags in zip(urls.to_pylist(), tags.to_pylist())
        ]
        return pa.array(targets, pa.list_(pa.string()))

    tags = array_remove(regexp_extract_all("html", lit(_ALIAS_TAG), 1), "")
    return arrow_udf(resolve_batch, "array<string>")(sanitize_text("url"), tags)


def _resolve_alias_urls(base_url: str, tags: Iterable[str]) -> Iterator[str]:
    for tag in tags:
        name = tag[:4].lower()
        attributes = _parse_attributes(tag)
        # Skip malformed URLs.
        with suppress(ValueError):
            if name == "base":
                base_url = urljoin(base_url, attributes.get("href", ""))
            elif (
                name == "link"
                and "canonical" in attributes.get("rel", "").lower().split()
                and attributes.get("href")
            ):
                yield urljoin(base_url, attributes["href"])
            elif attributes.get("http-equiv", "").lower() == "refresh":
                if match := _REFRESH_TARGET.match(attributes.get("content", "")):
                    yield urljoin(base_url, match[1].strip())


def _parse_attributes(tag: str) -> dict[str, str]:
    """Parse attributes, decoding only semicolon-terminated entities to preserve queries like ``?a=1&copy=2``."""
    return {
        name.lower(): _CHAR_REFERENCE.sub(
            lambda match: unescape(match[0]), "".join(value_groups)
        ).strip()
        for name, *value_groups in _ATTRIBUTE.findall(tag)
    }
