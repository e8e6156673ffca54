"""Extract the main text of web pages using per-host wrapper induction.

A wrapper separates template from content: text that is constant across a host's pages is template text, and the article
is the element containing most of the variable text. Semantic markup such as ``<article>``, ``<nav>`` or ``class="ad"``
is trusted, so extraction also works for single-page hosts. If a host has more rare terms than fit in a wrapper, the
template text among them is detected by aggregating over all of the host's pages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count_distinct,
    lit,
    pmod,
    regexp_extract,
    xxhash64,
)

from nestlake.functions.text import ascii_lower
from nestlake.llm.html_tokens import (
    BOILERPLATE_MARKER,
    HEADINGS,
    LINK,
    TEXT,
    get_tag,
    tokenize,
)
from nestlake.llm.texts import split_batches, sanitize_text
from nestlake.llm.wrappers import (
    GROUP,
    PARTIAL_ENDING,
    Term,
    align,
    dumps,
    build_expression,
    generalise,
    loads,
    texts_by_path,
)
from nestlake.scratch import materialize

# (term in the page's expression, matching term in the host's wrapper)
Match = tuple[Term, Term]

_WRAPPER_SCHEMA = "host string, wrapper string"
_TEXT_COLUMNS = ("page", "path", "literal", "origin", "place")
_CHUNK_BYTES = 16 << 20
_WRAPPER_BATCH_SIZE = 256
# Number of salt buckets for pre-merging per-task wrappers, so no single task receives all wrappers of a skewed host.
_MERGE_GROUPS = 256

_CONTAINER_TAGS = frozenset(
    "article center div form header main section table tbody td tr".split()
)
_PROSE_TAGS = HEADINGS | {TEXT, GROUP, "p"}
_PLAIN_CONTENT_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
# Share of the variable text an element needs to count as the whole article; higher if a sibling has the same key.
_DOMINANT_SHARE = 0.6
_DOMINANT_SHARE_AMONG_PEERS = 0.8
# Down-weighting factor for repeated records, such as teasers and comments.
_RECORD_WEIGHT = 0.1


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` (space-joined blocks) for each row of ``pages``.

    ``wrappers`` is the output of :func:`infer_wrappers` and is inferred from ``pages`` by default. For hosts with a
    partial wrapper, template text is also detected by aggregating over ``pages``. Otherwise, pages without a wrapper
    and subtrees missing from the wrapper fall back to single-page heuristics. Null, empty or text-free HTML yields an
    empty string; malformed or very long HTML is parsed in full. Pages are shuffled only if the wrappers or template
    positions are too large to broadcast.
    """
    if wrappers is None:
        wrappers = materialize(infer_wrappers(pages))

    def extract(
        htmls: pa.Array, serialized_wrappers: pa.Array, template_positions: pa.Array
    ) -> pa.Array:
        get_extractor = lru_cache(_WRAPPER_BATCH_SIZE)(
            lambda raw: SiteExtractor(loads(raw)) if raw else None
        )
        texts = [
            extract_article_text(
                html.as_py(), get_extractor(wrapper.as_py()), positions.as_py() or ()
            )
            for html, wrapper, positions in zip(
                htmls, serialized_wrappers, template_positions
            )
        ]
        return pa.array(texts, pa.string())

    pages = pages.select(
        "page_id", "url", sanitize_text("html").alias("html"), _extract_host()
    )
    joined = pages.join(wrappers.select("host", "wrapper"), "host", "left")
    partial_hosts = wrappers.filter(col("wrapper").endswith(PARTIAL_ENDING)).select(
        "host"
    )
    if partial_hosts.isEmpty():
        joined = joined.withColumn("places", lit(None).cast("array<bigint>"))
    else:
        page_key = xxhash64("host", "html")
        page_positions = _find_template_positions(
            pages.join(partial_hosts, "host", "left_semi").withColumn("page", page_key)
        )
        joined = joined.withColumn("page", page_key).join(
            page_positions, "page", "left"
        )
    return joined.select(
        "page_id",
        "url",
        arrow_udf(extract, "string")("html", "wrapper", "places").alias("text"),
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one JSON ``wrapper`` per ``host`` from all of its pages. Pages without a host are ignored.

    Pages are aligned map-side, so only wrappers are shuffled, never HTML. A wrapper stores the terms common to most
    pages plus a bounded number of rare terms, so its size doesn't grow with the page count.
    """

    def infer_local_wrappers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html", _CHUNK_BYTES):
            rows = _rows([batch.sort_by("host")])
            yield from _merge_wrappers_by_host(
                (host, build_expression(tokenize(html))) for host, html in rows
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_wrappers_by_host(
            (host, loads(wrapper)) for host, wrapper in _rows(batches)
        )

    wrappers = (
        pages.select(_extract_host(), sanitize_text("html").alias("html"))
        .filter("host != ''")
        .mapInArrow(infer_local_wrappers, _WRAPPER_SCHEMA)
    )
    for keys in (["host", pmod(xxhash64("wrapper"), lit(_MERGE_GROUPS))], ["host"]):
        wrappers = (
            wrappers.repartition(*keys)
            .sortWithinPartitions("host", "wrapper")
            .mapInArrow(merge, _WRAPPER_SCHEMA)
        )
    return wrappers


def extract_article_text(
    html: str,
    extractor: SiteExtractor | None = None,
    template_positions: Iterable[int] = (),
) -> str:
    """Extract the article text of one page. ``extractor`` is ignored if its site's pages differ only in boilerplate.

    ``template_positions`` identifies text blocks known to be template text, even if the wrapper lacks them.
    """
    page = build_expression(tokenize(html))
    if extractor is None or not extractor.weight(extractor.wrapper):
        extractor = SiteExtractor(page)
    elif positions := set(template_positions):
        for term in page.descendants():
            if term.is_text and term.blocks[0][0] in positions:
                term.origin = None
    return " ".join(text for _, text in sorted(extractor.article_blocks(page)))


class SiteExtractor:
    """Extracts article content from pages using their host's wrapper."""

    def __init__(self, wrapper: Term) -> None:
        self.wrapper = wrapper
        self._weights: dict[Term, float] = {}
        for term in reversed(list(wrapper.descendants())):
            self._weights[term] = self.weight(term)

    def weight(self, term: Term) -> float:
        """Return a term's mean variable-text length over the pages containing it, excluding links and boilerplate."""
        if term in self._weights:
            return self._weights[term]
        if term.key == LINK or term.is_fixed or _is_boilerplate(term, self.wrapper):
            return 0
        if term.is_text:
            return term.chars / term.pages
        total = (
            term.loose_chars
            + sum(self.weight(child) * child.pages for child in term.children)
        ) / term.pages
        is_record = (
            term.repeated
            and get_tag(term.key) in ("article", "div", "li", "tr")
            and len(term.children) > 1
        )
        return total * _RECORD_WEIGHT if is_record else total

    def article_blocks(self, page: Term) -> Iterator[tuple[int, str]]:
        """Yield ``(position, text)`` for each text block in the page's article."""
        article = page, self.wrapper
        while get_tag(article[0].key) != "article" and (
            container := self._holder(_match_children(article, page))
        ):
            article = container
        is_article_tag = get_tag(article[0].key) == "article"
        has_variable_text = self.weight(article[1]) > 0
        stack = [article]
        while stack:
            parent = stack.pop()
            # Inside an explicit <article>, keep plain headings and cells even if they are identical on every page.
            drop_template = has_variable_text and not (
                is_article_tag and parent[0].key in _PLAIN_CONTENT_TAGS
            )
            for page_term, wrapper_term in _match_children(parent, page):
                if page_term.is_text:
                    yield from (
                        ()
                        if drop_template and _is_template(page_term, wrapper_term)
                        else page_term.blocks
                    )
                elif not _is_menu(page_term):
                    stack.append((page_term, wrapper_term))

    def _holder(self, matches: list[Match]) -> Match | None:
        """Return the child match that contains the whole article, or ``None`` if there isn't one."""

        def weight(match: Match) -> float:
            return self.weight(match[1])

        def has_title(match: Match) -> bool:
            return weight(match) > 0 and _contains_tag(match[0], "h1")

        containers = [
            match
            for match in matches
            if get_tag(match[0].key) in _CONTAINER_TAGS and not match[0].repeated
        ]
        semantic = [
            match for match in containers if _contains_tag(match[0], "article", "main")
        ]
        best = max(
            semantic or [match for match in containers if not match[1].repeated],
            key=weight,
            default=None,
        )
        if best is None:
            return None
        siblings = [match for match in matches if match is not best and weight(match)]
        if semantic and (
            _contains_tag(best[0], "h1") or not any(map(has_title, siblings))
        ):
            return best
        spans_siblings = any(
            has_title(match) or get_tag(match[0].key) in _PROSE_TAGS
            for match in siblings
        )
        has_peers = any(match[0].key == best[0].key for match in siblings)
        threshold = _DOMINANT_SHARE_AMONG_PEERS if has_peers else _DOMINANT_SHARE
        is_dominant = weight(best) > threshold * sum(map(weight, matches))
        return best if is_dominant and (has_title(best) or not spans_siblings) else None


def _match_children(match: Match, page: Term) -> list[Match]:
    """Pair a page term's non-boilerplate children with wrapper terms. Unmatched children pair with themselves."""
    page_term, wrapper_term = match
    pairs = align(page_term.children, wrapper_term.children)
    return [
        (child, aligned or child)
        for child, aligned in pairs
        if child and not _is_boilerplate(child, page)
    ]


def _is_template(page_term: Term, wrapper_term: Term) -> bool:
    """Return whether the page's text matches text that is constant across pages at this position."""
    return page_term.literal == wrapper_term.literal and (
        wrapper_term.is_fixed or page_term.is_fixed
    )


def _find_template_positions(pages: DataFrame) -> DataFrame:
    """Return the positions (``places``) of template text in each ``page``.

    Template text occurs on at least two distinct pages and on every page that has text at the same path.
    """

    def extract_text_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html", _CHUNK_BYTES):
            page_arrays = []
            for page_key, (host, html) in zip(
                batch["page"].to_numpy().view(np.uint64), _rows([batch.select([0, 1])])
            ):
                texts = texts_by_path(build_expression(tokenize(html)), host)
                rows = [
                    (page_key, path, text.literal or 0, text.origin, text.blocks[0][0])
                    for path, text in texts
                ]
                page_arrays.append(
                    np.array(rows, np.uint64).reshape(-1, len(_TEXT_COLUMNS))
                )
            yield pa.record_batch(
                dict(zip(_TEXT_COLUMNS, np.concatenate(page_arrays).view(np.int64).T))
            )

    schema = ", ".join(f"{name} bigint" for name in _TEXT_COLUMNS)
    texts = materialize(
        pages.select("host", "html", "page").mapInArrow(extract_text_rows, schema)
    )
    literals = texts.filter("literal != 0")
    support = count_distinct("origin").alias("support")
    shared_texts = (
        literals.groupBy("path", "literal").agg(support).filter("support > 1")
    )
    template_texts = materialize(
        shared_texts.join(
            texts.groupBy("path").agg(support), ["path", "support"], "left_semi"
        )
    )
    occurrences = literals.join(template_texts, ["path", "literal"], "left_semi")
    return materialize(
        occurrences.groupBy("page").agg(collect_set("place").alias("places"))
    )


def _is_boilerplate(term: Term, page: Term) -> bool:
    """Return whether a term is marked as boilerplate and doesn't wrap the main content (as forms and layouts can)."""
    if not term.key.startswith(BOILERPLATE_MARKER):
        return False

    def has_descendant(*tags: str) -> bool:
        return any(_contains_tag(child, *tags) for child in term.children)

    may_wrap_content = (
        get_tag(term.key) in ("article", "div", "form") and 2 * term.chars > page.chars
    )
    return not (has_descendant("main") or may_wrap_content and has_descendant("h1"))


def _is_menu(term: Term) -> bool:
    """Return whether a term is a non-prose element with multiple text blocks, all of which are links."""
    if get_tag(term.key) in _PROSE_TAGS:
        return False
    texts = [descendant for descendant in term.descendants() if descendant.is_text]
    return (
        all(text.key == LINK for text in texts)
        and sum(len(text.blocks) for text in texts) > 1
    )


def _contains_tag(term: Term, *tags: str) -> bool:
    """Return whether the term or a descendant has one of ``tags``, skipping boilerplate and repeated subtrees."""
    if term.repeated or term.key.startswith(BOILERPLATE_MARKER):
        return False
    return get_tag(term.key) in tags or any(
        _contains_tag(child, *tags) for child in term.children
    )


def _extract_host() -> Column:
    return ascii_lower(regexp_extract(sanitize_text("url"), "://([^/?#]*)", 1)).alias(
        "host"
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    return (
        (host.as_py(), value.as_py())
        for batch in batches
        for host, value in zip(*batch.columns)
    )


def _merge_wrappers_by_host(
    expressions: Iterable[tuple[str, Term]],
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive expressions with the same host into one wrapper, building one host's wrapper at a time."""
    runs = groupby(expressions, key=itemgetter(0))
    wrappers = (
        {"host": host, "wrapper": dumps(reduce(generalise, map(itemgetter(1), run)))}
        for host, run in runs
    )
    while rows := list(islice(wrappers, _WRAPPER_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(rows)
