"""Wrappers: union-free regular expressions that describe the pages of a site (Crescenzi, Mecca and Merialdo, 2001).

Each page is parsed into a literal expression, with adjacent repeats collapsed into ``(...)+``. Aligning it with another
page generalises it: differing text becomes a variable slot, and tokens missing from one side join a repeated group or
become ``(...)?``. The result is also an expression, so wrappers learnt from different pages can be merged the same way.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from itertools import batched, islice

import numpy as np
import xxhash

from nestlake.llm.html_tokens import CLOSE, BOILERPLATE_MARKER, LINK, OPEN, TEXT, Token

PAGE, GROUP = "page", "group"

# Limits on rare children per element and rare terms per serialized wrapper. A term is rare if it occurs in at most half
# the pages. Above a limit, the rarest terms are pruned and the wrapper is marked partial. Common terms are always kept.
MAX_CHILDREN = 64
MAX_TERMS = 2048

# JSON suffix that identifies a partial wrapper.
PARTIAL_ENDING = ",true]"

# Maximum size of the dynamic programming table. Larger alignments are split first to save memory, and remain optimal.
_TABLE_CELLS = 1 << 12

# Maximum width of a repeating unit, and the total term count above which no more units are merged into a repeat.
_MAX_GROUP, _MAX_REPEAT_TERMS = 4, 128

# Short runs of these tags are usually layout rather than a list, so they need more occurrences to count as a repeat.
_LAYOUT_KEYS = ("div", "section", "table", "td", "tr")
_LAYOUT_REPEATS = 6


@dataclass(eq=False)
class Term:
    """An expression tree node: a text block, an element or a group of terms.

    ``literal`` is the text hash if the text never varies, or ``None`` for a variable slot. Likewise, ``origin`` is the
    page hash if the term occurs only in copies of one page. ``pages`` counts the pages containing the term, and
    ``chars`` counts the characters under it across those pages. In a single-page expression, ``blocks`` holds a text
    term's ``(token position, text)`` pairs. ``partial`` indicates that rare descendants were pruned, and
    ``loose_chars`` counts the content characters of the term's pruned children.
    """

    key: str
    children: list[Term]
    literal: int | None = None
    origin: int | None = None
    chars: int = 0
    pages: int = 1
    optional: bool = False
    repeated: bool = False
    loose_chars: int = 0
    partial: bool = False
    blocks: list[tuple[int, str]] = field(default_factory=list)

    @property
    def is_text(self) -> bool:
        return self.key in (TEXT, LINK)

    @property
    def is_fixed(self) -> bool:
        """Whether the text is identical across distinct pages."""
        return self.literal is not None and self.origin is None

    def descendants(self) -> Iterator[Term]:
        """Yield this term and all its descendants, parents before children."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += term.children

    def __str__(self) -> str:
        inner = "".join(map(str, self.children))
        if self.is_text:
            inner = self.key if self.literal is None else "#fixed"
        elif self.key not in (PAGE, GROUP):
            inner = f"<{self.key}>{inner}</>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


def build_expression(tokens: Sequence[Token]) -> Term:
    """Build the expression tree for one page, omitting elements without text."""
    stack = [Term(PAGE, [])]
    origin = _hash_text("".join([value for _, value in tokens]))
    for position, (kind, value) in enumerate(tokens):
        if kind == OPEN:
            stack.append(Term(value, []))
            continue
        if kind == CLOSE:
            term = stack.pop()
            term.children = _folded(term.children)
        else:
            term = Term(
                kind,
                [],
                _hash_text(value),
                origin,
                len(value),
                blocks=[(position, value)],
            )
        if term.chars:
            stack[-1].children.append(term)
            stack[-1].chars += term.chars
    stack[0].children = _folded(stack[0].children)
    return stack[0]


def generalise(term: Term, other: Term, same_page: bool = False) -> Term:
    """Merge ``other`` into ``term`` in place and return it, now matching both. ``other`` must not be reused."""
    if term.literal != other.literal:
        term.literal = None
    if term.origin != other.origin:
        term.origin = None
    term.chars += other.chars
    term.loose_chars += other.loose_chars
    term.partial |= other.partial
    term.optional |= other.optional
    term.repeated |= other.repeated
    if same_page:
        term.blocks += other.blocks
    else:
        term.pages += other.pages
    if term.children or other.children:
        merged = []
        for left, right in align(term.children, other.children):
            merged.append(
                generalise(left, right, same_page) if left and right else left or right
            )
            merged[-1].optional |= not (left and right)
            term.partial |= merged[-1].partial
        term.children = merged
        if len(merged) > MAX_CHILDREN and (
            excess := _find_excess_terms(merged, term.pages, MAX_CHILDREN)
        ):
            term.children = [child for child in merged if child not in excess]
            term.loose_chars += sum(map(_count_content_chars, excess))
            term.partial = True
    return term


def align(
    left: Sequence[Term], right: Sequence[Term]
) -> Iterable[tuple[Term | None, Term | None]]:
    """Align two sequences into ordered pairs of matching terms. Unmatched terms are paired with ``None``."""
    if _keys(left) == _keys(right):
        return zip(left, right)
    if len(left) + len(right) > MAX_CHILDREN:
        # Structure alone is ambiguous in long sequences, so anchor the alignment on text shared by both sides.
        lhashes, rhashes = (
            {_first_text_hash(term) for term in side if term.key != GROUP}
            for side in (left, right)
        )
        anchors = lhashes & rhashes - {None}
        return _align_hirschberg(
            _group_to_match(left, right, anchors), _group_to_match(right, left, anchors)
        )
    left, right = _group_to_match(left, right), _group_to_match(right, left)
    return _align_dp(
        left, right, [[_similarity(term, other) for other in right] for term in left]
    )


def dumps(wrapper: Term) -> str:
    """Serialize a wrapper to JSON, keeping all terms found in most pages and at most :data:`MAX_TERMS` rare terms."""
    excess = _find_excess_terms(wrapper.descendants(), wrapper.pages, MAX_TERMS)

    def encode_term(term: Term) -> list:
        children = [
            encode_term(child) for child in term.children if child not in excess
        ]
        loose_chars = term.loose_chars + sum(
            _count_content_chars(child) for child in term.children if child in excess
        )
        partial = (
            term.partial
            or len(children) < len(term.children)
            or any(child[-1] for child in children)
        )
        attributes = [
            term.literal,
            term.origin,
            term.chars,
            term.pages,
            term.optional,
            term.repeated,
        ]
        return [term.key, children, *attributes, loose_chars, partial]

    return json.dumps(encode_term(wrapper), separators=(",", ":"))


def loads(text: str) -> Term:
    """Deserialize a wrapper from JSON produced by :func:`dumps`."""

    def decode_term(key: str, children: list, *attributes) -> Term:
        return Term(key, [decode_term(*child) for child in children or ()], *attributes)

    return decode_term(*json.loads(text))


def texts_by_path(page: Term, host: str) -> Iterator[tuple[int, Term]]:
    """Yield ``(path hash, term)`` for each text term in a page. The hash covers the host and the term's key path."""
    stack = [(_hash_text(host), page)]
    while stack:
        path_hash, term = stack.pop()
        if term.key != GROUP:
            path_hash = xxhash.xxh3_64_intdigest(term.key.encode(), path_hash)
        if term.is_text:
            yield path_hash, term
        stack += [(path_hash, child) for child in term.children]


def _find_excess_terms(terms: Iterable[Term], page_count: int, limit: int) -> set[Term]:
    """Return the rare terms to prune to fit ``limit``, preferring to keep fixed text, then higher page counts."""
    rare_terms = [term for term in terms if 2 * term.pages <= page_count]
    if len(rare_terms) <= limit:
        return set()
    ranks = {
        term: (any(node.is_fixed for node in term.descendants()), term.pages)
        for term in rare_terms
    }
    cutoff = sorted(ranks.values(), reverse=True)[limit]
    return {term for term in rare_terms if ranks[term] <= cutoff}


def _count_content_chars(term: Term) -> int:
    """Count the characters of variable text under a term, excluding links and boilerplate."""
    if term.key == LINK or term.key.startswith(BOILERPLATE_MARKER) or term.is_fixed:
        return 0
    return (
        term.chars
        if term.is_text
        else term.loose_chars + sum(map(_count_content_chars, term.children))
    )


def _first_text_hash(term: Term) -> int | None:
    while term.children:
        term = term.children[0]
    return term.literal


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode())


def _keys(terms: Sequence[Term]) -> list:
    return [
        tuple(_keys(term.children)) if term.key == GROUP else term.key for term in terms
    ]


def _similarity(term: Term, other: Term) -> float:
    """Return 0 for incompatible terms, otherwise 1 plus the Jaccard similarity of their child keys."""
    if term.key != other.key or term.key == GROUP and _keys([term]) != _keys([other]):
        return 0
    term_keys = {child.key for child in term.children}
    other_keys = {child.key for child in other.children}
    return (
        2
        if term_keys == other_keys
        else 1 + len(term_keys & other_keys) / len(term_keys | other_keys)
    )


def _is_similar(term: Term, other: Term) -> bool:
    return (
        term.key == other.key
        and len(term.children) <= MAX_CHILDREN
        and _similarity(term, other) > 1.5
    )


def _merge_repeats(units: Iterable[Sequence[Term]]) -> list[Term]:
    """Merge similar term sequences into one repeated term, starting a new one when the size limit is exceeded."""
    merged = []
    for unit in units:
        if merged and not any(
            any(islice(term.descendants(), _MAX_REPEAT_TERMS, None))
            for term in merged[-1]
        ):
            for term, other in zip(merged[-1], unit):
                generalise(term, other, same_page=True)
        else:
            merged.append(unit)
    return [
        replace(_make_group(unit) if len(unit) > 1 else unit[0], repeated=True)
        for unit in merged
    ]


def _folded(terms: list[Term]) -> list[Term]:
    """Collapse each run of similar terms, or of similar short sequences, into one repeated term."""
    for width in range(1, _MAX_GROUP + 1):
        if len(terms) < 2 * width:
            break
        collapsed, start = [], 0
        while start < len(terms):
            unit = terms[start : start + width]
            end = start + width
            while end + width <= len(terms) and all(
                map(_is_similar, unit, terms[end : end + width])
            ):
                end += width
            if (
                end - start
                < (_LAYOUT_REPEATS if unit[0].key in _LAYOUT_KEYS else 2) * width
            ):
                collapsed.append(terms[start])
                start += 1
            else:
                collapsed += _merge_repeats(batched(terms[start:end], width))
                start = end
        terms = collapsed
    return terms


def _make_group(terms: Sequence[Term]) -> Term:
    return Term(
        GROUP,
        list(terms),
        chars=sum(term.chars for term in terms),
        pages=max(term.pages for term in terms),
    )


def _group_to_match(
    terms: Sequence[Term], others: Sequence[Term], anchors: Collection[int] = ()
) -> Sequence[Term]:
    """Group each run in ``terms`` that matches the keys of a group in ``others`` and contains no anchor."""
    for pattern in dict.fromkeys(
        key for key in _keys(others) if key and isinstance(key, tuple)
    ):
        keys, grouped, start = _keys(terms), [], 0
        while start < len(terms):
            found = tuple(keys[start : start + len(pattern)]) == pattern
            found = found and not any(
                _first_text_hash(term) in anchors
                for term in terms[start : start + len(pattern)]
            )
            grouped.append(
                _make_group(terms[start : start + len(pattern)])
                if found
                else terms[start]
            )
            start += len(pattern) if found else 1
        terms = grouped
    return terms


def _align_hirschberg(
    left: Sequence[Term], right: Sequence[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Compute an optimal alignment of sequences of any length in linear memory (Hirschberg, 1975)."""
    if len(left) < 2 or len(left) * len(right) <= _TABLE_CELLS:
        yield from _align_dp(
            left, right, [row.tolist() for row in _anchored_gains(left, right)]
        )
        return
    head = left[: len(left) // 2]
    tail = left[len(left) // 2 :]
    split_index = np.argmax(
        _prefix_scores(head, right) + _prefix_scores(tail[::-1], right[::-1])[::-1]
    )
    yield from _align_hirschberg(head, right[:split_index])
    yield from _align_hirschberg(tail, right[split_index:])


def _prefix_scores(left: Sequence[Term], right: Sequence[Term]) -> np.ndarray:
    """Return the best alignment score of ``left`` against each prefix of ``right``."""
    scores = np.zeros(len(right) + 1)
    for match_scores in _anchored_gains(left, right):
        scores[1:] = np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + match_scores)
        )
    return scores


def _anchored_gains(
    left: Sequence[Term], right: Sequence[Term]
) -> Iterator[np.ndarray]:
    """Yield each left term's similarity to all right terms, doubled where both start with the same text."""
    signatures = {}
    signature_ids = np.zeros(len(right), int)
    for i, term in enumerate(right):
        signature_ids[i], _ = signatures.setdefault(
            (term.key, *_keys(term.children)), (len(signatures), term)
        )
    text_hashes = np.array([_first_text_hash(term) or 0 for term in right], np.uint64)
    for left_term in left:
        scores = np.array(
            [_similarity(left_term, other) for _, other in signatures.values()], float
        )[signature_ids]
        if text_hash := _first_text_hash(left_term):
            scores[text_hashes == text_hash] *= 2
        yield scores


def _align_dp(
    left: Sequence[Term], right: Sequence[Term], scores: list[list[float]]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Compute the highest-scoring alignment by dynamic programming over suffixes."""
    dp = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            dp[i][j] = max(dp[i + 1][j], dp[i][j + 1], dp[i + 1][j + 1] + scores[i][j])
    i = j = 0
    while i < len(left) or j < len(right):
        if (
            i < len(left)
            and j < len(right)
            and scores[i][j]
            and dp[i][j] == dp[i + 1][j + 1] + scores[i][j]
        ):
            yield left[i], right[j]
            i, j = i + 1, j + 1
        elif i < len(left) and dp[i][j] == dp[i + 1][j]:
            yield left[i], None
            i += 1
        else:
            yield None, right[j]
            j += 1
