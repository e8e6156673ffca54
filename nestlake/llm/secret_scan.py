"""Secret detection and redaction using only Spark built-ins, in a single pass without a shuffle.

Three regexes detect known secret formats. Any other long run of key characters is reported as kind ``random`` if a
:class:`~nestlake.llm.randomness.RandomnessModel` scores it as much more likely to be random than an identifier.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    get,
    greatest,
    isnotnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from nestlake.functions.arrays import bind_once, prefix_scan
from nestlake.llm.randomness import ALPHABET, RandomnessModel

SECRET_KINDS = ("assign", "access", "hex", "random")
REDACTION_MARKER = "[REDACTED]"

# Patterns for credential assignments, access key ids and long hexadecimal strings. Capture group 1 is the secret.
_SECRET_NAME = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*"""
_ASSIGNED_VALUE = r"""[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY = "(AKIA[A-Z0-9]{16,})"
_HEX_DIGITS = "0123456789abcdef"
_MIN_ASSIGNED, _MIN_HEX = 6, 24

_BLOCK_CHARACTERS = 256


@dataclass(frozen=True)
class SecretScanner:
    """Secret scanner whose trained ``model`` flags runs of at least ``min_length`` that reach ``min_score`` nats."""

    model: RandomnessModel
    min_length: int = 16
    min_score: float = 10.0

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and :meth:`spans` for every input row, including rows with null or duplicate ids."""
        return docs.select("doc_id", self.spans(col("text")).alias("spans"))

    def redact(self, docs: DataFrame, marker: str = REDACTION_MARKER) -> DataFrame:
        """Replace each secret in ``text`` with ``marker``, preserving all rows and columns.

        Only the value of an assignment is redacted, and overlapping or adjacent secrets are merged into one marker.
        Null text and text without secrets are unchanged.
        """
        text = col("text")

        def replace_spans(spans: Column, max_ends: Column, blocks: Column) -> Column:
            def build_fragment(span: Column, i: Column) -> Column:
                previous_end = coalesce(get(max_ends, i - 1), lit(0))
                preceding_text = _substring_from_blocks(
                    blocks, previous_end, span.start
                )
                return when(
                    (i == 0) | (span.start > previous_end),
                    concat(preceding_text, lit(marker)),
                )

            trailing_text = _substring_from_blocks(
                blocks, array_max(max_ends), size(blocks) * _BLOCK_CHARACTERS
            )
            return concat(
                array_join(transform(spans, build_fragment), ""), trailing_text
            )

        def redact_text(spans: Column) -> Column:
            def redact_blocks(blocks: Column) -> Column:
                return bind_once(
                    _running_max_end(spans),
                    lambda max_ends: replace_spans(spans, max_ends, blocks),
                )

            return when(size(spans) == 0, text).otherwise(
                bind_once(_blocks(text), redact_blocks)
            )

        return docs.withColumn(
            "text", bind_once(self.spans(text, with_names=False), redact_text)
        )

    def spans(self, text: Column, with_names: bool = True) -> Column:
        """Return all secrets in ``text`` as ``kind``, ``start`` and exclusive ``end``, in zero-based code points.

        An assignment's span covers the full match, or only the value if ``with_names`` is false. Spans of the same kind
        don't overlap. Spans are sorted by start, then in :data:`SECRET_KINDS` order. A ``random`` span contained in
        another span is dropped, and strings without a letter are never ``random``. Null or empty text has no spans.
        """
        text = coalesce(text, lit(""))

        def is_random(value: Column) -> Column:
            return value.rlike("[A-Za-z]") & (self.model.score(value) >= self.min_score)

        def has_min_length(value: Column) -> Column:
            return F.length(value) >= _MIN_ASSIGNED

        key_pattern = f"([{ALPHABET}]{{{self.min_length},}}={{0,2}})"
        matches = concat(
            _find_match_spans(
                text,
                "assign",
                _SECRET_NAME + _ASSIGNED_VALUE,
                _ASSIGNED_VALUE,
                has_min_length,
                with_names,
            ),
            _find_match_spans(text, "access", _ACCESS_KEY, _ACCESS_KEY),
            _find_match_spans(
                text,
                "hex",
                f"([{_HEX_DIGITS}]{{{_MIN_HEX},}})",
                _build_run_pattern(_HEX_DIGITS, _MIN_HEX),
            ),
            _find_match_spans(
                text,
                "random",
                key_pattern,
                _build_run_pattern(ALPHABET, self.min_length),
                is_random,
            ),
        )

        def drop_redundant_spans(spans: Column) -> Column:
            def build_keep_predicate(
                max_ends: Column,
            ) -> Callable[[Column, Column], Column]:
                return (
                    lambda span, i: (span.kind != "random")
                    | (i == 0)
                    | (span.end > get(max_ends, i - 1))
                )

            return bind_once(
                _running_max_end(spans),
                lambda max_ends: F.filter(spans, build_keep_predicate(max_ends)),
            )

        return transform(
            bind_once(sort_array(matches), drop_redundant_spans),
            lambda span: span.dropFields("rank"),
        )


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    prefilter_pattern: str,
    predicate: Callable[[Column], Column] = isnotnull,
    use_full_match: bool = False,
) -> Column:
    """Return spans for the leftmost non-overlapping matches whose trailing capture group 1 satisfies ``predicate``.

    Each span covers that group, or the entire match if ``use_full_match`` is set. Spark returns matched text but not
    offsets, so each match is extracted along with all text since the previous one. The prefix sums of these segment
    lengths give the end offsets. ``prefilter_pattern`` is a much cheaper regex that must match if ``pattern`` does.
    """
    rank = lit(SECRET_KINDS.index(kind)).alias("rank")
    kind_col = lit(kind).alias("kind")

    def extract_span(segment: Column, end: Column) -> Column:
        def build_span_if_valid(secret: Column) -> Column:
            start = end - F.length(
                regexp_extract(segment, pattern, 0) if use_full_match else secret
            )
            return when(
                predicate(secret),
                struct(start.alias("start"), rank, end.alias("end"), kind_col),
            )

        return bind_once(regexp_extract(segment, pattern, 1), build_span_if_valid)

    def compute_spans(segments: Column) -> Column:
        ends = prefix_scan(transform(segments, F.length), add)
        return F.filter(zip_with(segments, ends, extract_span), isnotnull)

    candidate_text = when(text.rlike(prefilter_pattern), text).otherwise("")
    return bind_once(
        regexp_extract_all(candidate_text, lit(rf"\G(?s:.*?){pattern}"), 0),
        compute_spans,
    )


def _build_run_pattern(characters: str, length: int) -> str:
    """Build a regex matching text with ``length`` consecutive ``characters``. Shorter runs are scanned only once."""
    return rf"\A(?:[{characters}]{{0,{length - 1}}}+[^{characters}]++)*+[{characters}]{{{length}}}"


def _blocks(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARACTERS}}}"), 0)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Extract ``[start, end)`` from a text's blocks. ``substr`` on the full text would rescan the prefix each time."""
    first, last = ((offset / _BLOCK_CHARACTERS).cast("int") for offset in (start, end))
    block_text = array_join(
        transform(sequence(first, last), lambda index: get(blocks, index)), ""
    )
    return substr(block_text, start % _BLOCK_CHARACTERS + 1, end - start)


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of the spans' end offsets."""
    return prefix_scan(spans.end, greatest)
