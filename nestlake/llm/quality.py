"""Text quality filtering based on word counts and compression ratio bounds.

Repetitive text compresses much better than prose, and encoded or random data much worse. Longer prose also compresses
better, so the bounds depend on text length. Fixed-size chunks expose low-quality sections that the overall ratio hides.
The defaults suit prose in any language. If labels are available, :func:`fit_bands` tightens the bounds for a corpus.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, chain, count, groupby
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, when, xxhash64

from nestlake.llm.texts import map_texts, iter_word_chunks
from nestlake.operators.joins import lookup

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# (min_bytes, min_ratio, max_ratio) for prose, where the ratio is compressed / original size at Zstandard level 3.
# Below 256 bytes the frame overhead exceeds the savings, so there is no useful upper bound.
PROSE_BANDS = (
    (0, 0.32, float("inf")),
    (256, 0.30, 0.90),
    (512, 0.27, 0.80),
    (1024, 0.24, 0.75),
    (2048, 0.22, 0.72),
    (4096, 0.19, 0.70),
    (16384, 0.16, 0.68),
    (65536, 0.12, 0.66),
)

# Number of ratio bins per power-of-two length bucket in the histogram used to fit the bounds.
_RATIO_BINS = 1000

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\v\f\r"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. ``bands`` is sorted by minimum length and starts at 0."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 1024
    max_bad_chunk_share: float = 0.34


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's counts, ``base_failed``, ``kept``, rejection ``reason`` and ``compression_ratio``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    covered by a repeated trigram. ``base_failed`` flags too few words or too many repeated words, so null or empty text
    fails; its ratio is null. Each row is evaluated independently on its full text, without a shuffle.
    """
    metrics = col("measures")
    reason = _rejection_reason(metrics, rules)
    return docs.select("doc_id", _text_metrics_column(rules).alias("measures")).select(
        "doc_id",
        *[metrics[name].alias(name) for name in COUNT_COLUMNS],
        _word_rule_violation(metrics, rules).isNotNull().alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        metrics.ratio.alias("compression_ratio"),
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all columns."""
    return docs.filter(_rejection_reason(_text_metrics_column(rules), rules).isNull())


def fit_bands(
    docs: DataFrame,
    labels: DataFrame,
    rules: QualityRules = QualityRules(),
    good_weight: int = 10,
    min_good: int = 30,
    margin: float = 0.02,
) -> QualityRules:
    """Return ``rules`` with the lower ratio bounds raised to separate bad documents from good ones.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Each power-of-two length bucket gets the
    threshold that maximizes ``bad_rejected - good_weight * good_rejected``, relaxed by the fraction ``margin``.
    Shorter prose compresses worse, so a threshold also applies to all shorter texts. Buckets with fewer than
    ``min_good`` good texts contribute no threshold, and empty inputs leave the bounds unchanged.

    All labelled texts are used, deduplicated by content. A text is good if any of its labels is good. Null ids, null
    labels and empty texts are ignored. No text is shuffled, and only the histogram is collected to the driver.
    """
    histogram_bin = map_texts(
        partial(_histogram_bin, level=rules.level),
        "struct<least bigint, step int>",
        "text",
    )
    binned_docs = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), histogram_bin.alias("cell")
    )
    valid_labels = labels.select(
        "doc_id", col("quality").cast("boolean").alias("good")
    ).dropna()
    histogram = (
        lookup(binned_docs, valid_labels.distinct(), ["doc_id"], "inner")
        .groupBy("text_hash", "cell.least", "cell.step")
        .agg(bool_or("good").alias("good"))
        .groupBy("least", "step")
        .agg(count_if("good"), count_if(~col("good")))
    )
    thresholds = {}
    for min_bytes, rows in groupby(sorted(histogram.collect()), key=itemgetter(0)):
        _, ratio_bins, good_counts, bad_counts = zip(*rows)
        gains = list(
            accumulate(
                n_bad - good_weight * n_good
                for n_good, n_bad in zip(good_counts, bad_counts)
            )
        )
        if min_bytes and sum(good_counts) >= min_good and max(gains) > 0:
            thresholds[min_bytes] = (
                (1 - margin) * (ratio_bins[gains.index(max(gains))] + 1) / _RATIO_BINS
            )

    def build_band(start: int) -> tuple[int, float, float]:
        _, low, high = max(band for band in rules.bands if band[0] <= start)
        return (
            start,
            max(
                [
                    low,
                    *[
                        ratio
                        for min_bytes, ratio in thresholds.items()
                        if min_bytes >= start
                    ],
                ]
            ),
            high,
        )

    starts = {
        *[start for start, _, _ in rules.bands],
        *thresholds,
        *[2 * min_bytes for min_bytes in thresholds],
    }
    return replace(rules, bands=tuple(map(build_band, sorted(starts))))


def _histogram_bin(text: bytes, level: int) -> tuple[int, int]:
    """Return the length rounded down to a power of two (0 if empty) and the ratio bin, with the ratio capped at 1."""
    if not text:
        return 0, 0
    compressed_size = len(
        zstandard.ZstdCompressor(level, write_content_size=False).compress(text)
    )
    return 1 << len(text).bit_length() - 1, min(
        compressed_size * _RATIO_BINS // len(text), _RATIO_BINS
    )


def _rejection_reason(metrics: Column, rules: QualityRules) -> Column:
    """Return the name of the first violated rule, or null if all rules pass."""
    min_ratio, max_ratio = _compression_bounds(metrics.n_bytes, rules)
    min_chunk_ratio, max_chunk_ratio = _compression_bounds(
        lit(rules.chunk_bytes), rules
    )
    bad_chunks = F.filter(
        metrics.chunk_ratios,
        lambda ratio: ~ratio.between(min_chunk_ratio, max_chunk_ratio),
    )
    return (
        _word_rule_violation(metrics, rules)
        .when(metrics.ratio < min_ratio, "repetitive")
        .when(metrics.ratio > max_ratio, "incompressible")
        .when(
            F.size(bad_chunks)
            > rules.max_bad_chunk_share * F.size(metrics.chunk_ratios),
            "bad_chunks",
        )
    )


def _word_rule_violation(metrics: Column, rules: QualityRules) -> Column:
    exceeds_repeat_limit = (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    return when(metrics.n_words < rules.min_words, "few_words").when(
        exceeds_repeat_limit, "repeated_words"
    )


def _compression_bounds(size: Column, rules: QualityRules) -> tuple[Column, Column]:
    band = coalesce(
        *[
            when(size >= start, lit([low, high]))
            for start, low, high in reversed(rules.bands)
        ]
    )
    return band[0], band[1]


def _text_metrics_column(rules: QualityRules) -> Column:
    count_fields = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    schema = f"struct<{count_fields}, n_bytes bigint, ratio double, chunk_ratios array<double>>"
    return map_texts(
        partial(
            _compute_text_metrics, level=rules.level, chunk_bytes=rules.chunk_bytes
        ),
        schema,
        "text",
    )


def _compute_text_metrics(text: bytes, level: int, chunk_bytes: int) -> dict:
    # Encode each word as the index of its first occurrence.
    word_ids = np.fromiter(
        map({}.setdefault, chain.from_iterable(iter_word_chunks(text)), count()),
        np.int32,
    )
    lines = [line for line in text.split(b"\n") if line.strip()]
    compress = zstandard.ZstdCompressor(level, write_content_size=False).compress
    # Align the last chunk with the end of the text so all chunks have equal length. It may overlap the previous one.
    last_start = len(text) - chunk_bytes
    starts = [*range(0, last_start, chunk_bytes), last_start] if last_start > 0 else []
    return {
        "n_words": len(word_ids),
        "word_chars": len(text.translate(None, _WHITE_SPACE + _UTF8_CONTINUATIONS)),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(word_ids),
        "n_bytes": len(text),
        "ratio": len(compress(text)) / len(text) if text else None,
        "chunk_ratios": [
            len(compress(text[start : start + chunk_bytes])) / chunk_bytes
            for start in starts
        ],
    }


def _count_repeated_words(word_ids: np.ndarray) -> int:
    """Count words in repeated trigrams. Sorting makes duplicates adjacent; the first two ids share one int64 key."""
    prefixes = word_ids[:-2].astype(np.int64) << 32 | word_ids[1:-1]
    suffixes = word_ids[2:]
    order = np.lexsort((suffixes, prefixes))
    prefixes = prefixes[order]
    suffixes = suffixes[order]
    equals_next = (prefixes[:-1] == prefixes[1:]) & (suffixes[:-1] == suffixes[1:])
    starts = np.concatenate([order[:-1][equals_next], order[1:][equals_next]])
    is_repeated = np.zeros(len(word_ids), bool)
    for offset in range(3):
        is_repeated[starts + offset] = True
    return int(np.count_nonzero(is_repeated))
