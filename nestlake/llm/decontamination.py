"""Detect benchmark passages in training documents using spaced seeds, which tolerate word substitutions.

A mask selects a subset of a few consecutive words, and their hash is a seed. Documents and benchmark items are joined
on their seeds, and each candidate match is verified by comparing the surrounding words position by position. A
size-capped Bloom filter drops non-matching seeds, which is nearly all of them, before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    bit_or,
    ceil,
    col,
    expr,
    least,
    lit,
    shiftleft,
)
from pyspark.sql.types import StructType

from nestlake.functions.arrays import bind_once
from nestlake.llm.texts import document_key, to_keyed_rows, split_batches, sanitize_text
from nestlake.scratch import materialize

# For any 3 substitutions in 16 words, one of these masks still matches (Kucherov, Noé and Roytberg, 2005).
MASKS = ("#######", "###-#-###", "###--#--###", "##---#-#--###")
# Masks for short items: one still matches for any 1 substitution in 8 words or 2 substitutions in 11.
SHORT_MASKS = ("###-###", "#####-#", "#--#####", "###-#--##")

_NOT_WORD_CHARACTERS = r"[^\pL\pN\pM]+"
# Matches one character and its combining marks in scripts written without spaces between words.
_UNSPACED_CHARACTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}"
    r"\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}\p{Balinese}]\pM*"
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PORTION_BYTES = 8 << 20
_SEEDS_AT_ONCE = 1 << 15

# A seed's low bits select a 64-bit Bloom filter cell, and the six bits at each of these offsets select a bit in it.
_FILTER_SHIFTS = (58, 52, 46, 40)
_MAX_FILTER_CELLS = 1 << 22


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination thresholds: at least ``min_matches`` of ``window`` aligned words must match.

    Items shorter than the window require the same match ratio, rounded up, and are also searched for with
    ``short_masks``. Items with fewer than ``min_item_words`` words are ignored because they could match by chance. The
    default masks have no false negatives at the default thresholds; other thresholds need their own masks.
    """

    masks: tuple[str, ...] = MASKS
    window: int = 16
    min_matches: int = 13
    min_item_words: int = 8
    short_masks: tuple[str, ...] = SHORT_MASKS

    def __post_init__(self) -> None:
        if max(map(len, self.masks)) > self.window or self.lead + self.window > 63:
            raise ValueError(
                "every mask must fit the window, and the words compared around a hit must be under 64"
            )

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed match within a window."""
        return self.window - min(map(len, self.masks + self.short_masks))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per document with its ``doc_id``, a ``contaminated`` flag and any match details.

    ``benchmark`` has ``item_id`` and ``text`` columns. The details are the smallest matching ``item_id``, the
    zero-based start of the first verified seed (``first_word``), and the ``matched_words`` count of the best window.

    Text is split on whitespace, lowercased and stripped of punctuation. In scripts without spaces, such as Chinese,
    Japanese and Thai, each character with its combining marks is a word. Null and empty text never matches on either
    side, and an empty benchmark flags no documents. Rows with duplicate IDs are each evaluated on their own text, which
    is searched in full.
    """
    joined = docs.select(document_key().alias("key")).join(
        _find_benchmark_matches(docs, benchmark, config), "key", "left"
    )
    is_contaminated = col("matched_words").isNotNull().alias("contaminated")
    return joined.select(
        "key.doc_id", is_contaminated, "item_id", "first_word", "matched_words"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all columns."""
    return (
        to_keyed_rows(docs)
        .join(
            _find_benchmark_matches(docs, benchmark, config).select("key"),
            "key",
            "left_anti",
        )
        .select("row.*")
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return match details per document ``key``, materialized so Spark broadcasts them only if they are small."""
    all_masks = config.masks + config.short_masks
    required_matches = ceil(
        least("n_words", lit(config.window)) * config.min_matches / config.window
    )
    is_short = col("needed") < config.min_matches
    # Deduplicate passages shared by several items, so benchmark boilerplate doesn't cause join fan-out.
    item_seeds = materialize(
        _extract_seeds(
            benchmark, col("item_id"), config, all_masks, outside=1, screen=None
        )
        .filter(col("n_words") >= config.min_item_words)
        .withColumns({"item_context": col("context"), "needed": required_matches})
        .filter(is_short | (col("mask") < len(config.masks)))
        .groupBy("seed", "item_context", "needed")
        .agg(F.min("key").alias("item_id"))
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )
    masks = config.masks if item_seeds.filter(is_short).isEmpty() else all_masks
    hits = _extract_seeds(
        docs, document_key(), config, masks, outside=0, screen=bloom_filter
    ).join(item_seeds, "seed")
    verified = hits.withColumn("matched_words", _max_window_matches(config)).filter(
        "matched_words >= needed"
    )
    return materialize(
        verified.groupBy("key").agg(
            F.min("item_id").alias("item_id"),
            F.min("position").alias("first_word"),
            F.max("matched_words").alias("matched_words"),
        )
    )


def _max_window_matches(config: OverlapConfig) -> Column:
    """Return the maximum number of aligned word matches between ``context`` and ``item_context`` in any window."""
    word_matches = [
        col("context")[i] == col("item_context")[i]
        for i in range(config.lead + config.window)
    ]
    bitmap = reduce(
        add,
        [shiftleft(match.cast("bigint"), i) for i, match in enumerate(word_matches)],
    )
    windows = [((1 << config.window) - 1) << start for start in range(config.lead + 1)]
    return array_max(
        bind_once(
            bitmap,
            lambda bits: array(*[bit_count(bits.bitwiseAND(w)) for w in windows]),
        )
    )


def _extract_seeds(
    rows: DataFrame,
    key: Column,
    config: OverlapConfig,
    masks: tuple[str, ...],
    outside: int,
    screen: Broadcast | None,
) -> DataFrame:
    """Return one ``seed`` row per text, ``mask`` and ``position``, with the surrounding word hashes as ``context``.

    ``screen`` is an optional broadcast Bloom filter that seeds must pass. Context positions beyond the text are padded
    with ``outside``, which must differ between the two sides of the join.
    """

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deltas = np.arange(-config.lead, config.window)
        mask_lengths = np.array([len(mask) for mask in masks])
        for batch in split_batches(batches, "text", _PORTION_BYTES):
            word_hashes, offsets = _hash_words(batch["text"])
            for positions, seeds, mask_ids in _iter_masked_hashes(
                word_hashes, masks, screen and screen.value
            ):
                row_indices = np.searchsorted(offsets, positions, side="right") - 1
                start = offsets[row_indices]
                end = offsets[row_indices + 1]
                indices = positions[:, None] + deltas
                in_bounds = (indices >= start[:, None]) & (indices < end[:, None])
                context = np.where(
                    in_bounds,
                    word_hashes.take(indices, mode="clip").astype(np.int32),
                    outside,
                ).ravel()
                columns = {
                    "key": batch["key"].take(row_indices),
                    "mask": mask_ids,
                    "position": positions - start,
                    "n_words": end - start,
                    "seed": seeds.view(np.int64),
                    "context": pa.FixedSizeListArray.from_arrays(
                        context, len(deltas)
                    ).cast(pa.list_(pa.int32())),
                }
                yield pa.record_batch(columns).filter(
                    pa.array(positions + mask_lengths[mask_ids] <= end)
                )

    texts = rows.select(key.alias("key"), sanitize_text("text").alias("text"))
    seed_schema = StructType.fromDDL(
        "mask bigint, position bigint, n_words bigint, seed bigint, context array<int>"
    )
    return texts.mapInArrow(
        generate_seeds, StructType([texts.schema["key"], *seed_schema])
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offsets into it. Each distinct token is normalized once."""
    token_lists = pc.utf8_split_whitespace(texts)
    tokens = token_lists.values.dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), _NOT_WORD_CHARACTERS, ""
    )
    word_lists = pc.ascii_split_whitespace(
        pc.replace_substring_regex(normalized, _UNSPACED_CHARACTER, r" \0 ")
    )
    words = word_lists.values.dictionary_encode()
    vocab_bytes = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    hashed = pa.ListArray.from_arrays(
        word_lists.offsets, vocab_hashes[words.indices.to_numpy()]
    ).take(tokens.indices)
    hashes = hashed.values.to_numpy()
    offsets = hashed.offsets.to_numpy()[token_lists.offsets.to_numpy()]
    empty_indices = np.flatnonzero(hashes == xxhash.xxh3_64_intdigest(b""))
    return np.delete(hashes, empty_indices), offsets - np.searchsorted(
        empty_indices, offsets
    )


def _iter_masked_hashes(
    hashes: np.ndarray, masks: tuple[str, ...], bloom_filter: np.ndarray | None
) -> Iterator[list[np.ndarray]]:
    """Yield the start position, hash and mask index of each seed that passes the Bloom filter, in bounded batches."""
    for start in range(0, len(hashes), _SEEDS_AT_ONCE):
        results = []
        for mask_id, mask in enumerate(masks):
            count = max(min(_SEEDS_AT_ONCE, len(hashes) - start - len(mask) + 1), 0)
            seeds = np.full(count, mask_id, np.uint64)
            for offset in (offset for offset, char in enumerate(mask) if char == "#"):
                seeds *= _MULTIPLIER
                seeds += hashes[start + offset : start + offset + count]
            indices = (
                np.arange(count)
                if bloom_filter is None
                else _probe_bloom_filter(seeds, bloom_filter)
            )
            results.append(
                (start + indices, seeds[indices], np.full(len(indices), mask_id))
            )
        yield [np.concatenate(column) for column in zip(*results)]


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the seeds, capped at 32 MiB.

    A fuller filter passes more false positives to the join, but never produces false negatives.
    """
    cells = np.zeros(
        min(4 << item_seeds.count().bit_length(), _MAX_FILTER_CELLS), np.int64
    )
    bits_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    cell_bits = (
        item_seeds.groupBy(col("seed").bitwiseAND(len(cells) - 1))
        .agg(bit_or(expr(bits_sql)))
        .toArrow()
    )
    cells[cell_bits[0].to_numpy()] = cell_bits[1].to_numpy()
    return cells


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    seeds = seeds.view(np.int64)
    cells = bloom_filter.take(seeds & (len(bloom_filter) - 1))
    indices = np.flatnonzero(cells != 0)
    for shift in _FILTER_SHIFTS:
        indices = indices[
            (cells[indices] >> (seeds[indices] >> shift & 63) & 1).astype(bool)
        ]
    return indices
