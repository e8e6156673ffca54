"""Encode text with a ``tokenizers`` vocabulary inside Spark tasks.

Most words in a corpus are repeats, so texts are split into segments at the tokenizer's own boundaries and each
segment's token ids are kept in a bounded per-worker cache. Only cache misses are sent to the tokenizer.
"""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from nestlake.llm.texts import to_binary_array, split_batches, to_bytes_and_offsets

# A batch of documents, its concatenated token ids, and the offsets that delimit each document's ids.
EncodedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]

ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 4 << 20
_TABLE_BYTES, _TABLE_SLOTS = 40 << 20, 6_000_000
_PIECES_PER_CALL = 64

# Tokenizer steps that allow segments to be encoded independently: they use no context beyond a word and insert nothing.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)

_IS_ALPHANUMERIC = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)

# Code point ranges of three-byte UTF-8 characters: the blocks covering all whitespace, CJK punctuation (comma, period
# and fullwidth comma), and the letters that precede that punctuation (hiragana, katakana and ideographs).
_MULTIBYTE_SPACE_RANGES = (
    (0x1680, 0x1680),
    (0x180E, 0x180E),
    (0x2000, 0x206F),
    (0x3000, 0x3000),
    (0xFEFF, 0xFEFF),
)
_MULTIBYTE_PUNCTUATION_RANGES = ((0x3001, 0x3002), (0xFF0C, 0xFF0C))
_MULTIBYTE_LETTER_RANGES = ((0x3041, 0x3096), (0x30A1, 0x30FA), (0x4E00, 0x9FA5))


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def make_batch_encoder(
    spark: SparkSession, vocabulary_path: str, eos_id: int
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[EncodedBatch]]:
    """Return a task function that encodes each batch's non-null ``text`` and appends ``eos_id`` to each document.

    The vocabulary file is read on the driver and broadcast. Workers reuse broadcast values across tasks, so storing the
    encoder alongside the definition also preserves its cache.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(vocabulary_path).read_text(encoding="utf-8")}
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        for batch in split_batches(batches, "text", _CHUNK_BYTES):
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = Encoder(
                    broadcast.value["definition"], eos_id
                )
            yield batch, *broadcast.value["encoder"].encode(batch["text"])
            pa.default_memory_pool().release_unused()

    return encode


class Encoder:
    """Caching encoder that produces exactly the tokenizer's ids, without special tokens.

    Special token strings in the input are encoded as ordinary text. Texts are tokenized whole if the tokenizer's steps
    aren't known to be safe to apply word by word.
    """

    def __init__(
        self, definition: str, eos_id: int, max_cache_bytes: int = _TABLE_BYTES
    ) -> None:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(definition) | dict.fromkeys(
            ("truncation", "padding", "post_processor")
        )
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        self._tokenizer.encode_special_tokens = True
        self._by_word = _can_split_on_words(config)
        self._end_id = eos_id
        self._table_bytes = max_cache_bytes
        self._id_type = np.min_scalar_type(
            max(eos_id, *self._tokenizer.get_vocab().values())
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids in the smallest dtype that fits, and the offsets that delimit each text."""
        data, text_offsets = to_bytes_and_offsets(texts)
        is_boundary = self._may_cut(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        id_bytes, id_byte_offsets = to_bytes_and_offsets(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        offsets = (
            id_byte_offsets[np.searchsorted(boundaries, text_offsets)]
            // self._id_type.itemsize
        )
        return np.insert(
            id_bytes.view(self._id_type), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[_find_word_ends(data)] = is_boundary[
            _find_multibyte_word_ends(data)
        ] = self._by_word
        return is_boundary

    def _ids_of(self, unique_segments: pa.Array) -> pa.Array:
        """Return each segment's token ids as bytes, using a direct-mapped cache with one entry per hash slot."""
        if self._pieces.nbytes + self._ids.nbytes > self._table_bytes:
            self._forget()
        slots = (
            np.fromiter(
                map(hash, unique_segments.to_numpy(zero_copy_only=False)), np.int64
            )
            % _TABLE_SLOTS
        )
        entries = self._entries[slots]
        cache_misses = np.flatnonzero(
            pc.not_equal(self._pieces.take(entries), unique_segments)
        )
        entries[cache_misses] = self._entries[slots[cache_misses]] = len(
            self._pieces
        ) + np.arange(len(cache_misses))
        self._pieces = pa.concat_arrays(
            [self._pieces, new_segments := unique_segments.take(cache_misses)]
        )
        self._ids = pa.concat_arrays([self._ids, self._tokenized(new_segments)])
        return self._ids.take(entries)

    def _forget(self) -> None:
        self._entries = np.zeros(_TABLE_SLOTS, np.int32)
        self._pieces = self._ids = pa.array([b""])

    def _tokenized(self, segments: pa.Array) -> pa.Array:
        """Tokenize segments and return each one's token ids as bytes.

        The overhead of a call equals the cost of a word, so segments that can be split apart again share one call.
        """
        data, byte_offsets = to_bytes_and_offsets(segments)
        char_offsets = np.append(0, np.cumsum((data & 0xC0) != 0x80))[byte_offsets]
        is_call_boundary = ~self._may_cut(data)[byte_offsets]
        is_call_boundary[::_PIECES_PER_CALL] = True
        ids, token_starts = array("I"), array("q")
        for start, stop in pairwise(np.flatnonzero(is_call_boundary)):
            text, base = data[
                byte_offsets[start] : byte_offsets[stop]
            ].tobytes().decode(), int(char_offsets[start])
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids.fromlist(encoding.ids)
            token_starts.fromlist([base + offset for offset, _ in encoding.offsets])
        return to_binary_array(
            np.array(ids, self._id_type), np.searchsorted(token_starts, char_offsets)
        )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Find safe word boundaries: a space or newline after a visible character, or a period or comma after a letter."""
    candidates = np.flatnonzero(
        (data == ord(" "))
        | (data == ord("\n"))
        | (data == ord("."))
        | (data == ord(","))
    )
    candidates = candidates[np.searchsorted(candidates, 2) :]
    prev_byte = data[candidates - 1]
    lead_byte = data[candidates - 2]
    # No two-byte character from U+00C0 on is whitespace, and up to U+00FF all except × and ÷ are letters.
    after_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )
    after_letter = _IS_ALPHANUMERIC[prev_byte] | (lead_byte == 0xC3) & (
        prev_byte != 0x97
    ) & (prev_byte != 0xB7)
    return candidates[after_letter | after_visible & (data[candidates] <= ord(" "))]


def _find_multibyte_word_ends(data: np.ndarray) -> np.ndarray:
    """Find word boundaries after three-byte characters, so long Asian-script text isn't tokenized in one call."""
    starts = np.flatnonzero(data >> 4 == 0xE)
    high, middle, low = (data[starts + offset].astype(np.uint16) for offset in range(3))
    code_points = high << 12 | (middle & 0x3F) << 6 | low & 0x3F

    def in_ranges(ranges: Iterable[tuple[int, int]]) -> np.ndarray:
        return np.any(
            [(code_points >= first) & (code_points <= last) for first, last in ranges],
            axis=0,
        )

    ends = starts + 3
    next_byte = data.take(ends, mode="clip")
    is_end = ~in_ranges(_MULTIBYTE_SPACE_RANGES) & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    is_end[:-1] |= (
        in_ranges(_MULTIBYTE_LETTER_RANGES)[:-1]
        & in_ranges(_MULTIBYTE_PUNCTUATION_RANGES)[1:]
        & (ends[:-1] == starts[1:])
    )
    return ends[is_end]


def _can_split_on_words(definition: dict) -> bool:
    def matches_any(step: dict, specs: Iterable[dict]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    def get_steps(key: str, sequence_key: str) -> list[dict]:
        return (
            definition[key].get(sequence_key, [definition[key]])
            if definition.get(key)
            else []
        )

    splitter, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    other_steps = get_steps("normalizer", "normalizers") + remaining_steps
    dropout = definition["model"].get("dropout")
    return (
        not dropout
        and matches_any(splitter, _SPLITTING_STEPS)
        and all(matches_any(step, _LOCAL_STEPS) for step in other_steps)
    )
