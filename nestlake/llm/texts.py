"""Helpers for passing text to Python tasks in bounded batches and keying rows with duplicate or null ids."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_RUN_BYTES = 1 << 20
_WHITE_SPACE = re.compile(rb"\s")


def sanitize_text(text: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with the replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def document_key() -> Column:
    """Build a composite key from ``doc_id`` and the hash of ``text``. It sorts by id, with null ids last."""
    # Keep the fields nullable to match keys read from Parquet. Otherwise a join would cast one side and reshuffle it.
    is_null_id = when(isnull("doc_id"), True)
    text_hash = when(isnotnull("text"), xxhash64("text"))
    return struct(is_null_id.alias("unnamed"), "doc_id", text_hash.alias("text_hash"))


def to_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Return each document's ``key`` and full ``row``, nested in a struct to avoid column name collisions."""
    return docs_df.select(document_key().alias("key"), struct("*").alias("row"))


def map_texts(
    func: Callable[[bytes], Any], result_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each text using an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(content.as_py()) for content in texts], arrow_type)

    return arrow_udf(map_batch, result_type)(coalesce(text, lit("")).cast("binary"))


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Split on ASCII whitespace in chunks of about 1 MB, since a full word list takes ten times the text's memory."""
    start = 0
    while match := _WHITE_SPACE.search(text, start + _RUN_BYTES):
        yield text[start : match.start()].split()
        start = match.end()
    yield text[start:].split()


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the zero-based offsets that delimit each text."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offset_buf, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buf, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the raw bytes of ``values`` between consecutive ``offsets``."""
    byte_offsets = offsets.astype(np.int64, copy=False) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``target_bytes`` of the non-null ``column`` each, exceeding that by at most one value."""
    for batch in batches:
        if batch.num_rows:
            chunk_ids = to_bytes_and_offsets(batch[column])[1][:-1] // target_bytes
            for start, stop in pairwise(
                [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), batch.num_rows]
            ):
                yield batch.slice(start, stop - start)
