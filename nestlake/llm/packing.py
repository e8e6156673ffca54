"""Pack tokenized documents into training windows using multiway differencing (Karmarkar and Karp, 1982)."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from nestlake.llm.texts import (
    to_binary_array,
    split_batches,
    to_bytes_and_offsets,
    sanitize_text,
)
from nestlake.llm.tokenizing import ID_TYPE, EncodedBatch, make_batch_encoder
from nestlake.session import get_shuffle_partitions

# A slice of an item to pack: (length, index of the item in the input, start offset within the item).
Part = tuple[int, int, int]
# (total length, parts)
Subset = tuple[int, list[Part]]

POOL_DOCUMENTS = 1024

_CHUNK_BYTES = 16 << 20

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    eos_id: int,
    capacity: int = 2048,
    trim: bool = True,
    pool_documents: int = POOL_DOCUMENTS,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``, ``token_ids``
    (little-endian 32-bit integers), ``sequence_id`` and ``offset`` in the sequence. Documents are split at multiples
    of ``capacity``. With ``trim``, a few are split again, which eliminates most padding. Null or empty text encodes to
    just ``eos_id``, rows with null or duplicate ids are packed normally, and empty input produces no rows.
    Sequence ids are not contiguous.

    Pieces are hash-partitioned into one pool per ``pool_documents`` documents, and each pool is packed independently.
    This avoids skew from very long or duplicated texts and makes the result independent of the input partitioning.
    """
    if capacity < 1 or pool_documents < 1:
        raise ValueError("the capacity and the pool size must be positive")
    encode = make_batch_encoder(docs.sparkSession, vocabulary, eos_id)
    num_pools = max(docs.count() // pool_documents, 1)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_pieces(encoded, capacity) for encoded in encode(batches))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = 0
        for pool, pieces in _iter_pool_batches(
            split_batches(batches, "token_ids", _CHUNK_BYTES), 4 * pool_documents
        ):
            windows = pack_windows(pieces["length"].to_numpy().tolist(), capacity, trim)
            next_id = max(next_id, pool << 32)
            yield _build_packed_batch(pieces, windows, next_id)
            next_id += len(windows)

    texts = docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    return (
        texts.mapInArrow(encode_and_split, _PIECE_SCHEMA)
        .withColumn("draw", xxhash64("doc_id", "start", "doc_tokens", "token_ids"))
        .withColumn("pool", pmod("draw", lit(num_pools)).cast("int"))
        .repartitionById(
            min(num_pools, get_shuffle_partitions(docs.sparkSession)), "pool"
        )
        .sortWithinPartitions("pool", "draw")
        .drop("draw")
        .mapInArrow(
            pack_partition, f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint"
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return ``n_tokens`` and ``token_ids`` (padded to ``capacity`` with ``pad_id``) for each ``sequence_id``."""
    ordered_pieces = sort_array(collect_list(struct("offset", "token_ids"))).token_ids
    token_ids = aggregate(
        ordered_pieces, lit(b""), lambda acc, piece: concat(acc, piece)
    )
    padded = rpad(
        token_ids,
        capacity * ID_TYPE.itemsize,
        lit(pad_id.to_bytes(ID_TYPE.itemsize, "little")),
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded.alias("token_ids")
    )


def pack_windows(
    sizes: Sequence[int], capacity: int, trim: bool = True
) -> list[list[Part]]:
    """Bin-pack ``sizes`` into windows of at most ``capacity``. Each size must be between 1 and ``capacity``.

    Items are balanced across the minimum possible number of windows, and windows are added until none overflows. A
    small number of large items can't be balanced evenly, so with ``trim`` the overflow is split off and rebalanced
    before any windows are added.
    """
    parts = [(size, index, 0) for index, size in enumerate(sizes) if size < capacity]
    num_windows = ceil(sum(size for size, _, _ in parts) / capacity)
    while True:
        balanced = merge_by_differencing(
            [[(part[0], [part])] for part in parts], num_windows
        )
        if trim:
            balanced = merge_by_differencing(
                _trim_subsets(balanced, capacity), num_windows
            )
        overflow = sum(load - capacity for load, _ in balanced if load > capacity)
        if not overflow:
            full_windows = [
                [(size, index, 0)]
                for index, size in enumerate(sizes)
                if size == capacity
            ]
            return full_windows + [members for _, members in balanced]
        num_windows += ceil(overflow / capacity)


def merge_by_differencing(
    partitions: Iterable[list[Subset]], num_subsets: int
) -> list[Subset]:
    """Merge partial partitions into at most ``num_subsets`` balanced subsets using the largest differencing method.

    Repeatedly merges the two partitions with the largest spread in subset sums, pairing the largest subsets of one with
    the smallest of the other, until one partition remains. Each partition is a heap of its non-empty subsets, so the
    cost of a merge depends on the smaller partition.
    """

    def make_entry(subsets: list[Subset], max_load: int, index: int) -> tuple:
        min_load = subsets[0][0] if len(subsets) == num_subsets else 0
        return min_load - max_load, index, max_load, subsets

    queue = sorted(
        make_entry(sorted(subsets), max(subsets)[0], i)
        for i, subsets in enumerate(partitions)
        if subsets
    )
    while len(queue) > 1:
        (_, index, max_load, larger), (_, _, other_max_load, smaller) = heapq.heappop(
            queue
        ), heapq.heappop(queue)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        # Each side's largest subsets pair with the other's empty subsets, so only the smallest need merging.
        to_merge = [
            heapq.heappop(larger)
            for _ in range(len(larger) + len(smaller) - num_subsets)
        ]
        for load, members in sorted(smaller):
            if to_merge:
                other_load, other_members = to_merge.pop()
                other_members += members
                load, members = load + other_load, other_members
            heapq.heappush(larger, (load, members))
            max_load = max(max_load, other_max_load, load)
        heapq.heappush(queue, make_entry(larger, max_load, index))
    return queue[0][-1] if queue else []


def _trim_subsets(subsets: Iterable[Subset], capacity: int) -> Iterator[list[Subset]]:
    """Split each subset's overflow off its longest part, if that part is longer than the overflow.

    Yields one partition per overflow slice, then a final partition containing all the subsets after trimming.
    """
    trimmed = []
    for load, members in subsets:
        *shorter_parts, (length, index, start) = sorted(members)
        if 0 < (overflow := load - capacity) < length:
            yield [(overflow, [(overflow, index, start + length - overflow)])]
            load = capacity
            members = [*shorter_parts, (length - overflow, index, start)]
        trimmed.append((load, members))
    yield trimmed


def _pieces(encoded: EncodedBatch, capacity: int) -> pa.RecordBatch:
    batch, ids, doc_offsets = encoded
    doc_tokens = np.diff(doc_offsets)
    piece_counts = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    starts = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    ) * capacity
    piece_offsets = np.append(doc_offsets[doc_indices] + starts, len(ids))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": np.diff(piece_offsets),
            "doc_tokens": doc_tokens[doc_indices],
            "token_ids": to_binary_array(ids, piece_offsets),
        }
    )


def _iter_pool_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(pool, pieces)`` from batches sorted by pool, splitting pools over ``max_rows`` into several batches."""
    current_pool, buffer, num_rows = None, [], 0
    for batch in batches:
        pools = batch["pool"].to_numpy()
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(pools)) + 1), len(pools)]
        ):
            while start < end:
                if buffer and (pools[start] != current_pool or num_rows == max_rows):
                    yield current_pool, pa.concat_batches(buffer)
                    buffer, num_rows = [], 0
                current_pool = int(pools[start])
                slice_length = min(end - start, max_rows - num_rows)
                buffer.append(batch.slice(start, slice_length).drop_columns("pool"))
                start = start + slice_length
                num_rows = num_rows + slice_length
    if buffer:
        yield current_pool, pa.concat_batches(buffer)


def _build_packed_batch(
    pieces: pa.RecordBatch, windows: Sequence[Sequence[Part]], first_id: int
) -> pa.RecordBatch:
    """Build a batch with one row per part, in window order, with token ids widened to 32 bits."""
    lengths, piece_indices, starts = np.array(
        [part for window in windows for part in window]
    ).T
    raw_bytes, byte_offsets = to_bytes_and_offsets(pieces["token_ids"])
    bytes_per_id = byte_offsets[1] // pieces["length"][0].as_py()
    src_ids = raw_bytes.view(f"<u{bytes_per_id}")
    src_starts = byte_offsets[piece_indices] // bytes_per_id + starts
    ids = np.concatenate(
        [src_ids[start : start + length] for start, length in zip(src_starts, lengths)],
        dtype=ID_TYPE,
    )
    part_counts = np.array([len(window) for window in windows])
    offsets = np.cumsum(np.append(0, lengths))
    return pa.record_batch(
        {
            "doc_id": pieces["doc_id"].take(piece_indices),
            "start": pieces["start"].to_numpy()[piece_indices] + starts,
            "length": lengths,
            "doc_tokens": pieces["doc_tokens"].take(piece_indices),
            "token_ids": to_binary_array(ids, offsets),
            "sequence_id": np.repeat(first_id + np.arange(len(windows)), part_counts),
            "offset": offsets[:-1]
            - np.repeat(offsets[np.cumsum(part_counts) - part_counts], part_counts),
        }
    )
