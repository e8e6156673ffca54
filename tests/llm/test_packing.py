"""Test Karmarkar-Karp differencing against a reference implementation, and sequence packing with round trips."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nestlake.llm import queries
from nestlake.llm.packing import (
    assemble_sequences,
    merge_by_differencing,
    pack_windows,
    pack_documents,
)
from nestlake.llm.tokenizing import resolve_vocabulary_path
from tests.helpers import row_multiset
from tests.llm.corpus import EDGE_CASE_DOCS, documents, prose, token_ids, unpack_ids

WORDS = "word_bpe_49k.json"


def loads(sizes, num_bins):
    return sorted(
        load
        for load, _ in merge_by_differencing(
            [[(size, [(size, 0, 0)])] for size in sizes], num_bins
        )
    )


def reference_partition_loads(sizes, num_bins):
    tuples = [[0] * (num_bins - 1) + [size] for size in sizes]
    while len(tuples) > 1:
        tuples.sort(key=lambda sums: sums[-1] - sums[0])
        tuples.append(
            sorted(a + b for a, b in zip(tuples.pop(), reversed(tuples.pop())))
        )
    return [load for load in tuples[0] if load]


def assert_valid_packing(pieces, docs, capacity):
    """Assert that each token is packed once and sequences are filled contiguously from offset 0, within capacity."""
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(unpack_ids(piece.token_ids), piece.start)
    )
    encoded = [(doc_id, token_ids(WORDS, text, 1)) for doc_id, text in docs]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[
            piece.sequence_id
        ] and 0 < 4 * piece.length == len(piece.token_ids)
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity


def test_differencing_on_textbook_example():
    assert loads([8, 7, 6, 5, 4], 2) == [14, 16]
    assert loads([8, 7, 6, 5, 4], 3) == [8, 11, 11]


@pytest.mark.parametrize("count, ways", [(3, 5), (40, 1), (40, 2), (100, 7), (200, 60)])
def test_heap_based_differencing_matches_reference(count, ways):
    sizes = random.Random(count).sample(range(1, 10**12), count)
    assert loads(sizes, ways) == reference_partition_loads(sizes, ways)


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 20), max_size=60), st.booleans())
def test_windows_contain_each_token_once_within_capacity(sizes, trim):
    windows = pack_windows(sizes, 20, trim)
    pieces = [piece for window in windows for piece in window]
    token_positions = sorted(
        (doc_index, start + i)
        for length, doc_index, start in pieces
        for i in range(length)
    )

    assert token_positions == [
        (doc_index, i) for doc_index, size in enumerate(sizes) for i in range(size)
    ]
    assert all(0 < sum(length for length, _, _ in window) <= 20 for window in windows)
    assert (
        max(Counter(doc_index for _, doc_index, _ in pieces).values(), default=0)
        <= 1 + trim
    )


def test_window_count_increases_until_all_windows_fit_capacity():
    assert len(pack_windows([6] * 10, 10, trim=False)) == 10
    assert len(pack_windows([6] * 10, 10, trim=True)) < 8


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_documents_are_packed_without_token_loss(odd_docs):
    pieces = pack_documents(
        odd_docs, resolve_vocabulary_path(WORDS), 1, capacity=512, pool_documents=4
    ).collect()
    assert_valid_packing(pieces, EDGE_CASE_DOCS, 512)


def test_packing_is_independent_of_input_partitioning(spark):
    docs = documents(spark, [(i, prose(i % 50, seed=i % 70)) for i in range(200)])
    single_partition_df, multi_partition_df = (
        pack_documents(
            docs.repartition(n),
            resolve_vocabulary_path(WORDS),
            1,
            64,
            pool_documents=50,
        )
        for n in (1, 3)
    )
    assert row_multiset(single_partition_df) == row_multiset(multi_partition_df)


def test_sequences_are_assembled_in_order_and_padded(spark):
    pieces = pack_documents(
        documents(spark, [(1, "a b"), (2, "c")]),
        resolve_vocabulary_path(WORDS),
        1,
        capacity=7,
    )
    ordered_tokens = [
        token
        for row in pieces.orderBy("offset").collect()
        for token in unpack_ids(row.token_ids)
    ]
    (sequence,) = assemble_sequences(pieces, pad_id=300, capacity=7).collect()
    assert (sequence.n_tokens, unpack_ids(sequence.token_ids)) == (
        5,
        [*ordered_tokens, 300, 300],
    )


def test_empty_input_produces_no_pieces(no_docs):
    assert pack_documents(no_docs, resolve_vocabulary_path(WORDS), 1).count() == 0


def test_corpus_is_packed_with_low_padding_and_few_splits(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    pieces = queries.pack_training_documents(docs).collect()

    assert_valid_packing(pieces, docs.collect(), 2048)
    assert sum(piece.length for piece in pieces) > 0.975 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )
    assert sum(piece.start % 2048 > 0 for piece in pieces) < 0.2 * docs.count()
    assert row_multiset(queries.differencing_packing(spark, tables)) == row_multiset(
        [piece[:-1] for piece in pieces]
    )
