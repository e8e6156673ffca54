"""Test the encoder against the reference tokenizer, the wavelet matrix against NumPy arrays, and shard round trips."""

import json
import zlib
from collections import Counter
from functools import cache
from itertools import batched
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from nestlake.llm import queries, token_shards
from nestlake.llm.token_shards import Shard, write_token_shards
from nestlake.llm.tokenizing import Encoder, resolve_vocabulary_path
from nestlake.llm.wavelet import WaveletMatrix
from tests.helpers import row_multiset
from tests.llm.corpus import EDGE_CASE_DOCS, documents, prose, token_ids, unpack_ids

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t.,'a1Éß×÷İΣ\xa0\x85\u2003\u0301\x1c漢😀!",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]
# Three-byte UTF-8 letters, punctuation and whitespace, plus characters that normalisation composes or decomposes.
WIDE_FRAGMENTS = [
    *"  \n\n'sは漢カ한ก。、，！\u3000\u1680\u2028\ufeff\u3099\u0958\u1112\u1161\uf900\u0f73\u1e9e"
]


@cache
def encoder(name, table_bytes):
    return Encoder(
        Path(resolve_vocabulary_path(name)).read_text(encoding="utf-8"), 2, table_bytes
    )


def encode_texts(text_encoder, texts):
    ids, offsets = text_encoder.encode(pa.array(["before", *texts], pa.string())[1:])
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    # The cache is small enough that it is also cleared and repopulated many times.
    assert encode_texts(encoder(name, 5000), texts) == [
        token_ids(name, text, 2) for text in texts
    ]


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(max_examples=600, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(WIDE_FRAGMENTS), min_size=5, max_size=40).map("".join),
        min_size=1,
    )
)
def test_chunked_encoding_matches_full_text_encoding_for_asian_scripts(name, texts):
    assert encode_texts(encoder(name, 5000), texts) == [
        token_ids(name, text, 2) for text in texts
    ]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_split_after_any_three_byte_character_preserves_token_ids(name):
    characters = [
        chr(code) for code in range(0x800, 0x10000) if not 0xD800 <= code < 0xE000
    ]
    texts = [
        "".join(f"{char}  {char}。" for char in batch)
        for batch in batched(characters, 500)
    ]
    assert encode_texts(encoder(name, 5000), texts) == [
        token_ids(name, text, 2) for text in texts
    ]


@pytest.mark.parametrize("separator", ["。", "，", " ", "\n"])
def test_long_chinese_text_is_tokenized_in_small_chunks(monkeypatch, separator):
    text = separator.join(chr(0x4E00 + i) * 5 for i in range(3000))
    text_encoder = Encoder(
        Path(resolve_vocabulary_path(BYTES)).read_text(encoding="utf-8"), 2
    )
    monkeypatch.setattr(
        text_encoder, "_tokenizer", tokenizer_spy := Mock(wraps=text_encoder._tokenizer)
    )

    assert encode_texts(text_encoder, [text]) == [token_ids(BYTES, text, 2)]
    assert max(len(call.args[0]) for call in tokenizer_spy.encode.call_args_list) < 500


def test_add_prefix_space_disables_chunking():
    tokenizer_config = json.loads(
        Path(resolve_vocabulary_path(BYTES)).read_text(encoding="utf-8")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    assert encode_texts(
        Encoder(json.dumps(tokenizer_config), 70_000), ["one, two."]
    ) == [token_ids(BYTES, " one, two.", 70_000)]


@pytest.mark.parametrize(
    "size, limit",
    [(0, 1), (1, 1), (511, 2), (512, 7), (513, 50_257), (5000, 40), (3000, 2**20)],
)
def test_wavelet_matrix_queries_match_numpy(size, limit):
    ids = np.random.default_rng(size).integers(0, limit, size).astype(np.uint32)
    matrix = WaveletMatrix.of(ids)
    tokens = [*{*ids[:5].tolist(), 0, limit, 4 * limit, -1}]

    assert (
        matrix.decode().tolist() == matrix.access(range(size)).tolist() == ids.tolist()
    )
    assert matrix.count(tokens, size // 3, size // 2).tolist() == [
        sum(ids[size // 3 : size // 2] == t) for t in tokens
    ]
    for token in tokens:
        assert matrix.positions(token).tolist() == np.flatnonzero(ids == token).tolist()


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_documents_round_trip_in_id_order(odd_docs, tmp_path):
    shards = write_token_shards(
        odd_docs,
        str(tmp_path / "tokens"),
        resolve_vocabulary_path(BYTES),
        2,
        shard_tokens=100,
    )
    rows = sorted(shards.documents().collect(), key=lambda row: row.start)

    assert row_multiset(
        [(row.doc_id, unpack_ids(row.token_ids)) for row in rows]
    ) == row_multiset(
        [(doc_id, token_ids(BYTES, text, 2)) for doc_id, text in EDGE_CASE_DOCS]
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(i for i, _ in EDGE_CASE_DOCS if i is not None),
    ]
    assert [row.start for row in rows] == np.cumsum(
        [0, *[row.n_tokens for row in rows[:-1]]]
    ).tolist()


@pytest.mark.usefixtures("as_if_large")
def test_shards_support_random_access_counts_and_occurrences(spark, tmp_path):
    rows = [(3 * i, prose(40, seed=i)) for i in range(60)]
    shards = write_token_shards(
        documents(spark, rows[::-1]),
        str(tmp_path / "t"),
        resolve_vocabulary_path(BYTES),
        2,
        300,
    )
    stream = [
        (i, offset, token)
        for i, text in rows
        for offset, token in enumerate(token_ids(BYTES, text, 2))
    ]
    counts = Counter(token for *_, token in stream)
    top_token = counts.most_common(1)[0][0]
    positions = [0, 299, 300, 4000, len(stream) - 1]

    assert shards.manifest().count() > 10
    assert dict(shards.tokens_at([*positions, -1, len(stream)]).collect()) == {
        pos: stream[pos][2] for pos in positions
    }
    assert dict(shards.counts([2, top_token, 99_999]).collect()) == {
        2: counts[2],
        top_token: counts[top_token],
        99_999: 0,
    }
    assert row_multiset(shards.occurrences(top_token)) == row_multiset(
        [(pos, *entry[:2]) for pos, entry in enumerate(stream) if entry[2] == top_token]
    )


def test_files_from_failed_task_attempts_are_ignored(spark, tmp_path, monkeypatch):
    original_shards = token_shards._shards

    def fail_first_attempt(encoded_batches, size):
        for shard in original_shards(encoded_batches, size):
            yield shard
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure made up for the test")

    monkeypatch.setattr(token_shards, "_shards", fail_first_attempt)
    docs_df = documents(spark, enumerate(["one", "two", "three"]))
    shards = write_token_shards(
        docs_df, str(tmp_path / "t"), resolve_vocabulary_path(BYTES), 2, shard_tokens=1
    )

    assert len(list((tmp_path / "t" / "shards").iterdir())) > 3
    assert row_multiset(shards.documents().select("doc_id", "start")) == row_multiset(
        [(0, 0), (1, 2), (2, 4)]
    )


def test_shard_compresses_token_ids_and_detects_corruption():
    ids = np.array(token_ids(BYTES, prose(20_000), 2), np.uint16)
    serialized = bytearray(
        Shard(pa.array([7]), np.array([0, len(ids)]), WaveletMatrix.of(ids)).to_bytes()
    )
    assert len(serialized) < 0.8 * ids.nbytes

    # Flip one bit to simulate corruption.
    serialized[len(serialized) // 2] ^= 1
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(bytes(serialized))


def test_empty_input_writes_no_shards(no_docs, tmp_path):
    assert (
        write_token_shards(
            no_docs, str(tmp_path / "t"), resolve_vocabulary_path(BYTES), 2
        )
        .documents()
        .count()
        == 0
    )


def test_query_reports_every_document(spark, tables):
    docs = sorted(spark.read.parquet(f"{tables}/documents.parquet").collect())
    ids = [np.array(token_ids(BYTES, doc.text, 2), "<u4") for doc in docs]
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    expected = [
        (doc.doc_id, start, len(doc_tokens), zlib.crc32(doc_tokens))
        for doc, start, doc_tokens in zip(docs, starts, ids)
    ]
    assert row_multiset(queries.wavelet_token_shards(spark, tables)) == row_multiset(
        expected
    )
