"""Store a tokenized corpus as shard files that serve as both training input and a token index.

A shard is a single Zstandard frame with a checksum. All numbers are little-endian:

    header   ``NLWM``, uint32 bits per token id, uint64 token count, uint64 document count
    planes   the wavelet matrix of the token ids, as consecutive padded bit planes
    bounds   int64 token offsets that delimit the documents (document count + 1 entries)
    doc ids  one int64 per document, followed by a null mask of one byte per document (1 = null)

The Parquet table ``manifest`` lists each shard with its global ``start`` offset. Every task attempt writes to unique
file names and only committed attempts are recorded in the manifest, so files orphaned by a lost executor are never
read.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, xxhash64

from nestlake.functions.arrays import array_literal
from nestlake.llm.texts import to_binary_array, sanitize_text
from nestlake.llm.tokenizing import ID_TYPE, EncodedBatch, make_batch_encoder
from nestlake.llm.wavelet import WaveletMatrix, plane_bytes
from nestlake.scratch import materialize
from nestlake.session import get_shuffle_partitions
from nestlake.sources import storage

SHARD_TOKENS = 1 << 21

_MAGIC = b"NLWM"
_HEADER = "<4sIQQ"
_MANIFEST = "file string, start bigint, n_tokens bigint, n_documents bigint"


@dataclass(frozen=True)
class Shard:
    """The document ids, token offsets and tokens of a contiguous range of documents."""

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize the shard to its compressed file format."""
        sections = (
            struct.pack(
                _HEADER, _MAGIC, self.tokens.width, self.tokens.size, len(self.doc_ids)
            ),
            self.tokens.packed,
            self.bounds.astype("<i8"),
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
        )
        return zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
            b"".join(sections)
        )

    @classmethod
    def from_bytes(cls, compressed: bytes) -> Shard:
        """Deserialize a shard file, raising an error if it is corrupt."""
        content = zstandard.decompress(compressed)
        magic, width, n_tokens, n_documents = struct.unpack_from(_HEADER, content)
        if magic != _MAGIC:
            raise ValueError("this is not a token shard")
        lengths = [
            struct.calcsize(_HEADER),
            width * plane_bytes(n_tokens),
            8 * (n_documents + 1),
            8 * n_documents,
        ]
        _, planes, offsets, doc_ids, is_null = np.split(
            np.frombuffer(content, np.uint8), np.cumsum(lengths)
        )
        tokens = WaveletMatrix(planes.reshape(width, -1), n_tokens)
        return cls(
            pa.array(doc_ids.view("<i8"), mask=is_null.view(bool)),
            offsets.view("<i8"),
            tokens,
        )


def write_token_shards(
    docs_df: DataFrame,
    output_dir: str,
    vocabulary_path: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenize documents, append ``eos_id`` to each, and write them to a new directory in ascending ``doc_id`` order.

    A shard is closed at the first document boundary at or past ``shard_tokens``, so a very long text produces a larger
    shard. Null or empty text is encoded as just the EOS token. Null ids sort first, and rows with duplicate ids are all
    written, ordered by text hash. Empty input produces an empty manifest, and other columns are ignored.
    """
    spark = docs_df.sparkSession
    uri = storage.arrow_uri(spark, storage.make_folder(spark, f"{output_dir}/shards"))
    encode = make_batch_encoder(spark, vocabulary_path, eos_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = arrow_fs.FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid4().hex
        start = 0
        for shard_index, shard in enumerate(_shards(encode(batches), shard_tokens)):
            name = f"{partition_id:06d}-{shard_index:04d}-{attempt_id}.wm.zst"
            with filesystem.open_output_stream(
                f"{root}/{name}", compression=None
            ) as file:
                file.write(shard.to_bytes())
            entry = {
                "file": name,
                "start": start,
                "n_tokens": shard.tokens.size,
                "n_documents": len(shard.doc_ids),
            }
            yield pa.RecordBatch.from_pylist([entry | {"part": partition_id}])
            start += shard.tokens.size

    hashed_df = docs_df.select(
        col("doc_id").cast("bigint"), "text", xxhash64("text").alias("tie")
    )
    sorted_df = hashed_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    texts_df = sorted_df.select("doc_id", sanitize_text("text").alias("text"))
    shards_df = materialize(
        texts_df.mapInArrow(write_partition, f"{_MANIFEST}, part bigint")
    )
    # The unpartitioned window is safe because it only processes one row per task.
    sizes_df = shards_df.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    offsets_df = sizes_df.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - col("size")).alias("before"),
    )
    manifest_df = shards_df.join(offsets_df, "part").withColumn(
        "start", col("before") + col("start")
    )
    manifest_df.drop("part", "before").write.parquet(f"{output_dir}/manifest")
    return TokenShards(spark, output_dir)


@dataclass(frozen=True)
class TokenShards:
    """Reader for the output of :func:`write_token_shards`. Positions are zero-based token offsets into the corpus."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return one row per shard with ``file``, ``start``, ``n_tokens`` and ``n_documents``."""
        return self.spark.read.schema(_MANIFEST).parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start``, ``n_tokens`` and ``token_ids`` (little-endian 32-bit integers)."""

        def decode_documents(shard: Shard, start: int) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "token_ids": to_binary_array(
                    shard.tokens.decode().astype(ID_TYPE), shard.bounds
                ),
            }

        return self._scan(
            self.manifest(),
            decode_documents,
            "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token`` at each distinct in-range ``position``, reading only the shards that contain one."""
        requested = np.unique(np.array(positions, np.int64))

        def lookup_tokens(shard: Shard, start: int) -> dict:
            matched_positions = requested[
                (requested >= start) & (requested < start + shard.tokens.size)
            ]
            return {
                "position": matched_positions,
                "token": shard.tokens.access(matched_positions - start),
            }

        first = col("start")
        last = col("start") + col("n_tokens") - 1
        contains_position = exists(
            array_literal(requested.tolist(), "bigint"),
            lambda pos: pos.between(first, last),
        )
        return self._scan(
            self.manifest().filter(contains_position),
            lookup_tokens,
            "position bigint, token bigint",
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each distinct ``token``, using two rank queries per plane and shard."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: Shard, start: int) -> dict:
            return {
                "token": unique_tokens,
                "occurrences": shard.tokens.count(unique_tokens),
            }

        shard_counts_df = self._scan(
            self.manifest(), count_tokens, "token bigint, occurrences bigint"
        )
        return shard_counts_df.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with the ``doc_id`` and the ``offset`` within that document."""

        def find_occurrences(shard: Shard, start: int) -> dict:
            local_positions = shard.tokens.positions(token)
            doc_indices = (
                np.searchsorted(shard.bounds, local_positions, side="right") - 1
            )
            offsets = local_positions - shard.bounds[doc_indices]
            return {
                "position": start + local_positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": offsets,
            }

        return self._scan(
            self.manifest(),
            find_occurrences,
            "position bigint, doc_id bigint, offset bigint",
        )

    def _scan(
        self,
        manifest_df: DataFrame,
        process_shard: Callable[[Shard, int], dict],
        schema: str,
    ) -> DataFrame:
        uri = storage.arrow_uri(self.spark, f"{self.folder}/shards")

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = arrow_fs.FileSystem.from_uri(uri)
            for batch in batches:
                for entry in batch.to_pylist():
                    with filesystem.open_input_file(f"{root}/{entry['file']}") as file:
                        shard = Shard.from_bytes(file.read())
                    yield pa.record_batch(process_shard(shard, entry["start"]))

        return (
            manifest_df.select("file", "start")
            .repartition(get_shuffle_partitions(self.spark))
            .mapInArrow(read_shards, schema)
        )


def _shards(encoded: Iterable[EncodedBatch], shard_tokens: int) -> Iterator[Shard]:
    """Regroup encoded batches into shards, buffering only one shard's token ids at a time."""
    chunks, n_tokens = [], 0
    for batch, ids, offsets in encoded:
        start = 0
        while start < batch.num_rows:
            stop = min(
                int(
                    np.searchsorted(
                        offsets, offsets[start] + max(shard_tokens - n_tokens, 1)
                    )
                ),
                batch.num_rows,
            )
            doc_ids = batch["doc_id"].take(np.arange(start, stop))
            chunks.append(
                (
                    doc_ids,
                    np.diff(offsets[start : stop + 1]),
                    ids[offsets[start] : offsets[stop]],
                )
            )
            n_tokens = n_tokens + offsets[stop] - offsets[start]
            start = stop
            if n_tokens >= shard_tokens:
                yield _build_shard(chunks)
                chunks, n_tokens = [], 0
    if chunks:
        yield _build_shard(chunks)


def _build_shard(chunks: Sequence[tuple[pa.Array, np.ndarray, np.ndarray]]) -> Shard:
    doc_ids, lengths, ids = zip(*chunks)
    offsets = np.cumsum(np.concatenate([[0], *lengths]))
    return Shard(
        pa.concat_arrays(doc_ids), offsets, WaveletMatrix.of(np.concatenate(ids))
    )
