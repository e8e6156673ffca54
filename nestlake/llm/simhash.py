"""SimHash near-duplicate detection, with an exact search over deletion variants of fingerprint segments.

If two fingerprints within Hamming distance *k* are split into ``k // 2 + 1`` segments, at least one segment differs in
at most one bit. Replacing that bit with a wildcard makes the segments equal, so an equi-join on single-wildcard segment
variants finds the pair. The segments are about twice as long as exact matching would allow, which leaves far fewer
false-positive candidates to verify.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from nestlake.functions.arrays import array_literal
from nestlake.llm.texts import document_key, to_keyed_rows, map_texts
from nestlake.operators.graph import connected_components
from nestlake.operators.joins import lookup
from nestlake.scratch import materialize

_FINGERPRINT_BITS = 64
_SHINGLE_BATCH_SIZE = 1 << 15
# Tile pairs with at most this many comparisons are filtered in the join, so their false positives never reach Python.
_PAIRS_IN_JOIN = 256
_MEETINGS_AT_ONCE, _PAIRS_AT_ONCE = 256, 1 << 19


@dataclass(frozen=True)
class SimHash:
    """Fingerprinting and matching parameters. ``tile_size`` affects only performance, never results."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    tile_size: int = 4096

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.tile_size < 1
            or not 0 <= self.max_distance < _FINGERPRINT_BITS
        ):
            raise ValueError(
                f"sizes must be positive and the distance between 0 and {_FINGERPRINT_BITS - 1}"
            )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Return each document's ``doc_id``, signed ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Fingerprints cover the full text and match within Hamming distance ``max_distance``; groups are the connected
    components. Null texts and texts without words have fingerprint 0 and match normally. Rows with a null id can
    connect other rows but never supply the group id, so a group of only such rows has a null ``component_id``.
    A shared id alone doesn't connect two rows.
    """
    fingerprints = _compute_fingerprints(docs, config)
    members = _assign_components(fingerprints, config)
    group_keys = lookup(
        members.drop("key"), _select_representatives(members), ["component"]
    )
    grouped = lookup(
        fingerprints.select("key.doc_id", "fingerprint"), group_keys, ["fingerprint"]
    )
    return grouped.select(
        "doc_id", "fingerprint", col("key.doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, with ties broken by the lowest text hash. Identical rows are deduplicated.
    """
    representatives = _select_representatives(
        _assign_components(_compute_fingerprints(docs, config), config)
    )
    return (
        to_keyed_rows(docs)
        .dropDuplicates(["key"])
        .join(representatives, "key")
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int = 4, seed: int = 42) -> int:
    """Return the SimHash of ``text`` as a signed integer: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle counts, and text
    shorter than a shingle is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(seed))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Return edges (``source``, ``target``) that yield the same connected components as all near-duplicate pairs.

    Nodes are distinct ``fingerprint`` values. Those sharing a segment are indexed together, in tiles of about
    ``tile_size``. Each tile pair has its own join key, which spreads skewed segments across tasks, and emits a spanning
    forest instead of every matching pair.
    """
    num_segments = config.max_distance // 2 + 1
    spans = list(
        pairwise(_FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1))
    )
    masks = array_literal(
        [_to_signed((1 << end) - (1 << start)) for start, end in spans], "bigint"
    )
    # Equal segments would match on every variant, so join them only once, on wildcard 0.
    wildcards = array_literal(
        [[0, *[_to_signed(1 << bit) for bit in range(*span)]] for span in spans],
        "array<bigint>",
    )
    value = col("value")
    wildcard = col("wildcard")
    num_tiles = coalesce("tiles", lit(1))

    segments = fingerprints.select(
        "fingerprint", posexplode(masks).alias("segment", "value")
    )
    segments = segments.withColumn("value", value.bitwiseAND(col("fingerprint")))
    tile_counts = segments.groupBy("segment", "value").agg(
        ceil(count("*") / config.tile_size).alias("tiles")
    )
    skewed_segments = materialize(tile_counts.filter("tiles > 1"))
    index = materialize(
        segments.join(skewed_segments, ["segment", "value"], "left")
        .groupBy(
            "segment", "value", pmod(xxhash64("fingerprint"), num_tiles).alias("tile")
        )
        .agg(sort_array(collect_list("fingerprint")).alias("members"))
    )

    def explode_variants(side: str, bit_set: bool) -> DataFrame:
        """Emit a row per tile, variant and opposite tile, for variants whose masked bit equals ``bit_set``."""
        tile_pair = (
            [col("tile"), col("other_tile")]
            if bit_set
            else [col("other_tile"), col("tile")]
        )
        return (
            index.withColumn("wildcard", explode(wildcards[col("segment")]))
            .filter(value.bitwiseAND(wildcard) == (wildcard if bit_set else 0))
            .withColumns(
                {
                    "variant": value.bitwiseOR(wildcard),
                    "value": value.bitwiseXOR(wildcard),
                }
            )
            .join(skewed_segments, ["segment", "value"], "left")
            .withColumn("other_tile", explode(sequence(lit(0), num_tiles - 1)))
            .filter((wildcard != 0) | (tile_pair[0] <= tile_pair[1]))
            .select(xxhash64("segment", "wildcard", "variant", *tile_pair), "members")
            .toDF("signature", side)
        )

    def has_near_duplicate(left: Column) -> Column:
        return exists(
            "others",
            lambda right: bit_count(left.bitwiseXOR(right)).between(
                1, config.max_distance
            ),
        )

    # Spark's size estimates ignore the rows added by explode. Without the hint it could broadcast a very large side.
    joined = explode_variants("ones", True).join(
        explode_variants("others", False).hint("merge"), "signature"
    )
    candidates = joined.filter(
        (size("ones") * size("others") > _PAIRS_IN_JOIN)
        | exists("ones", has_near_duplicate)
    )
    verify = partial(_verify_candidate_pairs, max_distance=config.max_distance)
    return (
        candidates.select("ones", "others")
        .mapInArrow(verify, "source bigint, target bigint")
        .distinct()
    )


def _compute_fingerprints(docs: DataFrame, config: SimHash) -> DataFrame:
    hash_text = partial(
        fingerprint, shingle_words=config.shingle_words, seed=config.seed
    )
    return materialize(
        docs.select(document_key(), map_texts(hash_text, "bigint", "text")).toDF(
            "key", "fingerprint"
        )
    )


def _assign_components(fingerprints: DataFrame, config: SimHash) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest ``key`` and ``component``, deduplicating before search."""
    deduplicated = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    edges = materialize(find_near_duplicate_edges(deduplicated, config))
    components = connected_components(
        deduplicated.select(col("fingerprint").alias("node")), edges
    )
    return deduplicated.join(
        components.select(col("node").alias("fingerprint"), "component"), "fingerprint"
    )


def _select_representatives(members: DataFrame) -> DataFrame:
    return members.groupBy("component").agg(F.min("key").alias("key"))


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges within ``max_distance``, reduced to a spanning forest per block, per tile pair and then per batch."""

    def build_block_forest(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rows, columns = np.nonzero(
            np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= max_distance
        )
        return _build_star_edges(
            np.append(left, right), np.stack([rows, len(left) + columns])
        )

    def build_forest(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        step = max(_PAIRS_AT_ONCE // len(right), 1)
        return _merge_forests(
            [
                build_block_forest(left[i : i + step], right)
                for i in range(0, len(left), step)
            ]
        )

    for batch in batches:
        for tile_pairs in batched(
            zip(batch["ones"], batch["others"]), _MEETINGS_AT_ONCE
        ):
            edges = _merge_forests(
                [
                    build_forest(left.values.to_numpy(), right.values.to_numpy())
                    for left, right in tile_pairs
                ]
            )
            yield pa.record_batch([*edges], ["source", "target"])


def _merge_forests(forests: list[np.ndarray]) -> np.ndarray:
    if len(forests) == 1:
        return forests[0]
    nodes, endpoints = np.unique(np.concatenate(forests, axis=1), return_inverse=True)
    return _build_star_edges(nodes, endpoints.reshape(2, -1))


def _build_star_edges(nodes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return edges from each component's first node to the rest. ``edges`` is a 2 x N array of ``nodes`` indices."""
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
    return np.stack([nodes[roots], nodes])[:, nodes[roots] != nodes]


def _to_signed(bits: int) -> int:
    return bits - (bits >> _FINGERPRINT_BITS - 1 << _FINGERPRINT_BITS)
