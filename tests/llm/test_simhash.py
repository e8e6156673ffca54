"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from nestlake.llm import queries
from nestlake.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.helpers import row_multiset, executed_plan, make_df
from tests.llm.corpus import EDGE_CASE_DOCS, components, documents, prose


def signed(bits):
    return bits - 2**64 if bits >= 2**63 else bits


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def near_groups(fingerprints, max_distance=4):
    return components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ],
    )


def expected_groups(docs):
    doc_fingerprints = [
        (doc_id, signed(reference_fingerprint(text))) for doc_id, text in docs
    ]
    groups = near_groups({value for _, value in doc_fingerprints})
    member_ids = [
        [
            i
            for i, other in doc_fingerprints
            if groups[other] == groups[value] and i is not None
        ]
        for _, value in doc_fingerprints
    ]
    return [
        (*row, min(members, default=None))
        for row, members in zip(doc_fingerprints, member_ids)
    ]


def collect_near_links(spark, fingerprints, simhash):
    return find_near_duplicate_edges(
        make_df(spark, "fingerprint bigint", list(fingerprints)), simhash
    ).collect()


@pytest.mark.parametrize(
    "text",
    ["", "One", "a b c", "a b c d", "a b c d e", "É é\x1cx\xa0y Z " * 5, prose(300)],
)
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text.encode()) == signed(reference_fingerprint(text))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("distance, tile_size", [(1, 512), (4, 512), (4, 3), (7, 512)])
def test_edges_yield_same_components_as_brute_force(spark, distance, tile_size):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(30)]]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
        )
    fingerprints = set(map(signed, fingerprints))

    edges = collect_near_links(
        spark, fingerprints, SimHash(max_distance=distance, tile_size=tile_size)
    )

    assert components(fingerprints, edges) == near_groups(fingerprints, distance)


def test_large_group_has_bounded_edge_count(spark):
    fingerprints = [signed(1 << a | 1 << b) for a, b in combinations(range(64), 2)]
    edges = collect_near_links(spark, fingerprints, SimHash())
    assert len(set(components(fingerprints, edges).values())) == 1 and len(
        edges
    ) < 5 * len(fingerprints)


def test_groups_near_duplicates_transitively_and_separates_unrelated_texts(spark):
    words = prose(3000).split()
    docs = [(50 - step, " ".join(words[15 * step :])) for step in range(40)] + [
        (i, prose(99, seed=i)) for i in (1, 2)
    ]
    expected = expected_groups(docs)
    assert row_multiset(
        find_near_duplicate_groups(documents(spark, docs))
    ) == row_multiset(expected)
    assert 3 <= len({group for *_, group in expected}) < 10


def test_edge_case_groups_match_brute_force(odd_docs):
    assert row_multiset(find_near_duplicate_groups(odd_docs)) == row_multiset(
        expected_groups(EDGE_CASE_DOCS)
    )


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == row_multiset(
        [EDGE_CASE_DOCS[i] for i in (0, 3, 4, 5, 7, 9, 11, 12)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_texts_are_shuffled_only_once(spark):
    plan = executed_plan(drop_near_duplicates(documents(spark, [(1, "a"), (2, "a")])))
    assert "hashpartitioning(key" in plan and "hashpartitioning(cast(key" not in plan


def test_empty_input_returns_no_groups(no_docs):
    assert find_near_duplicate_groups(no_docs).count() == 0


def test_query_matches_brute_force(spark, tables):
    docs = (
        spark.read.parquet(f"{tables}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{value % 2**64:016x}", group)
        for doc_id, value, group in expected_groups(docs)
    ]
    assert row_multiset(queries.simhash_near_dedup(spark, tables)) == row_multiset(
        expected
    )
