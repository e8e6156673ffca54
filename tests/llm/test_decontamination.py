"""Spaced seeds against comparing every alignment. The benchmark items are made up for the tests."""

import random
import re
from itertools import combinations

import pytest

from nestlake.llm import decontamination, queries
from nestlake.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import row_multiset, make_df
from tests.llm.corpus import EDGE_CASE_DOCS, documents, prose, with_clashing_columns


def make_benchmark_df(spark, *texts):
    return with_clashing_columns(
        make_df(spark, "item_id bigint, text string", list(enumerate(texts)))
    )


def tokenize(text):
    return re.sub(r"[^\w\s]", "", text.lower()).split()


def best_overlap(text, item):
    doc_words = tokenize(text)
    item_words = tokenize(item)
    best = 0
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= shift + i < len(doc_words) and doc_words[shift + i] == word
            for i, word in enumerate(item_words)
        ]
        best = max(
            best, *[sum(matches[start : start + 16]) for start in range(len(matches))]
        )
    return (
        best
        if len(item_words) >= 8 and 16 * best >= 13 * min(16, len(item_words))
        else None
    )


def test_masks_cover_all_allowed_substitution_positions():
    config = OverlapConfig()
    mask_positions = [
        {start + offset for offset, char in enumerate(mask) if char == "#"}
        for mask in config.masks
        for start in range(config.window - len(mask) + 1)
    ]
    for replaced in combinations(
        range(config.window), config.window - config.min_matches
    ):
        assert any(positions.isdisjoint(replaced) for positions in mask_positions)


def test_short_items_match_only_within_substitution_limit(spark):
    max_substitutions = {8: 1, 9: 1, 10: 1, 11: 2, 12: 2, 13: 2, 14: 2, 15: 2}
    items = [[f"item{size}word{i}" for i in range(size)] for size in max_substitutions]
    cases = [
        (
            " ".join("other" if i in replaced else word for i, word in enumerate(item)),
            count <= max_substitutions[len(item)],
        )
        for item in items
        for count in range(max_substitutions[len(item)] + 2)
        for replaced in combinations(range(len(item)), count)
    ]
    docs = documents(spark, enumerate(text for text, _ in cases))
    result = find_contamination(
        docs, make_benchmark_df(spark, *map(" ".join, items))
    ).select("doc_id", "contaminated")
    assert dict(result.collect()) == dict(
        enumerate(contaminated for _, contaminated in cases)
    )


def test_scripts_without_spaces_are_matched_by_character(spark):
    items = [
        "小明有五个苹果，他给了妹妹两个，请问他现在还剩下几个？",
        "きのうスーパーでりんごをみっつかいましたがいくらでしたか",
        "แม่ซื้อมะม่วงมาห้าลูกแล้วแบ่งให้น้องสองลูกจะเหลือกี่ลูก",
    ]
    texts = [
        f"Quiz题目：{variant}答案"
        for item in items
        for variant in (item, f"{item[:12]}某{item[13:]}")
    ]
    docs = documents(spark, enumerate([*texts, items[0][::-1], items[0][:10]]))
    rows = sorted(find_contamination(docs, make_benchmark_df(spark, *items)).collect())
    assert [row.item_id for row in rows] == [0, 0, 1, 1, 2, 2, None, None]
    assert [(row.first_word, row.matched_words) for row in rows[:6:2]] == [(3, 16)] * 3


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("filter_cells", [1, 1 << 22])
def test_perturbed_and_truncated_passages_match_brute_force(
    spark, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_CELLS", filter_cells)
    rng = random.Random(0)
    items = [
        prose(num_words, seed=num_words) for num_words in (5, 8, 12, 13, 16, 25, 40)
    ]
    texts = []
    for i in range(150):
        substitution_rate = rng.choice([0, 0.1, 0.2, 0.3])
        passage = [
            "other" if rng.random() < substitution_rate else word
            for word in rng.choice(items).split()
        ]
        prefix, suffix = (
            prose(rng.choice([0, 10]), seed=1000 * side + i) for side in (1, 2)
        )
        texts.append(" ".join([prefix, *passage[rng.choice([0, 0, 3]) :], suffix]))
    expected = []
    for doc_id, text in enumerate(texts):
        matches = [
            (item_id, overlap)
            for item_id, item in enumerate(items)
            if (overlap := best_overlap(text, item))
        ]
        expected.append((doc_id, bool(matches), *min(matches, default=(None, None))))

    result = find_contamination(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, *items)
    )

    assert row_multiset(result.drop("first_word")) == row_multiset(expected)
    assert {row[3] for row in expected} == {None, 7, 8, 10, 11, 12, 13, 14, 15, 16}


def test_matching_ignores_case_punctuation_and_whitespace(spark):
    item = prose(20)
    reformatted = " — ".join(f"“{word.upper()}”\n" for word in item.split())
    result = find_contamination(
        documents(spark, [(1, f"two words {reformatted}")]),
        make_benchmark_df(spark, item),
    )
    assert result.collect() == [(1, True, 0, 2, 16)]


def test_matches_do_not_cross_document_boundaries(spark):
    words = prose(20).split()
    docs = documents(
        spark, [(1, " ".join(words[:10])), (2, " ".join(words[10:]))]
    ).coalesce(1)
    assert (
        drop_contaminated(docs, make_benchmark_df(spark, " ".join(words))).count() == 2
    )


def test_edge_case_rows_are_checked_independently_on_full_text(spark, odd_docs):
    contaminated_texts = {prose(70, seed=2), prose(90, seed=3), EDGE_CASE_DOCS[-1][1]}
    benchmark = make_benchmark_df(
        spark,
        None,
        "",
        "one",
        *[" ".join(text.split()[-20:]) for text in contaminated_texts] * 2,
    )

    flags_df = find_contamination(odd_docs, benchmark).select("doc_id", "contaminated")
    clean_df = drop_contaminated(odd_docs, benchmark)

    assert row_multiset(flags_df) == row_multiset(
        [(doc_id, text in contaminated_texts) for doc_id, text in EDGE_CASE_DOCS]
    )
    assert clean_df.columns == odd_docs.columns
    assert row_multiset(clean_df.select("doc_id", "text")) == row_multiset(
        [row for row in EDGE_CASE_DOCS if row[1] not in contaminated_texts]
    )


def test_empty_inputs(spark, odd_docs, no_docs):
    assert find_contamination(no_docs, make_benchmark_df(spark, prose(20))).count() == 0
    assert drop_contaminated(odd_docs, make_benchmark_df(spark)).count() == len(
        EDGE_CASE_DOCS
    )


def test_query_flags_documents_quoting_benchmark_items(spark, tables):
    docs, items = (
        spark.read.parquet(f"{tables}/{name}.parquet").collect()
        for name in ("documents", "benchmark")
    )
    passages = [" ".join(tokenize(item.text)[1:-1]) for item in items]
    texts = {doc.doc_id: " ".join(tokenize(doc.text)) for doc in docs}
    expected = {
        doc_id: any(passage in text for passage in passages)
        for doc_id, text in texts.items()
    }

    result = queries.spaced_seed_decontamination(spark, tables).select(
        "doc_id", "contaminated"
    )

    assert dict(result.collect()) == expected and any(expected.values())
