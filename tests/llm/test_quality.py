"""Test word counts against brute force and compression-ratio bands on synthetic low-quality text."""

import base64
import os
import random
import re
from collections import Counter

from nestlake.llm import queries
from nestlake.llm.quality import (
    COUNT_COLUMNS,
    QualityRules,
    fit_bands,
    evaluate_quality,
    filter_by_quality,
)
from tests.helpers import row_multiset, executed_plan, make_df
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    make_padded_prose,
    prose,
    with_clashing_columns,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_quality_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_words = sum(
        any(trigram_counts[trigram] > 1 for trigram in trigrams[max(i - 2, 0) : i + 1])
        for i in range(len(words))
    )
    symbols, duplicate_lines = len(re.findall("[#*$%&|<>]", text)), sum(
        n - 1 for n in Counter(lines).values()
    )
    failed = len(words) < 50 or 100 * repeated_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        duplicate_lines,
        repeated_words,
        failed,
    )


def make_noise_text(num_words):
    rng = random.Random(0)
    return " ".join(
        base64.b64encode(rng.randbytes(30)).decode() for _ in range(num_words)
    )


def make_labels_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, "doc_id bigint, quality int", list(rows))
    )


def fit_quality_bands(spark, good_texts, bad_texts):
    labels = make_labels_df(
        spark, enumerate([1] * len(good_texts) + [0] * len(bad_texts))
    )
    return fit_bands(documents(spark, enumerate(good_texts + bad_texts)), labels)


def get_quality_reasons(spark, texts, rules=QualityRules()):
    return [
        row.reason
        for row in sorted(
            evaluate_quality(documents(spark, enumerate(texts)), rules).collect()
        )
    ]


def test_counts_match_brute_force(spark, odd_docs):
    repeated_passage = " ".join(f"w{i}" for i in range(15))
    texts = ["a a a a", "a b c\na b c\n\n \n \na b c\r\n#*$%&|<>"]
    texts += [
        f"{repeated_passage} {prose(num_words)} {repeated_passage}"
        for num_words in (29, 30)
    ]
    extra_rows = list(enumerate([*texts, prose(49), prose(50)], 100))
    result = evaluate_quality(
        odd_docs.unionByName(documents(spark, extra_rows), allowMissingColumns=True)
    )

    assert row_multiset(
        result.select("doc_id", *COUNT_COLUMNS, "base_failed")
    ) == row_multiset(
        [(i, *expected_quality_counts(t)) for i, t in EDGE_CASE_DOCS + extra_rows]
    )
    assert result.filter("kept IS NULL OR base_failed AND kept").count() == 0


def test_prose_passes_across_document_lengths(spark):
    assert set(
        get_quality_reasons(
            spark,
            [
                prose(num_words, seed=num_words)
                for num_words in (50, 90, 200, 400, 1000, 5000, 50_000)
            ],
        )
    ) == {None}


def test_bands_reject_low_quality_text_that_passes_word_rules(spark):
    template = " ".join(
        f"row-{i}-of-a-generated-listing-without-any-content" for i in range(200)
    )
    texts = [
        template,
        make_noise_text(60),
        f"{prose(1000)} {make_noise_text(130)}",
        f"{prose(1500)} {template}",
    ]
    texts.append(f"{prose(3000)} {make_noise_text(40)}")
    assert get_quality_reasons(spark, texts) == [
        "repetitive",
        "incompressible",
        "bad_chunks",
        "bad_chunks",
        None,
    ]


def test_chunk_check_rejects_half_repetitive_text_shorter_than_two_chunks(spark):
    # The listing is synthetic low-quality text.
    listing = " ".join(
        f"row-{i}-of-a-generated-listing-without-any-content" for i in range(30)
    )
    ascii_prose = prose(600).encode("ascii", "ignore").decode()
    texts = [ascii_prose[: size - 1024] + listing[:1024] for size in (1900, 2047, 2048)]
    assert (
        get_quality_reasons(spark, [*texts, ascii_prose[:1025], ascii_prose[:2047]])
        == ["bad_chunks"] * 3 + [None] * 2
    )


def test_band_is_selected_by_text_length(spark):
    rules = QualityRules(bands=((0, 0.0, 2.0), (2000, 0.9, 2.0)))
    assert get_quality_reasons(spark, [prose(200), prose(400)], rules) == [
        None,
        "repetitive",
    ]


def test_filter_preserves_columns_and_avoids_shuffle(spark, odd_docs, no_docs):
    filtered_df = filter_by_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert row_multiset(filtered_df.select("doc_id")) == {
        (6,): 3,
        (7,): 1,
        (None,): 1,
        (2**62,): 1,
    }
    assert filter_by_quality(no_docs).count() == evaluate_quality(no_docs).count() == 0
    plan = executed_plan(filter_by_quality(documents(spark, EDGE_CASE_DOCS[:6])))
    assert "Exchange" not in plan and plan.count("measure_batch") == 1


def test_documents_labelled_good_fall_within_bands(spark, tables):
    good_labels = spark.read.parquet(f"{tables}/labels.parquet").filter("quality = 1")
    rows = (
        queries.compression_quality(spark, tables).join(good_labels, "doc_id").collect()
    )
    assert rows and all(row.kept or row.base_failed for row in rows)


def test_fitted_thresholds_reject_unseen_low_quality_text_and_longer_texts_use_defaults(
    spark,
):
    rules = fit_quality_bands(
        spark,
        [prose(250, seed) for seed in range(40)],
        [make_padded_prose(120, seed) for seed in range(10)],
    )
    unseen = [
        prose(250, seed=100),
        make_padded_prose(150, seed=101),
        prose(60, seed=102),
        prose(20_000, seed=103),
    ]
    assert get_quality_reasons(spark, unseen) == [None] * 4
    assert get_quality_reasons(spark, unseen, rules) == [None, "repetitive", None, None]


def test_duplicates_and_negatives_that_compress_like_prose_do_not_affect_thresholds(
    spark,
):
    good_texts = [prose(250, seed) for seed in range(40)]
    bad_texts = [make_padded_prose(120, seed) for seed in range(10)]
    assert fit_quality_bands(
        spark, good_texts, bad_texts + [prose(200, seed=50)] * 1000 + good_texts[:5]
    ) == fit_quality_bands(spark, good_texts, bad_texts)


def test_insufficient_invalid_or_missing_labels_fall_back_to_default_thresholds(
    spark, odd_docs, no_docs
):
    edge_case_labels = make_labels_df(
        spark, [(1, 0), (2, 0), (6, 0), (6, 1), (6, 1), (7, None), (None, 0), (99, 1)]
    )
    assert (
        fit_quality_bands(spark, [prose(250)] * 100, [make_padded_prose(120, seed=0)])
        == QualityRules()
    )
    for docs, labels in [
        (odd_docs, edge_case_labels),
        (no_docs, edge_case_labels),
        (odd_docs, make_labels_df(spark, [])),
    ]:
        assert fit_bands(docs, labels) == QualityRules()


def test_fitted_thresholds_generalise_to_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    rules = fit_bands(docs, labels.filter("doc_id % 2 = 0"))
    held_out = (
        evaluate_quality(docs, rules)
        .filter("NOT base_failed")
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
    )

    counts = row_multiset(held_out.select("quality", "kept"))

    assert counts[0, False] > 0.4 * (counts[0, False] + counts[0, True])
    assert counts[1, False] < 0.002 * counts[1, True]
