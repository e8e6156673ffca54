"""Test the pipeline end to end on a corpus with one case per stage. The credential is fake."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    make_padded_prose,
    prose,
    token_ids,
    unpack_ids,
)

BENCHMARK_ITEM = prose(30, seed=99)
CORPUS = {
    1: prose(200, seed=1),
    2: "too short",
    3: prose(4000, seed=3),
    4: prose(4000, seed=3) + " and three more",
    5: prose(200, seed=1),
    6: f"{prose(100, seed=6)} {BENCHMARK_ITEM}",
    7: f"{prose(100, seed=7)} password = made-up-1",
    8: None,
}


@pytest.fixture
def folder(spark, tmp_path):
    make_df(spark, "item_id bigint, text string", [(0, BENCHMARK_ITEM)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, folder):
    documents(spark, CORPUS.items()).write.parquet(f"{folder}/documents.parquet")
    tokens_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, folder).collect()):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(unpack_ids(piece.token_ids))

    expected_texts = {
        doc_id: CORPUS[doc_id].replace("made-up-1", "[REDACTED]")
        for doc_id in (1, 3, 7)
    }
    assert tokens_by_doc == {
        doc_id: token_ids("word_bpe_49k.json", text, 1)
        for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(
    "name, rows",
    [
        ("quality_rules", 6),
        ("near_dedup", 8),
        ("decontamination", 13),
        ("secret_redaction", 13),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, folder, odd_docs, name, rows
):
    result = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, folder)
    assert result.dtypes == odd_docs.dtypes and len(result.collect()) == rows


def test_quality_stage_fits_on_labels_when_available(spark, folder):
    texts = (
        [prose(250, seed) for seed in range(40)]
        + [make_padded_prose(120, seed) for seed in range(10)]
        + [make_padded_prose(150, 101)]
    )
    docs = documents(spark, enumerate(texts))
    assert corpus_pipeline.quality_rules(spark, docs, folder).count() == 51

    labels = make_df(
        spark, "doc_id bigint, quality int", [(i, int(i < 40)) for i in range(50)]
    )
    labels.write.parquet(f"{folder}/labels.parquet")
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.quality_rules(spark, docs, folder).collect()
    }
    assert retained_ids >= set(range(40)) and 50 not in retained_ids


def test_packing_stage_handles_edge_case_rows(spark, folder, odd_docs):
    assert corpus_pipeline.packing(spark, odd_docs, folder).filter(
        "start = 0"
    ).count() == len(EDGE_CASE_DOCS)


def test_redaction_updates_length_column(spark, folder):
    docs = documents(spark, [(1, "token=made-up-1"), (2, None)]).withColumn(
        "n_chars", lit(15).cast("bigint")
    )
    redacted = corpus_pipeline.secret_redaction(spark, docs, folder)
    assert redacted.dtypes == docs.dtypes and sorted(redacted.collect()) == [
        (1, "token=[REDACTED]", 16),
        (2, None, 15),
    ]


def test_empty_corpus_produces_empty_output(spark, folder, no_docs):
    no_docs.write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
