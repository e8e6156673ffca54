"""ML model tests: baseline comparisons on held-out data and small cases with known results."""

import logging
import os
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit

from nestlake.calls.quality import forecast_scores
from nestlake.plans import call_reports, sbom_reports, star_reports
from nestlake.sbom import anomalies
from nestlake.sbom.recommendations import recommend
from nestlake.sbom.stacks import cluster_stacks
from nestlake.sbom.stage import DOCUMENT_SCHEMA
from nestlake.sources.snapshot import read_table
from tests.helpers import row_multiset, make_df, make_sbom

FACT_ID_SCHEMA = "repositorio_id bigint, gerenciador_id bigint, biblioteca_id bigint"
PACKAGES = [f"web:lib-{i}" for i in range(40)]


@pytest.fixture(scope="module")
def larger_snapshot():
    """Return the path of the largest snapshot, since held-out accuracy is unreliable on small samples."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def facts(larger_snapshot):
    return duckdb.read_parquet(
        f"{larger_snapshot}/tbl_conformidade_open_source.parquet"
    ).fetchall()


def test_recommendations_beat_popularity_baseline_on_holdout(
    spark, larger_snapshot, facts, caplog
):
    caplog.set_level(logging.INFO, star_reports.log.name)
    train_libraries = defaultdict(set)
    holdout_pairs = set()
    for repository, _, library, _, day in facts:
        if repository is not None and library is not None:
            (
                train_libraries[repository].add(library)
                if day < "20241001"
                else holdout_pairs.add((repository, library))
            )
    popularity = Counter(
        library for libraries in train_libraries.values() for library in libraries
    )
    ranking = sorted(popularity, key=lambda library: (-popularity[library], library))
    baseline = {
        (repository, library)
        for repository, used in train_libraries.items()
        for library in [
            library for library in ranking[: len(used) + 10] if library not in used
        ][:10]
    }

    recs_by_repo = defaultdict(list)
    for row in sorted(
        star_reports.library_recommendations(spark, larger_snapshot).collect()
    ):
        recs_by_repo[row.repositorio_id].append(row)

    assert recs_by_repo.keys() == train_libraries.keys()
    for repository, rows in recs_by_repo.items():
        _, ranks, libraries, scores = zip(*rows)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert (
            len(
                {library for library in libraries if library in popularity}
                - train_libraries[repository]
            )
            == 10
        )
    hits = sum(
        (row.repositorio_id, row.biblioteca_id) in holdout_pairs
        for rows in recs_by_repo.values()
        for row in rows
    )
    assert hits >= 1.2 * len(baseline & holdout_pairs) >= 60
    assert caplog.records[-1].args == (hits, len(baseline & holdout_pairs))


def test_recommendations_prefer_same_package_manager_and_handle_few_candidates(spark):
    rows = [
        (1, 1, 10),
        (2, 1, 10),
        (2, 1, 11),
        (3, 2, 20),
        (4, 2, 20),
        (5, None, 20),
        (None, 1, 99),
        (6, 1, None),
    ]
    model_df, baseline_df = recommend(
        make_df(spark, FACT_ID_SCHEMA, rows * 2), places=10
    )

    def get_library_ids(recs_df, repository):
        return [
            row.biblioteca_id
            for row in sorted(
                recs_df.filter(f"repositorio_id = {repository}").collect()
            )
        ]

    assert (get_library_ids(model_df, 1), get_library_ids(baseline_df, 1)) == (
        [11, 20],
        [20, 11],
    )
    assert (get_library_ids(model_df, 5), get_library_ids(model_df, 6)) == (
        [10, 11],
        [],
    )


def test_cluster_inertia_is_no_worse_than_dominant_manager_baseline(
    spark, larger_snapshot, facts
):
    usage_counts = Counter(
        ids[:2] for ids in {fact[:3] for fact in facts} if None not in ids
    )
    repositories, managers = (sorted(set(ids)) for ids in zip(*usage_counts))
    counts = np.array(
        [
            [usage_counts[repository, manager] for manager in managers]
            for repository in repositories
        ]
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)
    top_managers = np.sort(np.argsort(-counts.sum(axis=0), kind="stable")[:8])

    def inertia(labels):
        return sum(
            profiles[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    members = sorted(
        star_reports.repository_stack_clusters(spark, larger_snapshot).collect()
    )

    assert [row[:2] for row in members] == list(zip(repositories, counts.sum(axis=1)))
    assert {row.cluster for row in members} <= set(range(8))
    assert (
        inertia(np.array([row.cluster for row in members]))
        <= inertia(profiles[:, top_managers].argmax(axis=1)) + 1e-9
    )


def test_clustering_groups_identical_profiles_and_returns_centroids(spark):
    rows = [
        (1, 7, 1),
        (1, 7, 1),
        (2, 7, 1),
        (2, 7, 2),
        (3, 8, 1),
        (3, 8, 2),
        (3, 8, 3),
        (3, 7, 1),
        (4, None, 1),
    ]
    clusters = cluster_stacks(make_df(spark, FACT_ID_SCHEMA, rows))
    assert row_multiset(clusters.members) == row_multiset(
        [(1, 1, 0), (2, 2, 0), (3, 4, 1)]
    )
    assert row_multiset(clusters.profiles) == row_multiset(
        [(0, 7, 1.0), (1, 7, 0.25), (1, 8, 0.75)]
    )


def test_mos_predictions_beat_mean_baseline_on_holdout(spark, larger_snapshot, caplog):
    caplog.set_level(logging.INFO, call_reports.log.name)
    calls = duckdb.sql(f"""
        SELECT conversation_id, conversation_start < '2025-06-22', media_stats_min_conversation_mos
        FROM '{larger_snapshot}/call_details.parquet'
        QUALIFY row_number() OVER (PARTITION BY conversation_id ORDER BY fetched_at DESC) = 1
    """).fetchall()
    labels = {
        call_id: score if score and 1 <= score <= 5 else None
        for call_id, _, score in calls
    }
    train_mean = np.mean(
        [
            labels[call_id]
            for call_id, is_train, _ in calls
            if is_train and labels[call_id]
        ]
    )

    rows = call_reports.call_quality_model(spark, larger_snapshot).collect()

    holdout_labels = {
        call_id: labels[call_id] for call_id, is_train, _ in calls if is_train is False
    }
    assert row_multiset(
        [(row.conversation_id, row.actual_mos) for row in rows]
    ) == row_multiset(holdout_labels.items())
    assert all(1 <= row.predicted_mos <= 5 for row in rows)
    predicted, actual = np.array([row[1:] for row in rows if row.actual_mos]).T
    assert np.linalg.norm(predicted - actual) <= 0.7 * np.linalg.norm(
        train_mean - actual
    )
    rmse_values = [
        np.sqrt(np.mean((estimate - actual) ** 2))
        for estimate in (predicted, train_mean)
    ]
    assert caplog.records[-1].args == pytest.approx((len(actual), *rmse_values))


@pytest.mark.parametrize("score, expected", [(None, 3.0), (99.0, 3.0), (4.5, 4.5)])
def test_forecast_is_constant_for_missing_invalid_or_constant_labels(
    spark, snapshot, score, expected
):
    calls_df = read_table(spark, snapshot, "call_details")
    calls_df = calls_df.withColumn(
        "media_stats_min_conversation_mos", lit(score).cast("double")
    )
    assert {
        row.predicted_mos
        for row in forecast_scores(calls_df, date(2025, 6, 22)).predictions.collect()
    } == {expected}


def score_daily_exports(spark, documents):
    """Score the documents as daily exports, with the first three duplicated, and return the rows in arrival order."""
    days = [datetime(2025, 1, 1) + timedelta(days=i) for i in range(len(documents))]
    rows = [
        (i, day, day, doc["name"], doc["packages"])
        for i, (day, doc) in enumerate(zip(days, documents))
    ]
    schema = f"export_id bigint, created_at timestamp_ntz, landed_at timestamp_ntz, {DOCUMENT_SCHEMA}"
    return sorted(
        anomalies.score_exports(
            anomalies.extract_export_features(make_df(spark, schema, rows + rows[:3]))
        ).collect()
    )


@pytest.mark.usefixtures("as_if_large")
def test_anomalous_exports_are_flagged_with_reason(spark):
    # These exporter failures are synthetic.
    anomalous_docs = {
        "too_few_packages": {"name": "org/app", "packages": None},
        "too_many_packages": make_sbom(
            "org/app", *[f"web:more-{i}" for i in range(900)]
        ),
        "missing_versions": make_sbom("org/app", *PACKAGES, version=None),
        "missing_licenses": make_sbom("org/app", *PACKAGES, license_text="NOASSERTION"),
        "malformed_names": make_sbom(
            "org/app", *[package.replace(":", "") for package in PACKAGES]
        ),
        "repeated_entries": make_sbom("org/app", *PACKAGES[:10] * 4),
    }
    earlier_docs = [make_sbom("org/unlicensed", *PACKAGES, license_text=None)] * 4
    earlier_docs += [make_sbom("org/app", *PACKAGES[: 30 + i % 10]) for i in range(30)]
    later_docs = [make_sbom("org/app", *PACKAGES), make_sbom("org/new", *PACKAGES)]

    scored = score_daily_exports(
        spark, [*earlier_docs, *anomalous_docs.values(), *later_docs]
    )

    assert [row.reason for row in scored] == [
        *[None] * len(earlier_docs),
        *anomalous_docs,
        *[None] * len(later_docs),
    ]


def test_empty_export_is_flagged_with_short_history_and_scores_have_no_lookahead(spark):
    rng = random.Random(0)
    documents = [
        make_sbom(f"org/r{i % 60}", *PACKAGES[: rng.randint(15, 25) + i % 60 // 4])
        for i in range(300)
    ]
    empty_export_ids = []
    for history_length in (1, 2, 3, 4):
        documents += [
            make_sbom(f"org/short-{history_length}", *PACKAGES[: 10 + i])
            for i in range(history_length)
        ]
        empty_export_ids.append(len(documents))
        documents.append(make_sbom(f"org/short-{history_length}"))

    scored = score_daily_exports(spark, documents)
    rescored = score_daily_exports(
        spark,
        documents + [make_sbom("org/short-2"), make_sbom("org/r0", *PACKAGES * 9)] * 9,
    )

    assert [row.export_id for row in scored if row.unusual] == empty_export_ids
    assert [row.score for row in rescored[: len(scored)]] == pytest.approx(
        [row.score for row in scored]
    )


def test_scores_each_export_once_and_detects_empty_exports_with_low_flag_rate(
    spark, larger_snapshot
):
    scored = sbom_reports.unusual_export_detection(spark, larger_snapshot).collect()
    export_ids = duckdb.sql(
        f"SELECT DISTINCT export_id FROM '{larger_snapshot}/sbom_documents.parquet'"
    ).fetchall()
    empty_export_flags = [
        row.unusual
        for row in scored
        if row.has_history and row.usages == 0 and row.usual_usages >= 10
    ]

    assert row_multiset([row[:1] for row in scored]) == row_multiset(export_ids)
    assert sum(empty_export_flags) >= 0.98 * len(empty_export_flags) > 100
    assert sum(row.unusual for row in scored) < 0.1 * len(scored)
