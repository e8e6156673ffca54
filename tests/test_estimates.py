"""Test sketch estimates against exact results, on snapshot tables and synthetic data large enough to force approximation."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import exp, floor, rand

from nestlake.calls.reports import metric_percentiles
from nestlake.operators.sketches import find_frequent_values
from nestlake.plans import call_reports, json_log, sbom_reports, star_reports
from nestlake.plans.common_sql import (
    LATEST_SESSIONS,
    PARSED_LINES,
    USAGES,
    build_json_nodes_sql,
)
from nestlake.sbom import history
from nestlake.schemas.profiling import estimate_field_cardinality


def assert_frequent(estimates, exact, min_share):
    threshold = min_share * sum(exact.values())
    assert {
        value for value, count in exact.items() if count >= threshold
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert (
            exact[value] >= threshold / 2
            and abs(estimate - exact[value]) <= threshold / 4
        )


def assert_percentiles(row, sorted_values):
    size = len(sorted_values)
    assert row.readings == size and row.p50 <= row.p90 <= row.p99
    for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
        ranks = range(
            bisect_left(sorted_values, value) + 1,
            bisect_right(sorted_values, value) + 1,
        )
        assert any(abs(rank - quantile * size) <= 1 + size / 200 for rank in ranks)


def test_frequent_packages(spark, snapshot, sql):
    exact = dict(
        sql.sql(f"SELECT package_name, count(*) FROM {USAGES} GROUP BY ALL").fetchall()
    )
    assert_frequent(
        dict(sbom_reports.approx_frequent_packages(spark, snapshot).collect()),
        exact,
        0.001,
    )


def test_frequent_values_in_long_tailed_distribution(spark, as_if_large):
    values_df = spark.range(200_000).select(
        floor(exp(rand(0) * 14)).cast("string").alias("v")
    )
    exact = dict(values_df.groupBy("v").count().collect())

    assert_frequent(
        dict(find_frequent_values(values_df, "v", 0.005).collect()), exact, 0.005
    )
    assert (
        find_frequent_values(values_df.filter("v = 'none'"), "v", 0.005).collect() == []
    )


def test_library_reach(spark, snapshot, sql):
    exact = sql.sql("""
        SELECT biblioteca_id, coalesce(month, 'all'), count(*), count(DISTINCT repositorio_id)
        FROM (SELECT *, anomesdia[:6] AS month FROM tbl_conformidade_open_source)
        WHERE biblioteca_id IS NOT NULL AND repositorio_id IS NOT NULL
        GROUP BY biblioteca_id, ROLLUP (month)
    """).fetchall()
    estimates = sorted(star_reports.approx_library_reach(spark, snapshot).collect())
    assert estimates == [
        (*row[:3], pytest.approx(row[3], rel=0.05)) for row in sorted(exact)
    ]


def test_monthly_sketches_merge_over_any_month_range(spark):
    facts_df = spark.range(120_000).selectExpr(
        "1 AS biblioteca_id",
        "id % 70000 AS repositorio_id",
        "concat('20240', 1 + id DIV 40000, '01') AS anomesdia",
    )
    sketches_df = history.build_reach_sketches(facts_df)
    expected_by_range = {
        (): (120_000, 70_000),
        ("202402",): (80_000, 70_000),
        ("202402", "202402"): (40_000, 40_000),
    }
    for month_range, (row_count, repo_count) in expected_by_range.items():
        assert history.estimate_reach_between(sketches_df, *month_range).first() == (
            1,
            row_count,
            pytest.approx(repo_count, rel=0.05),
        )


def test_metric_percentiles(spark, snapshot, sql):
    exact = sql.sql(f"""
        SELECT routing.queue.name, metric.name, list(metric.value ORDER BY metric.value)
        FROM (SELECT routing, unnest(session.metrics) AS metric FROM {LATEST_SESSIONS})
        WHERE metric.name IS NOT NULL AND metric.value IS NOT NULL GROUP BY ALL
    """).fetchall()
    estimates = {
        row[:2]: row
        for row in call_reports.approx_metric_percentiles(spark, snapshot).collect()
    }
    assert len(estimates) == len(exact)
    for queue, name, values in exact:
        assert_percentiles(estimates[queue, name], values)


def test_metric_percentiles_on_large_input(spark):
    calls_df = spark.range(100_000).selectExpr(
        "id AS conversation_id",
        "1 AS fetched_at",
        "named_struct('queue', named_struct('name', string(NULL))) AS routing",
        "array(struct(array(struct(array(struct('t' AS name, id * id - 5 AS value)) AS metrics)) AS sessions))"
        " AS participants",
    )
    assert_percentiles(
        metric_percentiles(calls_df).first(), [i * i - 5 for i in range(100_000)]
    )


def test_field_cardinality(spark, snapshot, sql):
    exact = sql.sql(
        f"SELECT path, count(*), count(DISTINCT text) FROM {build_json_nodes_sql(PARSED_LINES)} WHERE text IS NOT NULL GROUP BY ALL"
    ).fetchall()
    estimates = sorted(json_log.approx_field_cardinality(spark, snapshot).collect())
    assert estimates == [
        (*row[:2], pytest.approx(row[2], rel=0.05)) for row in sorted(exact)
    ]


def test_distinguishes_high_and_low_cardinality_fields(spark):
    lines_df = spark.range(60_000).selectExpr(
        "to_json(struct(string(id) AS id, '' AS kind, id AS n)) AS line_text"
    )
    assert sorted(estimate_field_cardinality(lines_df).collect()) == [
        ("$.id", 60_000, pytest.approx(60_000, rel=0.05)),
        ("$.kind", 60_000, 1),
    ]
