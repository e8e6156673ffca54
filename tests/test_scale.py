"""Tests for the query plan properties that let jobs scale to large, skewed tables."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from nestlake import scratch
from nestlake.operators.joins import lookup, tiled_join
from nestlake.operators.ordered import with_row_numbers, with_preceding_sum
from nestlake.operators.relational import latest, repeat_rows
from nestlake.plans import (
    call_reports,
    flattening,
    sbom_loads,
    sbom_reports,
    star_reports,
)
from nestlake.session import overridden
from tests.helpers import executed_plan

pytestmark = pytest.mark.usefixtures("as_if_large")

# Lower the AQE thresholds so that a partition of a few hundred kilobytes counts as skewed.
TINY_PARTITION_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame in which key 0 accounts for half of the rows."""
    return spark.range(100_000, numPartitions=8).withColumn(
        "key", col("id") % 2 * (col("id") % 1000)
    )


@pytest.fixture
def plans_of(spark, snapshot, monkeypatch):
    """Provide a function that runs a query and returns the executed plans of its result and all its checkpoints."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        plans.append(executed_plan(df.select("*")))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda query: "\n".join([executed_plan(query(spark, snapshot)), *plans])


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_against_own_aggregate_uses_skew_join(spark, hot):
    with overridden(spark, TINY_PARTITION_SETTINGS):
        assert "skew=true" in executed_plan(
            lookup(hot, hot.groupBy("key").count(), ["key"])
        )


def test_tiled_join_distributes_key_skewed_on_both_sides(hot):
    df = hot.filter("id < 1000")
    assert (
        largest_task_share(
            tiled_join(df, df.withColumnRenamed("id", "other"), "key", tile_rows=50)
        )
        < 0.3
    )


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeated_df = repeat_rows(spark.range(1), lit(20_001), "n")
    assert sorted(row.n for row in repeated_df.collect()) == list(range(20_001))
    assert largest_task_share(repeated_df) < 0.3


def test_row_numbers_and_running_totals_distribute_hot_key(spark, hot):
    with overridden(spark, TINY_PARTITION_SETTINGS):
        assert largest_task_share(with_row_numbers(hot, ["key", "id"], "n")) < 0.1
        assert (
            largest_task_share(
                with_preceding_sum(hot, ["key"], ["id"], "id", "total").filter(
                    "total >= 0"
                )
            )
            < 0.25
        )


def test_latest_uses_partial_aggregation_before_shuffle(hot):
    assert "partial_max_by" in executed_plan(latest(hot, ["key"], ["id"]))


@pytest.mark.parametrize(
    "query, unread",
    [
        (flattening.flatten_structs, "participants"),
        (sbom_loads.library_first_load, "versionInfo"),
        (sbom_reports.name_split_collisions, "versionInfo"),
        (sbom_reports.license_policy_findings, "versionInfo"),
        (sbom_reports.outdated_dependencies, "externalRefs"),
        (sbom_reports.dependency_changes, "licenseConcluded"),
        (call_reports.agent_daily_metrics, "segments"),
        (call_reports.division_daily_summary, "sessions"),
        (star_reports.library_adoption_trend, "versao_biblioteca"),
    ],
)
def test_scans_prune_unused_nested_fields(plans_of, query, unread):
    schemas = re.findall(r"ReadSchema: (.*)", plans_of(query))
    assert schemas and not any(unread in schema for schema in schemas)


@pytest.mark.parametrize(
    "query",
    [
        sbom_reports.library_join_modes,
        sbom_reports.lookalike_libraries,
        sbom_reports.similar_repositories,
        star_reports.fact_hash_delta,
        star_reports.dependency_periods,
        star_reports.star_sql_view,
        star_reports.top_libraries_by_manager,
        call_reports.employees_without_department,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_single_partitions_and_forced_broadcasts(
    plans_of, query
):
    assert not re.findall(
        "Cartesian|NestedLoop|SinglePartition|BroadcastExchange|EvalPython",
        plans_of(query),
    )


def test_sbom_stage_flatten_does_not_shuffle_raw_text(plans_of):
    plan = plans_of(sbom_loads.sbom_stage_flatten)
    assert set(re.findall(r"Exchange (\w+\(\w+)", plan)) == {
        "hashpartitioning(file_path"
    }
    assert not re.findall(
        "Cartesian|NestedLoop|SinglePartition|BroadcastExchange|BatchEvalPython", plan
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(5)).inputFiles()
    )
    assert (
        b"ReliableCheckpointRDD"
        in scratch.checkpoint(spark.range(5)).rdd.toDebugString()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
