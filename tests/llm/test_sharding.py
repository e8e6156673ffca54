"""Test that shard sizes are exact and the shuffle is statistically uniform."""

import re
from collections import Counter, defaultdict
from math import comb, prod

import numpy as np
import pytest
from pyspark.sql.functions import create_map, greatest, lit

from nestlake.llm import queries
from nestlake.llm.sharding import (
    sample_communication_matrix,
    multivariate_hypergeometric,
    shuffle_into_shards,
)
from tests.helpers import row_multiset, executed_plan
from tests.llm.corpus import EDGE_CASE_DOCS


def assert_exact_shards(sharded_df, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in sharded_df.select("shard", "slot").collect():
        slots_by_shard[shard].append(slot)
    total = sum(map(len, slots_by_shard.values()))
    assert [sorted(slots_by_shard[shard]) for shard in range(num_shards)] == [
        list(range(len(range(shard, total, num_shards)))) for shard in range(num_shards)
    ]


def test_samples_follow_hypergeometric_distribution():
    group_sizes = np.array([5, 0, 3, 2])
    rng = np.random.default_rng(0)
    trials = 20_000
    observed = Counter(
        tuple(multivariate_hypergeometric(group_sizes, 4, rng)) for _ in range(trials)
    )
    probabilities = {
        outcome: prod(map(comb, group_sizes, outcome)) / comb(10, 4)
        for outcome in observed
    }
    assert sum(probabilities.values()) == pytest.approx(1)
    assert {
        outcome: count / trials for outcome, count in observed.items()
    } == pytest.approx(probabilities, abs=0.01)


def test_communication_matrix_has_exact_marginals_beyond_a_billion_rows():
    source_sizes = np.array([7 * 10**11, 0, 3 * 10**11 - 1, 1])
    target_sizes = np.full(8, 125 * 10**9)
    matrix = sample_communication_matrix(
        source_sizes, target_sizes, np.random.default_rng(0)
    )
    assert (
        matrix.min() >= 0
        and (matrix.sum(axis=1) == source_sizes).all()
        and (matrix.sum(axis=0) == target_sizes).all()
    )


@pytest.mark.parametrize("shards", [1, 5, 300])
def test_each_edge_case_row_is_assigned_one_slot(odd_docs, shards):
    df = odd_docs.withColumns(
        {"tags": create_map(lit("k"), "doc_id"), "SHARD": lit("replaced")}
    )
    sharded_df = shuffle_into_shards(df, shards)

    assert sharded_df.columns == [*odd_docs.columns, "tags", "shard", "slot"]
    assert row_multiset(sharded_df.select("doc_id", "text")) == row_multiset(
        EDGE_CASE_DOCS
    )
    assert_exact_shards(sharded_df, shards)


def test_shard_and_slot_are_independent_of_input_position(spark):
    assignments = np.array(shuffle_into_shards(spark.range(20_000), 10).collect())
    for input_bins, output_bins in (
        (assignments[:, 0] // 2000, assignments[:, 1]),
        (assignments[:, 0] % 10, assignments[:, 2] // 200),
    ):
        contingency_table = np.bincount(10 * input_bins + output_bins, minlength=100)
        # A chi-square statistic with 81 degrees of freedom falls outside this range about 0.1% of the time.
        assert 45 < ((contingency_table - 200) ** 2 / 200).sum() < 130


def test_assignments_depend_only_on_rows_and_seed(spark):
    df = spark.range(1000)
    assignments = row_multiset(shuffle_into_shards(df, 7))
    assert assignments == row_multiset(shuffle_into_shards(df.repartition(5), 7))
    assert (
        assignments & row_multiset(shuffle_into_shards(df, 7, seed=-1))
    ).total() < 10


def test_heavily_duplicated_rows_are_spread_evenly_across_shards(spark):
    sharded_df = shuffle_into_shards(
        spark.range(9000).select(greatest("id", lit(2999)).alias("id")), 4
    )
    assert_exact_shards(sharded_df, 4)
    assert all(
        680 < row["count"] < 820
        for row in sharded_df.filter("id = 2999").groupBy("shard").count().collect()
    )


def test_empty_input(no_docs):
    assert shuffle_into_shards(no_docs, 3).count() == 0


def test_query_shards_all_documents_in_one_exchange_without_python_udfs(spark, tables):
    sharded_df = queries.hypergeometric_sharding(spark, tables)
    docs = spark.read.parquet(f"{tables}/documents.parquet").collect()

    assert_exact_shards(sharded_df, 40)
    assert row_multiset(sharded_df.select("doc_id", "size")) == row_multiset(
        [(doc.doc_id, len(doc.text.encode()) + 16) for doc in docs]
    )
    plan = executed_plan(sharded_df).partition("== Initial Plan ==")[0]
    assert (
        not re.findall("Python|Arrow|RDD|rangepartitioning|SinglePartition", plan)
        and plan.count(" Exchange ") == 1
    )
