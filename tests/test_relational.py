"""Tests for joins, unions, sampling, ordered scans and merges."""

import random
import statistics
from collections import Counter
from datetime import datetime
from itertools import permutations
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    explode,
    lag,
    lit,
    md5,
    row_number,
    struct,
)

from nestlake.operators import relational
from nestlake.operators.joins import (
    join_on_check_hash,
    lookup,
    tiled_join,
    anti_join_on_numeric_key,
)
from nestlake.operators.merge import (
    BATCH_ID,
    append_changes,
    upsert_latest,
    read_current_state,
    split_batches,
)
from nestlake.operators.ordered import (
    exact_median,
    with_row_numbers,
    with_previous_order_key,
    with_previous_values,
    with_preceding_sum,
)
from nestlake.plans import call_reports
from nestlake.plans.common_sql import FLAT_COLUMNS, USAGES
from nestlake.plans.json_log import call_lines_sample
from nestlake.plans.sbom_reports import usage_preview
from nestlake.sources.snapshot import read_table
from tests.helpers import row_multiset, make_df


@pytest.fixture
def skewed(spark):
    """Return a randomly ordered DataFrame in which one hot key accounts for about half of the rows."""
    rng = random.Random(0)
    positions = rng.sample(range(2000), 2000)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", None, "a", "z"]),
            position,
            rng.randrange(-5, 9),
        )
        for position in positions
    ]
    return make_df(spark, "key string, place int, value int", rows)


@pytest.mark.parametrize(
    "how", ["inner", "left", "right", "full", "left_semi", "left_anti"]
)
def test_join_on_check_hash_matches_md5_join(spark, how):
    left_df = make_df(
        spark,
        "a string, b string",
        [("x", "y"), ("x:y", None), (None, None), ("only", "left")],
    )
    right_df = make_df(
        spark, "c string, id int", [("x:y", 1), ("x:y", 2), ("", 3), ("only right", 4)]
    )
    expected_df = left_df.join(right_df, md5(concat_ws(":", "a", "b")) == md5("c"), how)
    assert row_multiset(
        join_on_check_hash(left_df, right_df, ["a", "b"], ["c"], how)
    ) == row_multiset(expected_df)


def test_lookup_matches_null_keys(spark):
    df = make_df(spark, "k int", [1, None, 2])
    lookup_df = make_df(spark, "k int, v string", [(1, "one"), (None, "none")])
    assert row_multiset(lookup(df, lookup_df, ["k"])) == row_multiset(
        [(1, "one"), (None, "none"), (2, None)]
    )


def test_tiled_join_matches_inner_join(skewed):
    left_df = skewed.filter("place < 200").drop("value")
    right_df = skewed.filter("place > 1900").select("key", "value")
    assert row_multiset(
        tiled_join(left_df, right_df, "key", tile_rows=16)
    ) == row_multiset(left_df.join(right_df, "key"))


def test_numeric_anti_join_returns_unknown_non_numeric_and_null_keys(spark):
    employees_df = make_df(
        spark,
        "id int, unit string",
        [(1, "10"), (2, " +010 "), (3, "50"), (4, "ten"), (5, None)],
    )
    unmatched_df = anti_join_on_numeric_key(
        employees_df,
        "unit",
        make_df(spark, "unit_id bigint", [10, 20, None]),
        "unit_id",
    )
    assert sorted(row.id for row in unmatched_df.collect()) == [3, 4, 5]


def test_conform_columns_renames_existing_and_adds_missing_as_null_strings(spark):
    conformed_df = relational.conform_columns(
        make_df(spark, "a int", [1]), {"a": "x", "b": "y"}
    )
    assert (conformed_df.dtypes, conformed_df.first()) == (
        [("x", "int"), ("y", "string")],
        (1, None),
    )


def test_unions_match_columns_by_name(spark):
    dfs = [
        make_df(spark, "a int, b int", [(1, None), (1, None), (2, 3)]),
        make_df(spark, "a int", [1, 4]),
    ]
    assert row_multiset(relational.union_distinct(dfs)) == row_multiset(
        [(1, None), (2, 3), (4, None)]
    )
    with pytest.raises(ValueError):
        relational.union_distinct([])


def test_max_id_defaults_to_zero_for_empty_table_or_missing_column(spark):
    dfs = [spark.range(3, 8), spark.range(0), spark.range(3).drop("id")]
    assert [relational.get_max_id(df, "id") for df in dfs] == [7, 0, 0]


@pytest.mark.parametrize("key", [None, "id"])
def test_sample_is_reproducible_and_has_expected_size(spark, key):
    sample, same_seed, other_seed = (
        row_multiset(relational.sample_rows(spark.range(10_000), 0.1, seed, key))
        for seed in (1, 1, 2)
    )
    assert sample == same_seed != other_seed
    assert abs(len(sample) - 1000) < 150


def test_sample_by_key_is_independent_of_partitioning(spark):
    df = spark.range(1000)
    assert row_multiset(relational.sample_rows(df, key="id")) == row_multiset(
        relational.sample_rows(df.repartition(3), key="id")
    )


def test_log_sample_contains_about_ten_percent_of_source_lines(spark, snapshot, sql):
    lines = row_multiset(sql.sql("FROM call_lines").fetchall())
    sample = row_multiset(call_lines_sample(spark, snapshot))
    assert sample <= lines
    assert abs(len(sample) - len(lines) / 10) <= 2 + 1.5 * len(lines) ** 0.5


def test_usage_preview_returns_five_source_rows_and_total_count(spark, snapshot, sql):
    usages = row_multiset(sql.sql(f"SELECT {FLAT_COLUMNS} FROM {USAGES}").fetchall())
    preview_df = usage_preview(spark, snapshot)
    assert row_multiset(preview_df.drop("total_rows")) <= usages
    assert row_multiset(preview_df.select("total_rows")) == {(usages.total(),): 5}


def test_row_numbers_match_global_window(skewed, as_if_large):
    order_by = ["key", "value", "place"]
    expected_df = skewed.withColumn(
        "n", row_number().over(Window.orderBy(*order_by)) + lit(2**40)
    )
    assert row_multiset(
        with_row_numbers(skewed, order_by, "n", offset=2**40)
    ) == row_multiset(expected_df)


def test_duplicate_rows_get_unique_row_numbers(spark, as_if_large):
    numbered_df = with_row_numbers(
        make_df(spark, "v string", ["b", "a", None, "a"]), ["v"], "n", offset=1
    )
    assert row_multiset(numbered_df) == row_multiset(
        [(None, 2), ("a", 3), ("a", 4), ("b", 5)]
    )
    assert with_row_numbers(spark.range(0), ["id"], "n").isEmpty()


def test_preceding_sum_and_previous_key_match_window_functions(skewed, as_if_large):
    window = Window.partitionBy("key").orderBy("place")
    expected_sum_df = skewed.withColumn(
        "before", F.sum("value").over(window) - col("value")
    )
    expected_lag_df = skewed.withColumn("previous", lag(struct("place")).over(window))

    assert row_multiset(
        with_preceding_sum(skewed, ["key"], ["place"], "value", "before")
    ) == row_multiset(expected_sum_df)
    assert row_multiset(
        with_previous_order_key(skewed, ["key"], ["place"], "previous")
    ) == row_multiset(expected_lag_df)


def test_medians_are_exact(spark, as_if_large):
    rng = random.Random(0)
    groups = {
        size: [rng.randrange(40) for _ in range(size)]
        for size in (1, 2, 3, 4, 10, 11, 500)
    }
    histogram = [
        (key, value, count)
        for key, values in groups.items()
        for value, count in Counter(values).items()
    ]
    medians_df = exact_median(
        make_df(spark, "key int, value int, n bigint", histogram),
        ["key"],
        "value",
        "n",
        "median",
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_split_batches_orders_by_period_and_preserves_all_rows(spark):
    batches = split_batches(spark.range(30), (col("id") % 3).cast("string"))
    assert [
        (period, row_multiset(batch_df)) for period, batch_df in batches.items()
    ] == [
        (str(remainder), row_multiset([(i,) for i in range(remainder, 30, 3)]))
        for remainder in range(3)
    ]


@pytest.mark.parametrize("partition_by", [None, "day"])
@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_upsert_is_order_independent_and_idempotent(
    spark, catalog, partition_by, order
):
    batches = [
        [(1, "old", "1"), (2, "only", "1")],
        [(1, "mid", "2"), (None, "x", "2")],
        [(1, None, "3")] * 2,
    ]
    for batch_index in [*order, order[0]]:
        batch_df = make_df(
            spark, "id int, note string, day string", batches[batch_index]
        )
        upsert_latest(catalog, "t", batch_df, ["id"], ["day"], partition_by)
    assert row_multiset(catalog.read("t")) == row_multiset(
        [(1, None, "3"), (2, "only", "1"), (None, "x", "2")]
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("count", [3, 600])
def test_previous_values_match_window_across_range_partitions(skewed, count):
    window = Window.partitionBy("key").orderBy("place").rowsBetween(-count, -1)
    expected_df = skewed.withColumn("recent", collect_list("value").over(window))
    assert row_multiset(
        with_previous_values(skewed, ["key"], ["place"], col("value"), count, "recent")
    ) == row_multiset(expected_df)


def test_upsert_rewrites_only_changed_partitions(spark, catalog):
    def upsert(*rows):
        upsert_latest(
            catalog,
            "t",
            make_df(spark, "id int, day string", rows),
            ["id"],
            ["day"],
            "day",
        )
        return set(catalog.read("t").inputFiles())

    files_before = upsert((None, "1"), (2, "2"))
    files_after = upsert((None, "3"))

    assert ["day=2" in path for path in files_before & files_after] == [True]
    assert files_after < upsert((2, "0"), (3, "0"))
    assert row_multiset(catalog.read("t")) == row_multiset(
        [(2, "2"), (None, "3"), (3, "0")]
    )


def test_upsert_reads_only_partitions_with_matching_keys(spark, catalog):
    def upsert(*rows):
        upsert_latest(
            catalog,
            "t",
            make_df(spark, "id int, day string", rows),
            ["id"],
            ["day"],
            "day",
        )

    catalog.append(
        "t", make_df(spark, "id int, day string", [(1, "1"), (2, "2")]), "day"
    )
    upsert((3, "3"))
    # Deliberately corrupt an unrelated partition's file so that any attempt to read it fails.
    (unrelated_file,) = [
        path for path in catalog.read("t").inputFiles() if "day=2" in path
    ]
    Path(urlparse(unrelated_file).path).write_bytes(b"damaged")
    upsert((1, "4"), (3, "4"))

    assert row_multiset(catalog.read("t").filter("day != '2'")) == row_multiset(
        [(1, "4"), (3, "4")]
    )


def test_daily_upsert_replaces_stored_record_with_latest_fetch(
    spark, snapshot, tmp_path, monkeypatch
):
    days = [datetime(2025, 6, day) for day in (1, 2, 3)]
    fetches_df = read_table(spark, snapshot, "call_details").limit(1).drop("fetched_at")
    fetches_df = fetches_df.withColumn(
        "fetched_at", explode(lit(list(map(str, days))).cast("array<timestamp_ntz>"))
    )
    fetches_df.write.parquet(str(tmp_path / "call_details.parquet"))
    original_merge = call_reports.merge_fetches
    stored_timestamps = []

    def merge_spy(catalog, batch_df):
        original_merge(catalog, batch_df)
        stored_timestamps.append(
            [
                row.fetched_at
                for row in catalog.read(call_reports.LATEST_TABLE).collect()
            ]
        )

    monkeypatch.setattr(call_reports, "merge_fetches", merge_spy)
    call_reports.call_latest_upsert(spark, str(tmp_path))

    assert stored_timestamps == [[day] for day in days]


def test_append_changes_preserves_existing_files_until_compaction(spark, catalog):
    def append_batch(batch_id, *keys):
        changes_df = make_df(
            spark, "key int, value int", [(key, batch_id) for key in keys]
        )
        append_changes(catalog, "t", changes_df, ["key"], batch_id)
        return set(catalog.read("t").inputFiles())

    file_sets = [
        append_batch(0, 1, 2, None),
        *[append_batch(batch_id, 1) for batch_id in range(1, 7)],
    ]
    assert all(before < after for before, after in zip(file_sets, file_sets[1:]))

    for batch_id, key in [(7, 2), (7, 2), (8, 3), (10, 3)]:
        append_batch(batch_id, key)
    assert row_multiset(catalog.read("t").groupBy(BATCH_ID).count()) == row_multiset(
        [("7", 3), ("8", 1), ("10", 1)]
    )
    assert row_multiset(read_current_state(catalog, "t", ["key"])) == row_multiset(
        [(None, 0), (1, 6), (2, 7), (3, 10)]
    )
