import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, create_map, struct
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from nestlake.functions.names import clean_name, deduplicate_names
from nestlake.operators.flatten import (
    split_into_child_tables,
    expand_structs,
    count_flattened_rows,
    flatten,
    has_nested_columns,
)
from tests.brute_force import flat_rows
from tests.helpers import row_multiset, executed_plan, make_df


def random_type(rng, depth):
    kind = rng.choice(["scalar", "array", "struct", "struct"]) if depth else "scalar"
    if kind == "struct":
        return StructType(
            [StructField(name, random_type(rng, depth - 1)) for name in "xy"]
        )
    return ArrayType(random_type(rng, depth - 1)) if kind == "array" else LongType()


def random_value(rng, data_type):
    if rng.random() < 0.15:
        return None
    if isinstance(data_type, StructType):
        return {field.name: random_value(rng, field.dataType) for field in data_type}
    if isinstance(data_type, ArrayType):
        return [
            random_value(rng, data_type.elementType) for _ in range(rng.randrange(4))
        ]
    return rng.randrange(100)


def non_null_cells(flat_df):
    rows = flat_df.toArrow().to_pylist()
    return Counter(
        frozenset(cell for cell in row.items() if cell[1] is not None) for row in rows
    )


def expected_cells(records):
    rows = [row for record in records for row in flat_rows(record)]
    return Counter(
        frozenset(("_".join(keys), value) for keys, value in row) for row in rows
    )


@pytest.mark.parametrize("seed", range(8))
def test_flatten_matches_brute_force_on_random_schemas(spark, seed):
    rng = random.Random(seed)
    schema = StructType([StructField(name, random_type(rng, 4)) for name in "abc"])
    records = [
        {field.name: random_value(rng, field.dataType) for field in schema}
        for _ in range(12)
    ]
    nested_df = make_df(
        spark, schema.toDDL(), [tuple(record.values()) for record in records]
    )

    assert non_null_cells(flatten(nested_df)) == expected_cells(records)
    assert row_multiset(nested_df.select(count_flattened_rows(schema))) == row_multiset(
        [(len(flat_rows(record)),) for record in records]
    )


def test_flatten_matches_brute_force_on_wide_schema(spark):
    fields = ", ".join(f"f{i} int" for i in range(150))
    wide_struct = {f"f{i}": i for i in range(150)} | {"inner": [{"deep": [1, 2]}, None]}
    schema = f"items array<struct<{fields}, inner array<struct<deep array<int>>>>>, other array<int>"
    records = [
        {"items": [wide_struct, None], "other": [7, 8]},
        {"items": None, "other": []},
    ]

    flat_df = flatten(
        make_df(spark, schema, [tuple(record.values()) for record in records])
    )

    assert non_null_cells(flat_df) == expected_cells(records)


def test_flatten_expands_structs_in_place_and_appends_arrays_then_maps(spark):
    nested_df = make_df(
        spark,
        "m map<string, int>, a array<int>, s struct<x int, t struct<y int>>, z int",
        [],
    )
    assert flatten(nested_df).columns == ["s_x", "s_t_y", "z", "a", "m"]


@pytest.mark.parametrize(
    "map_type, entries, expected",
    [
        ("map<string, string>", {"a": "1", "b": None, "c": ""}, ["a=1", "b", "c="]),
        ("map<string, string>", {}, [""]),
        ("map<string, string>", None, [""]),
        (
            "map<int, array<int>>",
            {1: [2, None, 3], 4: [], 5: None},
            ["1=2=3", "4", "5"],
        ),
        ("map<string, struct<x int>>", {"k": {"x": 1}}, ['k={"x":1}']),
        ("array<map<string, int>>", [{"a": 1, "b": 2}, None], ["a=1", "b=2", ""]),
    ],
)
def test_map_entries_are_serialized_as_strings(spark, map_type, entries, expected):
    assert sorted(
        row.m for row in flatten(make_df(spark, f"m {map_type}", [entries])).collect()
    ) == sorted(expected)


def test_special_characters_and_name_collisions_preserve_values(spark):
    nested_df = spark.sql(
        "SELECT named_struct('b', 1, 'c.d', 2, 'wait (ms)', 3, 'B', 4) AS a, 5 AS a_b, array(6) AS element, "
        "7 AS `_0`, map('k', 8) AS key, 9 AS value, 10 AS `()`"
    )
    assert flatten(nested_df).first().asDict() == {
        **{"a_b": 1, "a_c_d": 2, "a_wait_ms": 3, "a_B_2": 4, "a_b_3": 5},
        **{"element": 6, "0": 7, "key": "k=8", "value": 9, "column": 10},
    }


def test_cleans_and_deduplicates_column_names():
    assert clean_name("__routing._tries[n] - x__") == "routing_tries_n_x"
    assert deduplicate_names(["a", "a_2", "A", "a"]) == ["a", "a_2", "A_3", "a_4"]


def test_separator_and_max_depth_are_configurable(spark):
    nested_df = make_df(
        spark,
        "s struct<items array<struct<tags array<int>>>>",
        [{"items": [{"tags": [1, 2]}]}],
    )

    assert flatten(nested_df, separator="/").columns == ["s/items/tags"]
    assert flatten(nested_df, max_depth=1).dtypes == [
        ("s_items", "struct<tags:array<int>>")
    ]
    assert flatten(nested_df, max_depth=0).dtypes == nested_df.dtypes
    assert has_nested_columns(
        flatten(nested_df, max_depth=1)
    ) and not has_nested_columns(flatten(nested_df, max_depth=2))


def test_scalars_of_any_type_pass_through(spark):
    values = {"d": date(2025, 1, 2), "n": Decimal("1.50"), "b": b"\x00\xff"}
    nested_df = make_df(
        spark, "s array<struct<d date, n decimal(5, 2), b binary>>", [[values]]
    )
    assert tuple(flatten(nested_df).first()) == tuple(values.values())


def test_expand_structs_preserves_arrays_and_row_count(spark):
    nested_df = make_df(
        spark, "s struct<x int, items array<int>>", [{"x": 1, "items": [2, 3]}, None]
    )
    assert row_multiset(expand_structs(nested_df)) == row_multiset(
        [(1, [2, 3]), (None, None)]
    )


def test_flatten_rejects_non_dataframe_input():
    with pytest.raises(ValueError, match="DataFrame"):
        flatten([{"a": 1}])


def test_child_tables_include_parent_keys(spark):
    orders = [{"who": {"name": "ann"}, "items": [{"sku": "x"}, None]}, None]
    schema = "id int, orders array<struct<who struct<name string>, items array<struct<sku string>>>>"
    nested_df = make_df(spark, schema, [(1, orders), (2, []), (3, None)])

    tables = split_into_child_tables(
        nested_df, ["id"], {"orders": "order_pos", "orders.items": "item_pos"}
    )

    assert row_multiset(tables[""]) == row_multiset([(1,), (2,), (3,)])
    assert row_multiset(tables["orders"]) == row_multiset([(1, 0, "ann"), (1, 1, None)])
    assert row_multiset(tables["orders.items"]) == row_multiset(
        [(1, 0, 0, "x"), (1, 0, 1, None)]
    )


def test_flatten_does_not_shuffle(spark):
    nested_df = spark.range(10).select(
        array(struct(array("id"), create_map("id", "id")))
    )
    assert "Exchange" not in executed_plan(flatten(nested_df))
