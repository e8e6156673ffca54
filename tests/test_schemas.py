"""Inferring schemas and reading under them. The conversations and broken texts are made up for the tests."""

import json
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timezone
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, date_add, lit

from nestlake.functions.types import to_nullable_schema
from nestlake.operators.flatten import flatten
from nestlake.plans import json_log
from nestlake.schemas import drift, evolving, inference, profiling, reading
from tests import brute_force
from tests.helpers import (
    EXTREME_MEMBERS,
    row_multiset,
    make_df,
    make_log_df,
    add_json_member,
    write_folder,
)

KEYS = ["a", "A", "b", "a.b", "[0]", "\\", "", "é"]
SCALARS = [None, True, 7, 2.5, "text", "2025-06-01 10:00:00", '{"inner": [1]}']


def random_object(rng, depth=3):
    return {
        key: random_json(rng, depth - 1) for key in rng.sample(KEYS, rng.randrange(4))
    }


def random_json(rng, depth):
    draw = rng.random() if depth else 1
    if draw < 0.3:
        return [random_json(rng, depth - 1) for _ in range(rng.randrange(3))]
    return random_object(rng, depth) if draw < 0.7 else rng.choice(SCALARS)


def expected_line_schemas(lines):
    parsed = [(line_id, text, brute_force.parsed(text)) for line_id, text in lines]
    invalid_rows = [
        (line_id, "struct<value:string>", text)
        for line_id, text, value in parsed
        if value is brute_force.INVALID
    ]
    valid_rows = [
        (i, brute_force.value_type_text(value), None)
        for i, _, value in parsed
        if value is not brute_force.INVALID
    ]
    return row_multiset(invalid_rows + valid_rows)


def expected_feed_schemas(lines):
    feeds = defaultdict(list)
    for feed, text in lines:
        if isinstance(value := brute_force.parsed(text), dict):
            feeds[feed].append(value)
    return row_multiset(
        [
            (feed, len(records), brute_force.merged_type_text(records) or "struct<>")
            for feed, records in feeds.items()
        ]
    )


@pytest.mark.parametrize(
    "lines, expected",
    [
        (
            [{"b": True, "n": 1, "x": 1.0, "z": None}],
            "b boolean, n bigint, x double, z string",
        ),
        ([{"t": "2025-06-01T10:00:00Z"}, {"u": "2025-06-01"}], "t timestamp, u string"),
        ([{"n": 1}, {"n": 1.5}], "n string"),
        ([{"n": 1}, {"n": None}], "n string"),
        ([{"s": {"x": 1}}, {"s": 1}], "s string"),
        ([{"a": [{"x": 1}, {"y": []}]}], "a array<struct<x bigint, y array<string>>>"),
        (
            [{"a.b": 1, "a": {"b": True}, "hollow": [{}]}],
            "a struct<b boolean>, `a.b` bigint",
        ),
        ([[{"x": 1}, 5, [{"deep": 1}]], "7", "{broken"], "x bigint"),
    ],
)
def test_schema_merge_rules(spark, lines, expected):
    assert inference.infer_schema(make_log_df(spark, *lines)) == to_nullable_schema(
        expected
    )


def test_type_widening_ignores_nulls_and_merges_numeric_types(spark):
    lines_df = make_log_df(
        spark,
        {"n": 1, "m": 1, "s": None, "z": None},
        {"n": 1.5, "m": "x", "s": {"a": [None, 2]}},
    )
    expected = "m string, n double, s struct<a array<bigint>>, z string"
    assert inference.infer_schema(lines_df, widen=True) == to_nullable_schema(expected)


def test_inferred_schema_merges_fields_of_drifted_documents(spark):
    old_doc = {"data": [{"start": datetime(2025, 6, 1, 9), "legs": [{"wait": 3}]}]}
    new_doc = '{"data": [{"note": "x", "legs": [{"wait": 4, "unit": "ms"}]}]}'
    legs_ddl = "legs array<struct<unit string, wait bigint>>"
    expected = to_nullable_schema(
        f"data array<struct<{legs_ddl}, note string, start timestamp>>"
    )
    assert inference.infer_schema_from_documents(spark, [old_doc, new_doc]) == expected
    assert inference.infer_schema_from_documents(spark, [new_doc, old_doc]) == expected


def test_empty_sample_falls_back_to_all_records(spark):
    assert inference.infer_schema(
        make_log_df(spark, {"n": 1}), sample_fraction=0
    ) == to_nullable_schema("n bigint")


def test_inference_raises_when_dynamic_keys_exceed_path_limit(spark, monkeypatch):
    monkeypatch.setattr(inference, "MAX_SCHEMA_PATHS", 10)
    with pytest.raises(ValueError, match="more than 10 paths"):
        inference.infer_schema(
            make_log_df(spark, *[{f"user-{i}": 1} for i in range(11)])
        )


def test_paths_dropped_by_schema_merge_do_not_count_toward_limit(spark, catalog):
    lines_df = make_log_df(
        spark,
        {"n": 1, "attrs": None},
        {"n": 2, "attrs": {f"user-{i}": i for i in range(101_000)}},
    )
    stats_df = reading.load_typed_table(catalog, "records", lines_df)
    assert row_multiset(stats_df) == row_multiset(
        [("$.n", "long", 2, 3, None), ("$.attrs", "string", 1, None, None)]
    )


def test_value_counts_match_profile_for_records_exceeding_spark_parser_limits(
    spark, catalog
):
    members = [
        EXTREME_MEMBERS[kind].replace("extra", kind)
        for kind in ("key", "fraction", "string", "nesting")
    ]
    lines_df = make_log_df(
        spark,
        {"n": 1, "nesting": None},
        *[add_json_member({"n": 1}, member) for member in members],
    )
    profile_df = profiling.profile_paths(lines_df).filter(
        "data_type NOT IN ('void', 'struct') AND NOT contains(path, '[]')"
    )

    stats_df = reading.load_typed_table(catalog, "records", lines_df)

    assert row_multiset(stats_df.select("path", "value_count")) == row_multiset(
        profile_df.select("path", "value_count")
    )


@pytest.mark.parametrize("depth, width", [(200, 1), (1, 2000)])
def test_reads_deeply_nested_and_wide_records(spark, catalog, depth, width):
    record = {"at": ["2025-06-01 10:00:00.000001", "2025-13-01 10:00:00"], "note": "7"}
    for _ in range(depth):
        record = {"inner": record, **{f"n{i}": i for i in range(width)}}

    stats = (
        reading.load_typed_table(catalog, "records", make_log_df(spark, record, record))
        .toArrow()
        .to_pylist()
    )

    deepest_path = "$" + ".inner" * depth
    expected = [
        (f"${'.inner' * level}.n{i}", "long", 2, 2 * i, None)
        for level in range(depth)
        for i in range(width)
    ]
    expected += [
        (
            f"{deepest_path}.at[]",
            "timestamp",
            2,
            None,
            datetime(2025, 6, 1, 10, 0, 0, 1),
        )
    ]
    assert row_multiset([row.values() for row in stats]) == row_multiset(
        [*expected, (f"{deepest_path}.note", "string", 2, None, None)]
    )


def test_random_logs_match_brute_force(spark):
    rng = random.Random(1)
    rows = [
        (i, f"feed-{rng.randrange(150)}", json.dumps(random_json(rng, 4)))
        for i in range(600)
    ]
    rows += [(600, "feed-0", ""), (601, "no-objects", "{cut off")]
    lines_df = make_df(spark, "line_id bigint, feed string, line_text string", rows)
    expected_counts = Counter(
        (path, "void" if value is None else brute_force.type_of(value))
        for _, _, text in rows[:600]
        for path, value in brute_force.nodes(json.loads(text))
    )

    assert row_multiset(
        inference.infer_line_schemas(lines_df)
    ) == expected_line_schemas([(i, text) for i, _, text in rows])
    assert row_multiset(
        inference.feed_schemas(lines_df).drop("schema_json")
    ) == expected_feed_schemas([row[1:] for row in rows])
    assert {
        (row.path, row.data_type): row.value_count
        for row in profiling.profile_paths(lines_df).collect()
    } == expected_counts


def test_full_log_schemas_match_brute_force(spark, snapshot, sql):
    by_line, by_feed = (
        sql.sql(f"SELECT {key}, line_text FROM call_lines").fetchall()
        for key in ("line_id", "feed")
    )
    assert row_multiset(
        json_log.json_text_schemas(spark, snapshot)
    ) == expected_line_schemas(by_line)
    assert row_multiset(
        json_log.feed_schema_trees(spark, snapshot)
    ) == expected_feed_schemas(by_feed)


def test_sampled_schema_covers_common_paths_and_reads_all_records(spark, snapshot, sql):
    records = brute_force.parse_records(
        text for text, in sql.sql("SELECT line_text FROM call_lines").fetchall()
    )
    values_by_path = defaultdict(list)
    record_counts = Counter()
    for record in records:
        record_counts.update({path for path, _ in brute_force.nodes(record)})
        for path, value in brute_force.nodes(record):
            values_by_path[path] += [] if value is None else [value]

    leaves = json_log.sampled_schema_read(spark, snapshot).collect()

    for path, data_type, value_count in leaves:
        type_counts = Counter(map(brute_force.type_of, values_by_path[path]))
        timestamp_count = sum(
            brute_force.parse_timestamp(value) is not None
            for value in values_by_path[path]
        )
        castable_counts = {
            "string": type_counts.total(),
            "double": type_counts["double"] + type_counts["long"],
            "timestamp": timestamp_count,
        }
        assert value_count == castable_counts.get(
            data_type, type_counts[data_type]
        ), path
    for path in (path for path, count in record_counts.items() if count >= 200):
        assert any(
            leaf.path.startswith(path) or path.startswith(leaf.path) for leaf in leaves
        ), path


def test_json_lines_round_trip_with_inferred_schema(spark, catalog, tmp_path):
    records = [
        {
            "id": i,
            "tags": ["x"] * (i % 3),
            "legs": [{"wait (ms)": i / 2, "ok": i % 2 == 0}],
            "a.b": {"c": str(i)},
        }
        for i in range(40)
    ]
    lines = [json.dumps(record) for record in records[2:]] + [
        json.dumps(records[:2]),
        "",
        "prose",
    ]
    folder = write_folder(
        tmp_path,
        {"one.jsonl": "\n".join(lines[:9]), "sub/two.log": "\r\n".join(lines[9:])},
    )

    stored_df = catalog.store(
        "records", reading.read_json_lines(spark, folder, sample_fraction=0.5)
    )

    assert (
        sorted(stored_df.toArrow().to_pylist(), key=lambda record: record["id"])
        == records
    )


def test_flattens_log_with_unknown_schema(spark, tmp_path):
    lines_df = make_log_df(
        spark,
        {"id": 1, "legs": [{"n (ms)": 5, "x": [1, 2]}, {}]},
        [{"id": 2, "legs": []}],
        "prose",
        "",
    )
    lines_df.write.parquet(str(tmp_path / "call_lines.parquet"))

    flat_df = json_log.dynamic_read_flatten(spark, str(tmp_path))

    assert flat_df.columns == ["id", "legs_n_ms", "legs_x"]
    assert row_multiset(flat_df) == row_multiset(
        [(1, 5, 1), (1, 5, 2), (1, None, None), (2, None, None)]
    )


def test_native_reader_preserves_all_values_when_types_are_compatible(spark, tmp_path):
    records = [
        {"n": 1, "N": "x", "legs": [{"a.b": 2}, None]},
        {"n": 2.5, "legs": None},
        {"n": None, "legs": [{}]},
    ]
    make_log_df(spark, records[0], records[1:], "", "prose", '{"n": 7').write.parquet(
        str(tmp_path / "call_lines.parquet")
    )

    assert row_multiset(
        json_log.json_lines_native_read(spark, str(tmp_path))
    ) == row_multiset(
        [
            ("$.n", "double", 2, 3.5, None),
            ("$.N", "string", 1, None, None),
            ("$.legs[].a\\.b", "long", 1, 2, None),
        ]
    )


@pytest.fixture
def regular_log(spark, sql, tmp_path):
    """Write the export files, which have no type conflicts, as a snapshot's log and return its folder and records."""
    records = brute_force.parse_records(
        text for text, in sql.sql("SELECT file_text FROM metrics_files").fetchall()
    )
    make_log_df(spark, *records, "prose").write.parquet(
        str(tmp_path / "call_lines.parquet")
    )
    return str(tmp_path), records


def test_flattened_log_matches_brute_force(spark, regular_log):
    folder, records = regular_log
    flat_df = json_log.dynamic_read_flatten(spark, folder)
    timestamp_cols = {
        name for name, data_type in flat_df.dtypes if data_type == "timestamp"
    }
    rows = [
        {"_".join(keys): value for keys, value in row}
        for record in records
        for row in brute_force.flat_rows(record)
    ]
    typed_rows = [
        row
        | {name: brute_force.parse_timestamp(row.get(name)) for name in timestamp_cols}
        for row in rows
    ]
    expected = [[row.get(name) for name in flat_df.columns] for row in typed_rows]

    assert timestamp_cols and set().union(*rows) <= set(flat_df.columns)
    assert row_multiset(
        [row.values() for row in flat_df.toArrow().to_pylist()]
    ) == row_multiset(expected)


def test_native_reader_counts_all_values_without_changing_session_config(
    spark, regular_log, monkeypatch
):
    folder, records = regular_log
    nodes = [node for record in records for node in brute_force.nodes(record)]
    scalar_counts = Counter(
        path
        for path, value in nodes
        if value is not None and not isinstance(value, (dict, list))
    )
    monkeypatch.setattr(spark.conf, "set", None)

    stats_df = json_log.json_lines_native_read(spark, folder).filter("value_count > 0")

    assert dict(stats_df.select("path", "value_count").collect()) == scalar_counts


def test_first_record_schema_read_stores_every_json_object_line(
    spark, catalog, tmp_path, monkeypatch
):
    first_record = {"n": 1, "s": {"t": None}, "hollow": {}}
    lines_df = make_log_df(
        spark, "prose", first_record, {"n": "x", "s": {"t": [2]}, "new": 1}, [{}]
    )
    lines_df.write.parquet(str(tmp_path / "call_lines.parquet"))
    monkeypatch.setattr(json_log, "empty_catalog", lambda _: catalog)

    json_log.first_record_schema_read(spark, str(tmp_path))

    assert row_multiset(catalog.read("call_records")) == row_multiset(
        [(1, (None,)), (None, ("[2]",))]
    )


def test_schema_is_inferred_from_first_record_of_first_file(spark, tmp_path):
    first_file_lines = [
        "prose",
        "[1]",
        '{"n": 1, "legs": [{"x": 1.5}]}',
        *['{"n": "text"}'] * 3,
    ]
    second_file_text = '{"n": 2.5, "legs": [{"x": 2, "y": {}}]}' + " " * 200
    folder = write_folder(
        tmp_path,
        {"b.jsonl": second_file_text, "a b.jsonl": "\n".join(first_file_lines)},
    )

    records_df = reading.read_by_first_record(spark, folder)

    assert records_df.schema == to_nullable_schema(
        "n bigint, legs array<struct<x double, y string>>"
    )
    assert row_multiset(records_df) == {
        (1, ((1.5, None),)): 1,
        (None, None): 3,
        (None, ((2.0, "{}"),)): 1,
    }
    assert (
        reading.infer_first_file_record_schema(spark, f"{folder}/b.jsonl")[
            "n"
        ].dataType.typeName()
        == "double"
    )


def test_embedded_json_is_parsed_and_raw_text_is_preserved(spark, tmp_path):
    payloads = [
        json.dumps({"n": 1, "origin": json.dumps({"score": 0.5})}),
        "[1]",
        '{"n": ',
        7,
        None,
    ]
    folder = write_folder(
        tmp_path,
        {"log.jsonl": "\n".join(json.dumps({"custom": value}) for value in payloads)},
    )

    records_df = reading.read_embedded_json(spark, folder)

    parsed_df = records_df.select(
        "custom.text", "custom.json.n", "custom.json.origin.json.score"
    )
    assert row_multiset(parsed_df) == row_multiset(
        [
            (payloads[0], 1, 0.5),
            *[(text, None, None) for text in ("[1]", '{"n": ', "7", None)],
        ]
    )


def test_case_colliding_and_variable_like_keys_get_distinct_columns(spark, catalog):
    lines_df = make_log_df(
        spark, {"ID": 1, "id": "x", "s": {"K": 2, "k": 3}, "${x}": 4}
    )
    stored_df = catalog.store(
        "records", reading.read_records(lines_df, inference.infer_schema(lines_df))
    )
    assert flatten(stored_df).first().asDict() == {
        "ID": 1,
        "id_2": "x",
        "s_K": 2,
        "s_k_2": 3,
        "$_{x}": 4,
    }


def test_single_document_is_read_as_typed_row(spark):
    document = {
        "at": "2025-04-24 21:55:01.352000+00:00",
        "day": date(2025, 4, 24),
        "extra": '{"n": [1]}',
        "no": None,
    }
    timestamp = datetime(2025, 4, 24, 21, 55, 1, 352000, timezone.utc)

    def read_rows(*args):
        return reading.read_document(spark, *args).toArrow().to_pylist()

    assert read_rows(document) == [
        {"at": timestamp, "day": "2025-04-24", "extra": {"n": [1]}, "no": None}
    ]
    assert read_rows(document, False)[0]["extra"] == '{"n": [1]}'
    assert read_rows("plain words") == [{"value": "plain words"}]
    assert inference.infer_document_type(document) == to_nullable_schema(
        "at timestamp, day string, extra string, no string"
    )


def test_first_record_inference_skips_leading_malformed_lines(spark):
    lines_df = make_log_df(spark, *["{broken"] * 150, {"first": 1}, {"second": 1})
    assert reading.infer_first_record_schema(lines_df) == to_nullable_schema(
        "first bigint"
    )


def test_saved_feed_schema_applies_to_new_records(spark, catalog):
    lines_df = make_log_df(spark, {"n": 1}, {"tags": ["a"]}).withColumn(
        "feed", lit("web")
    )
    catalog.replace("feeds", inference.feed_schemas(lines_df))

    schema = inference.load_feed_schema(catalog, "feeds", "web")

    assert row_multiset(
        reading.read_records(make_log_df(spark, {"n": 2, "new": 1}), schema)
    ) == row_multiset([(2, None)])
    with pytest.raises(KeyError):
        inference.load_feed_schema(catalog, "feeds", "unknown")


def test_extracts_leaves_from_deeply_nested_documents(spark):
    leaves_df = profiling.extract_leaf_values(
        make_log_df(spark, '{"a":' * 1500 + '"\\ud800x"' + "}" * 1500)
    )
    assert row_multiset(leaves_df) == row_multiset(
        [(0, "$" + ".a" * 1500, "text", "?x", None)]
    )


def test_type_mismatches_and_malformed_lines_are_quarantined(spark, catalog):
    lines_df = make_log_df(
        spark, {"n": 1}, {"n": 2.5}, {"n": "2"}, {"m": {"x": 1}}, "prose", {"m": None}
    )
    lines_df = lines_df.withColumn(
        "received_at", date_add(lit(date(2025, 6, 1)), col("line_id").cast("int"))
    )

    verdicts_df = drift.check_against_baseline(catalog, lines_df, date(2025, 6, 2))

    assert dict(verdicts_df.select("line_id", "verdict").collect()) == dict(
        enumerate(["ok", "retyped", "extended", "unreadable", "ok"], 1)
    )
    quarantined_df = catalog.read(drift.QUARANTINE_TABLE).select("line_text", "verdict")
    assert row_multiset(quarantined_df) == row_multiset(
        [('{"n": "2"}', "retyped"), ("prose", "unreadable")]
    )


def test_schema_evolution_adds_columns_without_rewriting_existing_files(spark, catalog):
    def append_batch(day, *records):
        lines_df = make_log_df(spark, {"data": list(records)}).withColumn(
            "day", lit(day)
        )
        evolving.append_daily_batches(
            catalog, "calls", evolving.extract_scalar_fields(lines_df, "day"), "day"
        )
        return {
            path: Path(urlparse(path).path).read_bytes()
            for path in catalog.read("calls").inputFiles()
        }

    first_day = date(2025, 6, 1)
    second_day = date(2025, 6, 2)
    initial_files = append_batch(
        first_day, {"Id": 1, "nested": {"x": 1}, "list": [], "later": None}
    )
    append_batch(second_day, {"id": 2, "later": True})
    append_batch(second_day, {"id": 2, "later": True})
    all_files = append_batch(second_day, {"id": 3})

    assert initial_files.items() < all_files.items()
    assert row_multiset(catalog.read("calls").select("id", "later")) == row_multiset(
        [("1", None), ("2", "true"), ("3", None)]
    )
    assert row_multiset(evolving.get_column_history(catalog, "calls")) == row_multiset(
        [("id", first_day, 3, 0), ("later", second_day, 1, 2)]
    )
