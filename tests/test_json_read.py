"""Reading JSON under a known schema. The broken texts are made up for the tests."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct, to_json, when
from pyspark.sql.types import ArrayType, DoubleType, MapType, StringType, StructType

from nestlake.calls.log import QUARANTINE_TABLE, read_conversations
from nestlake.functions import json_parse
from nestlake.functions.json_walk import json_paths
from nestlake.functions.types import embedded_json_type
from nestlake.operators import json_read
from nestlake.operators.json_read import (
    ConformanceRules,
    is_json,
    explode_json_arrays,
    with_json_object,
    with_json_records,
)
from tests.brute_force import INVALID, parsed
from tests.helpers import EXTREME_MEMBERS, row_multiset, make_log_df, add_json_member

TEXTS = [
    *["{}", " [1] ", "null", '"text"', "-1.5e3", '{"a": {"b": [null]}}', "\t\r\n true"],
    *[
        "",
        " ",
        "{",
        "{} {}",
        "{},{}",
        "{}]",
        "1,2",
        "[1,]",
        "{'a': 1}",
        "{a: 1}",
        "NaN",
        "01",
        '"\t"',
        "// x\n1",
    ],
]


def read(spark, line, schema, conformance=ConformanceRules.EXACT):
    record = (
        with_json_object(
            make_log_df(spark, line), "line_text", schema, "record", conformance
        )
        .first()
        .record
    )
    return record.asDict(recursive=True)


def test_jvm_and_python_parsers_follow_strict_json_grammar(spark):
    validity_df = make_log_df(spark, *TEXTS).select(
        "line_text", is_json("line_text"), json_paths("line_text").isNotNull()
    )
    assert row_multiset(validity_df) == row_multiset(
        [(text, *[parsed(text) is not INVALID] * 2) for text in TEXTS]
    )


def test_type_mismatch_nulls_only_the_mismatched_value(spark):
    line = {
        "items": [
            {"n": 1, "x": 2},
            {"n": "3", "x": 2.5},
            7,
            {"n": 1.0, "x": True},
            {"N": 1, "extra": 1},
        ]
    }
    all_nulls = {"n": None, "x": None}
    assert read(spark, line, "items array<struct<n bigint, x double>>") == {
        "items": [{"n": 1, "x": 2.0}, {"n": None, "x": 2.5}, None, all_nulls, all_nulls]
    }


@pytest.mark.parametrize(
    "fit, expected",
    [
        (ConformanceRules.LENIENT, {"text": '{"a":1}', "texts": ["a", "1", None]}),
        (ConformanceRules.EXACT, {"text": None, "texts": ["a", None, None]}),
        (ConformanceRules.WHOLE_ARRAYS, {"text": None, "texts": None}),
    ],
)
def test_string_coercion_follows_conformance_rules(spark, fit, expected):
    assert (
        read(
            spark,
            {"text": {"a": 1}, "texts": ["a", 1, None]},
            "text string, texts array<string>",
            fit,
        )
        == expected
    )


def test_keys_support_special_characters(spark):
    line = {"a.b": 1, "`": 2, "it's": {"k": 3, "bad": "x"}}
    schema = "`a.b` int, ```` int, `it's` map<string, int>"
    assert read(spark, line, schema) == {
        "a.b": 1,
        "`": 2,
        "it's": {"k": 3, "bad": None},
    }


def test_reads_records_from_top_level_object_or_array(spark):
    lines_df = make_log_df(
        spark, {"n": 1}, [{"n": 2}, 5, None, [{"n": 9}], {"n": 3}], "7", '{"n": 1'
    )
    result_df = with_json_records(lines_df, "line_text", "n int", "records").select(
        "line_id", "records.n"
    )
    assert row_multiset(result_df) == row_multiset(
        [(0, [1]), (1, [2, 3]), (2, []), (3, None)]
    )


def test_falls_back_to_python_only_when_jvm_rejects_input(spark, monkeypatch):
    def echo(text, *_):
        return when(text.isNotNull(), to_json(struct(text.alias("seen"))))

    monkeypatch.setattr(json_read, "conformed_json", echo)
    records_df = with_json_object(
        make_log_df(spark, {"other": 1}, "7", "{broken"),
        "line_text",
        "seen string",
        "record",
    )
    assert row_multiset(records_df.select("record.seen")) == {
        (None,): 2,
        ("{broken",): 1,
    }


def test_falls_back_to_python_only_when_jvm_rejects_embedded_json(spark, monkeypatch):
    monkeypatch.setattr(
        json_read,
        "conformed_json",
        lambda text, *_: when(text.isNotNull(), '{"seen": true}'),
    )
    schema = (
        StructType()
        .add("seen", "boolean")
        .add("held", embedded_json_type(StructType().add("n", "long")))
    )
    lines_df = make_log_df(
        spark,
        *[
            {"held": payload}
            for payload in ('{"n": 1}', "[1]", "prose", {"n": 2}, "{broken")
        ],
    )
    records_df = with_json_object(lines_df, "line_text", schema, "record")
    assert row_multiset(records_df.select("record.seen", "record.held.json.n")) == {
        (None, 1): 1,
        (None, None): 3,
        (True, None): 1,
    }


@pytest.mark.parametrize("fit", ConformanceRules)
def test_jvm_and_python_parsers_agree_on_embedded_json(spark, monkeypatch, fit):
    inner_schema = (
        StructType()
        .add("it's `${n}`", "long")
        .add("again", embedded_json_type(ArrayType(DoubleType())))
    )
    embedded_type = embedded_json_type(inner_schema)
    schema = (
        StructType()
        .add("one", embedded_type)
        .add("list", ArrayType(embedded_type))
        .add("map", MapType(StringType(), embedded_type))
    )
    payloads = [
        {"it's `${n}`": n, "again": nested}
        for n in (1, "1")
        for nested in ("[1, 2.5]", '[1, "x"]', "[1", [1])
    ]
    values = [
        *map(json.dumps, payloads),
        *TEXTS,
        None,
        7,
        payloads[0],
        '{"again": 1, "again": "[3]"}',
    ]
    values += [
        add_json_member(payloads[0], member) for member in EXTREME_MEMBERS.values()
    ]
    values.append(json.dumps({"again": '[4, {"k": 1, "k": 2}]'}))
    lines_df = make_log_df(
        spark,
        *[
            line
            for v in values
            for line in ({"one": v}, {"list": [v, None]}, {"map": {"k": v}})
        ],
    )

    def parse_records():
        parsed_df = with_json_object(lines_df, "line_text", schema, "record", fit)
        assert parsed_df.schema["record"].dataType == schema
        return row_multiset(parsed_df.select("line_id", col("record").cast("string")))

    jvm_records = parse_records()
    monkeypatch.setattr(json_read, "is_compact", lambda _: False)
    assert parse_records() == jvm_records


def test_reads_json_exceeding_spark_parser_limits(spark):
    texts = [add_json_member({"n": 1}, member) for member in EXTREME_MEMBERS.values()]
    lines_df = make_log_df(spark, *texts, *[text[:-1] for text in texts])
    records_df = with_json_object(lines_df, "line_text", "n bigint", "record")
    assert row_multiset(records_df.select("record.n", is_json("line_text"))) == {
        (1, True): len(texts),
        (None, False): len(texts),
    }


@settings(max_examples=3000, derandomize=True, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"[[]]{},: 1", '"k"', '{"k":', "[]", "{}", "null", "NaN"]),
        max_size=9,
    ).map("".join)
)
def test_iterative_parser_matches_reference_parser(text):
    try:
        value = json_parse._parse_iteratively(
            text, json.JSONDecoder(parse_constant=int)
        )
    except ValueError:
        value = INVALID
    assert value == parsed(text)


@pytest.mark.parametrize("fit", ConformanceRules)
def test_jvm_and_python_parsers_agree_on_random_records(spark, monkeypatch, fit):
    rng = random.Random(0)
    timestamps = [
        "2025-06-03 15:59:44",
        "2025-06-03T15:59:44.1234567-03:00",
        "2025-02-30 10:00:00",
        "1500-01-01 00:00:00Z",
    ]
    timestamps += [
        "2025-06-03 24:00:00",
        "2025-06-03 15:59:44+19:00",
        "2025-06-03 15:59:44 later",
        "2025-06-03",
    ]
    scalars = "null true 7 -0 3000000000 1.50 100.0 -0.0 0.00001 1e2 1E-7 2.5e10 1.0e7".split()
    scalars += [json.dumps(text) for text in ["7", 'é\n"', "", *timestamps]]

    def make_json_value(depth):
        draw = rng.random() if depth else 1
        if draw < 0.25:
            return f"[{', '.join(make_json_value(depth - 1) for _ in range(rng.randrange(3)))}]"
        return (
            make_json_object(["z", "n", "s"][: rng.randrange(4)], depth - 1)
            if draw < 0.5
            else rng.choice(scalars)
        )

    def make_json_object(keys, depth):
        return (
            "{" + ", ".join(f'"{key}": {make_json_value(depth)}' for key in keys) + "}"
        )

    schema = """s string, b boolean, i int, n bigint, x double, t timestamp_ltz, w timestamp_ntz, a array<bigint>,
        l array<string>, r array<struct<n double, s string>>, m map<string, string>"""
    lines_df = make_log_df(
        spark,
        *[make_json_object("sbinxtwalrm", 2) for _ in range(500)],
        *TEXTS,
        f"[1, {make_json_object('sn', 1)}]",
    )

    def parse_records():
        parsed_df = with_json_records(lines_df, "line_text", schema, "records", fit)
        return row_multiset(parsed_df.select("line_id", col("records").cast("string")))

    jvm_records = parse_records()
    monkeypatch.setattr(json_read, "is_compact", lambda _: False)
    assert parse_records() == jvm_records


def test_explodes_json_arrays_into_one_row_per_object(spark):
    lines_df = make_log_df(
        spark, [{"n": 1}, '{"n": 2}', 3, {"n": 4}], {"n": 5}, "[broken"
    )
    texts = [
        row.line_text.replace(" ", "")
        for row in explode_json_arrays(lines_df, "line_text").collect()
    ]
    assert sorted(texts) == ["[broken", '{"n":1}', '{"n":4}', '{"n":5}']


def test_explicit_schema_quarantines_malformed_lines(spark, catalog):
    lines_df = make_log_df(
        spark,
        {"data": [{"n": 1}, None, {"n": "x"}]},
        {"data": 1},
        "prose",
        [{"data": [{"n": 2}]}],
    )

    conversations_df = read_conversations(catalog, lines_df, "n bigint")

    assert row_multiset(conversations_df) == row_multiset(
        [(0, 0, 1), (0, 1, None), (0, 2, None)]
    )
    assert row_multiset(catalog.read(QUARANTINE_TABLE)) == row_multiset(
        [(2, "prose"), (3, '[{"data": [{"n": 2}]}]')]
    )
