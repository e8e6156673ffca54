import hashlib
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import current_date

from nestlake.functions.arrays import flat_map, length, sorted_distinct
from nestlake.functions.text import (
    ascii_lower,
    dedup_hash,
    fingerprint,
    split_part,
    parse_bigint,
)
from nestlake.functions.times import (
    parse_timestamp,
    looks_like_timestamp,
    format_month,
    parse_day,
    utc_date,
    utc_hour,
)
from nestlake.functions.types import prune_type, to_nullable_schema
from nestlake.session import overridden
from tests.helpers import make_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(request, spark):
    """Yield a function mapping each input to an expression's result on column ``text``, with ANSI mode on and off."""
    with overridden(spark, {"spark.sql.ansi.enabled": request.param}):
        yield lambda expression, texts: dict(
            zip(
                texts,
                make_df(spark, "text string", list(texts))
                .select(expression)
                .toArrow()[0]
                .to_pylist(),
            )
        )


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


@pytest.mark.parametrize("index", [0, 1, 2])
def test_split_part_matches_python_split(evaluate, index):
    texts = ["", ":", "a", "a:", ":b", "a:b", "a::c", "a:b:c:d", "é:\U0001f600:"]
    expected = {text: dict(enumerate(text.split(":"))).get(index) for text in texts} | {
        None: None
    }
    assert evaluate(split_part("text", ":", index), expected) == expected


def test_only_ascii_letters_are_lowercased(evaluate):
    expected = {"AbC": "abc", "ÉCOLE": "École", "İI": "İi", None: None}
    assert evaluate(ascii_lower("text"), expected) == expected


def test_parse_bigint_accepts_only_optional_sign_and_digits(evaluate):
    expected = {" 12 ": 12, "+012": 12, "-3": -3} | dict.fromkeys(
        ["12.0", "D-12", "", "1e2", str(2**63), None]
    )
    assert evaluate(parse_bigint("text"), expected) == expected


def test_dedup_hash_skips_nulls_but_fingerprint_does_not(spark):
    df = make_df(
        spark, "a string, b string", [("x:y", None), ("x", "y"), (None, "x:y")]
    )
    hashes, fingerprints = zip(
        *df.select(dedup_hash("a", "b"), F.hex(fingerprint("a", "b"))).collect()
    )
    assert set(hashes) == {hashlib.md5(b"x:y").hexdigest()}
    assert len(set(fingerprints)) == 3


def test_looks_like_timestamp_checks_only_prefix_format(evaluate):
    expected = {
        "2025-13-45T99:00:00 or so": True,
        "2025-06-03 15:59": False,
        " 2025-06-03 15:59:44": False,
    }
    assert evaluate(looks_like_timestamp("text"), expected) == expected


def test_parse_timestamp_defaults_to_utc_without_offset(evaluate):
    expected = {
        "2025-06-03 15:59:44": utc(2025, 6, 3, 15, 59, 44),
        "2025-06-03T15:59:44Z": utc(2025, 6, 3, 15, 59, 44),
        "2025-06-03T22:59:44.162-03:00": utc(2025, 6, 4, 1, 59, 44, 162000),
        **dict.fromkeys(
            ["2025-02-30 00:00:00", "2025-06-03 15:59:44 or so", "2025-06-03", None]
        ),
    }
    assert evaluate(parse_timestamp("text"), expected) == expected


def test_date_and_hour_truncation_uses_utc(evaluate):
    text = "1969-12-31 23:59:59.5"
    assert evaluate(utc_date(parse_timestamp("text")), [text]) == {
        text: date(1969, 12, 31)
    }
    assert evaluate(utc_hour(parse_timestamp("text")), [text]) == {
        text: utc(1969, 12, 31, 23)
    }


def test_parse_day_accepts_only_valid_yyyymmdd_dates(evaluate):
    expected = {"20240229": date(2024, 2, 29)} | dict.fromkeys(
        ["20230229", "2024-02-29", "202402290", "", None]
    )
    assert evaluate(parse_day("text"), expected) == expected


def test_format_month_defaults_to_current_month(spark):
    month, today = spark.range(1).select(format_month(), current_date()).first()
    assert month == f"{today:%Y%m}"


def test_array_helpers_handle_nulls(spark):
    df = make_df(spark, "a array<array<int>>", [[[3, None, 1], None, [3, None]], None])
    flattened = flat_map("a", lambda inner: inner)
    assert df.select(length("a"), flattened, sorted_distinct(flattened)).collect() == [
        (3, [3, None, 1, 3, None], [None, 1, 3]),
        (0, None, None),
    ]


def test_schema_pruning_recurses_into_arrays(spark):
    schema = to_nullable_schema(
        "id int, unused int, a array<struct<x int, b array<struct<y int, z int>>>>"
    )
    assert prune_type(schema, ["id", "a.b.z"]) == to_nullable_schema(
        "id int, a array<struct<b array<struct<z int>>>>"
    )
