"""Helpers for building small test inputs and comparing results regardless of row order."""

import json
import math
from collections import Counter
from datetime import datetime, timezone

from nestlake.sources.literals import create_literal_df

# Valid JSON object members that exceed Spark's parser limits. The most deeply nested one also exceeds Python's.
EXTREME_MEMBERS = {
    "nesting": '"extra": ' + "[" * 1000 + "]" * 1000,
    "deep nesting": '"extra": ' + '{"a": [' * 30_000 + "]}" * 30_000,
    "key": f'"{"k" * 50_001}": 1',
    "fraction": '"extra": 0.' + "5" * 1100,
    "string": f'"extra": "{"s" * 20_000_001}"',
}


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples, or from bare values for a single-column schema."""
    return create_literal_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


def make_log_df(spark, *lines):
    """Create a log DataFrame with one line per value. Strings are used as is; other values are serialized as JSON."""
    texts = [line if isinstance(line, str) else json.dumps(line) for line in lines]
    return make_df(spark, "line_id bigint, line_text string", list(enumerate(texts)))


def write_folder(base_dir, files):
    """Write files from a mapping of relative paths to text or JSON values, and return the directory path."""
    base_dir.mkdir(exist_ok=True)
    for path, content in files.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_text(
            content if isinstance(content, str) else json.dumps(content, indent=2),
            "utf-8",
        )
    return str(base_dir)


def make_sbom(name, *packages, version="1.0", license_text="Opal-1.0"):
    """Build an SBOM document that lists itself and the given packages."""
    entries = [
        {"name": package, "versionInfo": version, "licenseConcluded": license_text}
        for package in packages
    ]
    return {"name": name, "packages": [{"name": name}, *entries]}


def add_json_member(document, raw_member):
    """Serialize a JSON object and append a member given as raw JSON text."""
    return f"{json.dumps(document)[:-1]}, {raw_member}}}"


def row_multiset(rows):
    """Return the rows of a DataFrame, or a list of tuples, as a multiset."""
    return Counter(
        _normalize_value(tuple(row))
        for row in (rows.collect() if hasattr(rows, "collect") else rows)
    )


def executed_plan(df):
    """Execute a DataFrame and return its final physical plan as a string."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, in any row order and within a float tolerance."""
    assert actual.column_names == expected.column_names
    left, right = (
        Counter(_normalize_value(row) for row in table.to_pylist())
        for table in (actual, expected)
    )
    extra, missing = (
        sorted(rows.elements(), key=_non_float_sort_key)
        for rows in (left - right, right - left)
    )
    assert len(extra) == len(
        missing
    ), f"surplus rows: {extra[:5]}, missing rows: {missing[:5]}"
    mismatches = [pair for pair in zip(extra, missing) if not all(map(_close, *pair))]
    assert not mismatches, f"(actual, expected): {mismatches[:5]}"


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(item) for item in value)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return "NaN" if value != value else value


def _non_float_sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def _close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
