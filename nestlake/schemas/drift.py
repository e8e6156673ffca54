"""Schema drift detection for JSON logs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    date_sub,
    inline_outer,
    lit,
    nullif,
    sort_array,
    to_date,
    weekday,
    when,
)

from nestlake.functions.json_walk import ROOT, json_paths
from nestlake.operators.joins import lookup
from nestlake.operators.json_read import starts_with_object
from nestlake.schemas.inference import extract_object_paths
from nestlake.scratch import checkpoint, materialize
from nestlake.sources.catalog import Catalog
from nestlake.sources.literals import create_literal_df

QUARANTINE_TABLE = "deviating_lines"


def detect_weekly_drift(lines: DataFrame) -> DataFrame:
    """Return the paths added, removed or retyped each week, compared with the previous week that has records."""
    day = to_date("received_at")
    week_start = date_sub(day, weekday(day)).alias("week")
    weekly_types = checkpoint(
        extract_object_paths(lines, week_start)
        .filter("data_type != 'void'")
        .drop("value_count")
        .distinct()
    )
    weeks = sorted(
        row.week for row in weekly_types.filter(col("path") == ROOT).collect()
    )
    week_pairs = list(zip(weeks, weeks[1:]))
    comparison_rows = [(prev, curr, False) for prev, curr in week_pairs] + [
        (curr, curr, True) for _, curr in week_pairs
    ]
    comparisons = create_literal_df(
        lines.sparkSession,
        comparison_rows,
        "week date, week_start date, is_new boolean",
    )

    def aggregate_types(condition: Column) -> Column:
        return nullif(
            array_join(sort_array(collect_set(when(condition, col("data_type")))), ","),
            lit(""),
        )

    old_types = col("old_types")
    new_types = col("new_types")
    change = (
        when(old_types.isNull(), "added")
        .when(new_types.isNull(), "removed")
        .otherwise("retyped")
    )
    return (
        weekly_types.join(comparisons, "week")
        .groupBy("week_start", "path")
        .agg(
            aggregate_types(~col("is_new")).alias("old_types"),
            aggregate_types(col("is_new")).alias("new_types"),
        )
        .filter(~old_types.eqNullSafe(new_types))
        .select("week_start", "path", change.alias("change"), old_types, new_types)
    )


def classify_against_baseline(lines: DataFrame, baseline_end: date) -> DataFrame:
    """Classify lines received on or after ``baseline_end`` against the paths and JSON types seen before that date.

    A line is ``unreadable`` if it isn't a JSON object, ``retyped`` if a known path has a new JSON type,
    ``extended`` if it only adds new paths, and ``ok`` otherwise. Nulls and missing fields don't count as drift.
    """
    in_baseline = to_date("received_at") < lit(baseline_end)
    baseline = materialize(
        extract_object_paths(lines.filter(in_baseline))
        .filter("data_type != 'void'")
        .select("path", _get_json_kind().alias("kind"))
        .distinct()
        .groupBy("path")
        .agg(collect_list("kind").alias("known_kinds"))
    )
    object_text = when(starts_with_object("line_text"), col("line_text"))
    paths = lookup(
        lines.filter(~in_baseline).select(
            "line_id", inline_outer(json_paths(object_text))
        ),
        baseline,
        ["path"],
    )
    is_new_path = col("known_kinds").isNull()
    has_drift = (col("path") != ROOT) & (col("data_type") != "void")
    has_drift &= is_new_path | ~array_contains("known_kinds", _get_json_kind())
    # Conforming paths are deduplicated to one row per line before the shuffle.
    path_checks = paths.select(
        "line_id",
        col("path").isNotNull().alias("readable"),
        when(has_drift & is_new_path, col("path")).alias("unknown"),
        when(has_drift & ~is_new_path, col("path")).alias("retyped"),
    ).distinct()
    drift_counts = path_checks.groupBy("line_id", "readable").agg(
        when(col("readable"), count("unknown")).alias("unknown_paths"),
        when(col("readable"), count("retyped")).alias("retyped_paths"),
    )
    classification = (
        when(~col("readable"), "unreadable")
        .when(col("retyped_paths") > 0, "retyped")
        .when(col("unknown_paths") > 0, "extended")
        .otherwise("ok")
    )
    return drift_counts.select(
        "line_id", classification.alias("verdict"), "unknown_paths", "retyped_paths"
    )


def check_against_baseline(
    catalog: Catalog, lines: DataFrame, baseline_end: date
) -> DataFrame:
    """Run :func:`classify_against_baseline` and overwrite the quarantine table with unreadable and retyped lines."""
    classified = materialize(classify_against_baseline(lines, baseline_end))
    rejected = classified.filter(col("verdict").isin("unreadable", "retyped")).select(
        "line_id", "verdict"
    )
    catalog.replace(QUARANTINE_TABLE, lines.join(rejected, "line_id"))
    return classified


def _get_json_kind() -> Column:
    """Normalize ``data_type`` to its JSON type: long maps to double and timestamp maps to string."""
    data_type = col("data_type")
    return (
        when(data_type == "long", "double")
        .when(data_type == "timestamp", "string")
        .otherwise(data_type)
    )
