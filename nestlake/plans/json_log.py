"""Schema inference, profiling and read queries for the JSON Lines log and the JSON export files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from nestlake.calls.log import metric_rows, read_conversations
from nestlake.operators.flatten import flatten
from nestlake.operators.relational import sample_rows
from nestlake.schemas import drift, evolving, inference, profiling, reading
from nestlake.session import create_isolated_session
from nestlake.sources.files import read_json, read_lines
from nestlake.sources.snapshot import empty_catalog, read_table, spread, unpack_lines


def dynamic_schema_read(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the log into a typed table with a schema inferred from all records and return leaf field statistics."""
    return reading.load_typed_table(
        empty_catalog(spark), "call_records", _read_log_files(spark, snapshot)
    )


def sampled_schema_read(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the full log with a schema inferred from a 10% sample and count the values per leaf field."""
    lines = _read_log_files(spark, snapshot)
    leaf_stats = reading.load_typed_table(
        empty_catalog(spark), "call_records", lines, sample_fraction=0.1
    )
    return leaf_stats.drop("total", "latest")


def json_lines_native_read(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute leaf field statistics using Spark's schema inference, which widens numeric types and ignores nulls."""
    input_dir = unpack_lines(read_table(spark, snapshot, "call_lines"))
    records = read_json(
        create_isolated_session(spark, {"spark.sql.caseSensitive": "true"}), input_dir
    )
    return reading.compute_leaf_statistics(records, records.schema)


def embedded_schema_read(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the log with an inferred schema that covers embedded JSON strings and return leaf field statistics."""
    return reading.load_embedded_table(
        empty_catalog(spark), "call_records", _read_log_files(spark, snapshot)
    )


def first_record_file_read(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the log files with the first record's schema, adding other fields as strings, and count values per leaf."""
    input_dir = unpack_lines(
        read_table(spark, snapshot, "call_lines"), "feed", "line_id"
    )
    return reading.load_by_first_record(
        empty_catalog(spark), "call_records", input_dir
    ).drop("total", "latest")


def first_record_schema_read(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the log with the first record's schema and count the values retained and dropped per line."""
    schema = reading.infer_first_record_schema(
        read_table(spark, snapshot, "call_lines")
    )
    lines = _read_log(spark, snapshot)
    reading.store_objects(empty_catalog(spark), "call_records", lines, schema)
    return reading.compute_schema_coverage(lines, schema)


def dynamic_read_flatten(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the log with an inferred schema, fully flatten it, and return the table stored in the catalog.

    Types are widened so that a single null doesn't collapse a nested field into one string column.
    """
    input_dir = unpack_lines(read_table(spark, snapshot, "call_lines"))
    records = reading.read_json_lines(spark, input_dir, sample_fraction=1, widen=True)
    return empty_catalog(spark).store("flat_calls", flatten(records))


def imposed_schema_read(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the log's conversations with an explicit schema, quarantining lines that aren't JSON objects."""
    return read_conversations(empty_catalog(spark), _read_log(spark, snapshot))


def json_lines_metric_table(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write one typed row per metric in the log to a table partitioned by day and read it back."""
    catalog = empty_catalog(spark)
    catalog.append(
        "call_metrics",
        metric_rows(_read_log_files(spark, snapshot)).hint("rebalance", "emit_day"),
        "emit_day",
    )
    return catalog.read("call_metrics")


def evolving_table_append(spark: SparkSession, snapshot: str) -> DataFrame:
    """Append daily log batches with schema evolution and report each column's date added and completeness."""
    catalog = empty_catalog(spark)
    rows = evolving.extract_scalar_fields(
        _read_log(spark, snapshot).withColumn("day", to_date("received_at")), "day"
    )
    evolving.append_daily_batches(catalog, "conversations", rows, "day")
    return evolving.get_column_history(catalog, "conversations")


def json_text_schemas(spark: SparkSession, snapshot: str) -> DataFrame:
    """Infer a schema for each line, parsing embedded JSON and treating other text as a scalar value."""
    return inference.infer_line_schemas(_read_log(spark, snapshot))


def json_merged_types(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each path's observed types, its merged type, and whether it appears in the merged schema."""
    return inference.merge_path_types(_read_log(spark, snapshot))


def feed_schema_trees(spark: SparkSession, snapshot: str) -> DataFrame:
    """Infer one merged schema per feed and save it in the catalog for later reads."""
    schemas = inference.feed_schemas(_read_log(spark, snapshot))
    return empty_catalog(spark).store("feed_schemas", schemas).drop("schema_json")


def json_path_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the values and lines for each path and type in the log."""
    return profiling.profile_paths(_read_log(spark, snapshot))


def metrics_field_coverage(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the multi-line export files that populate each field, with the first and last landing times."""
    return profiling.compute_field_coverage(
        spread(read_table(spark, snapshot, "metrics_files"))
    )


def json_leaf_values(spark: SparkSession, snapshot: str) -> DataFrame:
    """Extract one row per leaf path and value from the log, without requiring a schema."""
    return profiling.extract_leaf_values(_read_log(spark, snapshot))


def json_document_shapes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the log lines that share each distinct set of fields."""
    return profiling.profile_document_shapes(_read_log(spark, snapshot))


def clean_field_names(spark: SparkSession, snapshot: str) -> DataFrame:
    """Map each leaf path to its flattened column name and report name collisions."""
    return profiling.map_flat_column_names(_read_log(spark, snapshot))


def embedded_json_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Profile the paths and types inside embedded JSON strings."""
    return profiling.profile_embedded_json(_read_log(spark, snapshot))


def timestamp_text_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find paths with timestamp-like strings and count how many values parse successfully."""
    return profiling.audit_timestamps(_read_log(spark, snapshot))


def approx_field_cardinality(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate string cardinality at each path to distinguish categorical fields from identifiers."""
    return profiling.estimate_field_cardinality(_read_log(spark, snapshot))


def schema_drift_log(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report weekly schema drift: added fields, removed fields and type changes."""
    return drift.detect_weekly_drift(_read_log(spark, snapshot))


def schema_baseline_check(spark: SparkSession, snapshot: str) -> DataFrame:
    """Validate lines since 2025-06-08 against the prior schema, quarantining unreadable lines and type mismatches."""
    return drift.check_against_baseline(
        empty_catalog(spark), _read_log(spark, snapshot), date(2025, 6, 8)
    )


def call_lines_sample(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return a reproducible 10% random sample of the log."""
    return sample_rows(
        read_table(spark, snapshot, "call_lines"), fraction=0.1, seed=0, key="line_id"
    )


def _read_log(spark: SparkSession, snapshot: str) -> DataFrame:
    return spread(read_table(spark, snapshot, "call_lines"))


def _read_log_files(spark: SparkSession, snapshot: str) -> DataFrame:
    return read_lines(spark, unpack_lines(read_table(spark, snapshot, "call_lines")))
