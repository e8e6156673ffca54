"""Queries that flatten nested tables and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from nestlake.calls.fetches import FETCH_KEY, summarize_sessions, write_child_tables
from nestlake.operators.flatten import count_flattened_rows, flatten
from nestlake.sbom.usages import explode_package_entries
from nestlake.sources.files import read_json
from nestlake.sources.snapshot import empty_catalog, read_table, unpack_files


def call_details_flatten(spark: SparkSession, snapshot: str) -> DataFrame:
    """Flatten all structs, arrays and maps in every fetch."""
    return flatten(read_table(spark, snapshot, "call_details"))


def flatten_structs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Flatten each fetch's routing struct, sanitizing column names and resolving name collisions."""
    return flatten(read_table(spark, snapshot, "call_details", *FETCH_KEY, "routing"))


def flatten_arrays(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return one row per fetch, division and menu key press, preserving fetches with null or empty arrays."""
    return flatten(
        read_table(
            spark, snapshot, "call_details", *FETCH_KEY, "division_ids", "menu_paths"
        )
    )


def flatten_maps(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return one row per fetch, attribute and tag, formatting map entries as ``key=value``."""
    return flatten(
        read_table(spark, snapshot, "call_details", *FETCH_KEY, "attributes", "tags")
    )


def flatten_depth_limited(spark: SparkSession, snapshot: str) -> DataFrame:
    """Flatten SBOM exports two levels deep, leaving each package's external reference as a struct."""
    return flatten(read_table(spark, snapshot, "sbom_documents"), max_depth=2)


def flatten_row_forecast(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the copies of each fetch and the flattened rows per copy, to detect row explosion in advance."""
    calls = read_table(spark, snapshot, "call_details")
    row_counts = calls.select(
        *FETCH_KEY, count_flattened_rows(calls.schema).alias("flat_rows")
    )
    return row_counts.groupBy(*FETCH_KEY).agg(
        count("*").alias("copies"), F.max("flat_rows").alias("flat_rows")
    )


def flatten_child_tables(spark: SparkSession, snapshot: str) -> DataFrame:
    """Normalize conversations into five related flat tables and summarize the sessions from them."""
    catalog = empty_catalog(spark)
    write_child_tables(catalog, read_table(spark, snapshot, "call_details"))
    return summarize_sessions(catalog)


def sbom_package_entries(spark: SparkSession, snapshot: str) -> DataFrame:
    """Explode each export's package entries with all their fields, including the document's own entry."""
    return explode_package_entries(
        read_table(spark, snapshot, "sbom_documents"), "export_id"
    )


def metrics_files_flatten(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read a directory of multi-line JSON exports with Spark's schema inference and fully flatten the result."""
    input_dir = unpack_files(
        read_table(spark, snapshot, "metrics_files"), for_spark_scans=True
    )
    return flatten(read_json(spark, input_dir, multi_line=True))
