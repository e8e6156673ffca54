"""Streaming queries that replay snapshot tables in multiple batches, stopping the stream after each batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nestlake.operators.relational import get_max_id
from nestlake.sbom.star import LIBRARY
from nestlake.sbom.usages import EXPORT_ORDER
from nestlake.sources.snapshot import create_copied_catalog, empty_catalog, read_table
from nestlake.streaming import calls, sbom
from nestlake.streaming.replay import replay_files, replay_rows


def stream_library_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream SBOM files into the library dimension and return the appended libraries with their IDs."""
    catalog = create_copied_catalog(spark, snapshot, {LIBRARY.table: None})
    previous_max_id = get_max_id(catalog.read(LIBRARY.table), LIBRARY.id_column)
    replay_files(
        read_table(spark, snapshot, "sbom_files"),
        "landed_at",
        partial(sbom.load_libraries, catalog),
    )
    appended = catalog.read(LIBRARY.table).filter(
        col(LIBRARY.id_column) > previous_max_id
    )
    return appended.select(LIBRARY.name_column, LIBRARY.id_column)


def stream_sbom_usage(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream each SBOM file once into the month-partitioned usage table and return the table."""
    catalog = empty_catalog(spark)
    replay_rows(
        read_table(spark, snapshot, "sbom_files"),
        "landed_at",
        partial(sbom.store_usages, catalog),
    )
    return catalog.read(sbom.USAGE_TABLE)


def stream_repository_state(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the export count and latest export per document, handling late and duplicate records."""
    catalog = empty_catalog(spark)
    exports = read_table(
        spark,
        snapshot,
        "sbom_documents",
        "name",
        *EXPORT_ORDER,
        "landed_at",
        "packages.name",
    )
    replay_rows(exports, "landed_at", partial(sbom.track_repositories, catalog))
    return sbom.read_repository_states(catalog)


def stream_call_flatten(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream deduplicated call detail fetches into the segment table and return the table."""
    catalog = empty_catalog(spark)
    fetches = read_table(spark, snapshot, "call_details", *calls.SEGMENT_FIELDS)
    replay_rows(fetches, "fetched_at", partial(calls.store_segments, catalog))
    return catalog.read(calls.SEGMENT_TABLE)


def stream_hourly_metrics(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream the call log, drop duplicate lines and aggregate each metric by event-time hour."""
    catalog = empty_catalog(spark)
    replay_rows(
        read_table(spark, snapshot, "call_lines"),
        "received_at",
        partial(calls.total_hourly_metrics, catalog),
    )
    return calls.hourly_metrics(catalog)


def stream_schema_registry(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream the call log and return the schema registry of JSON paths and merged types per feed."""
    catalog = empty_catalog(spark)
    replay_rows(
        read_table(spark, snapshot, "call_lines"),
        "received_at",
        partial(calls.keep_schema_registry, catalog),
    )
    return calls.schema_registry(catalog)


def stream_feed_health(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count lines per feed and day by category: JSON object, other JSON, blank or malformed."""
    catalog = empty_catalog(spark)
    replay_rows(
        read_table(spark, snapshot, "call_lines"),
        "received_at",
        partial(calls.watch_feeds, catalog),
    )
    return calls.feed_health(catalog)
