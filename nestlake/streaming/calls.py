"""Streaming jobs over conversations and their JSON log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    posexplode,
    size,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from nestlake.calls.fetches import FETCH_KEY
from nestlake.calls.log import LINE_CLASSES, classify_line, with_metric_readings
from nestlake.functions.json_walk import ROOT, json_paths
from nestlake.functions.text import digest
from nestlake.functions.times import utc_hour
from nestlake.functions.types import prune_type
from nestlake.operators.flatten import flatten
from nestlake.operators.json_read import starts_with_object
from nestlake.operators.merge import BATCH_ID, read_current_state
from nestlake.schemas.inference import merged_type
from nestlake.scratch import checkpoint
from nestlake.session import map_concurrently
from nestlake.sources.catalog import Catalog
from nestlake.streaming.sinks import (
    append_rows,
    first_copies,
    for_each_batch,
    upsert_rows,
)

SEGMENT_TABLE = "call_segments"
HOURLY_TABLE = "hourly_metrics"
REGISTRY_TABLE = "schema_registry"
HEALTH_TABLE = "feed_health"
MALFORMED_TABLE = "malformed_lines"

_HOURLY_KEY = ("hour_start", "metric_name")
_REGISTRY_KEY = ("feed", "path")

SEGMENT_FIELDS = (
    *FETCH_KEY,
    "participants.participant_id",
    "participants.user_id",
    "participants.sessions.segments",
)


def store_segments(
    catalog: Catalog, calls: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate fetches across the stream's entire history and append one row per segment."""
    fetches_df = first_copies(
        calls.to(prune_type(calls.schema, SEGMENT_FIELDS)), FETCH_KEY
    )
    return append_rows(catalog, SEGMENT_TABLE, flatten(fetches_df), interval=interval)


def total_hourly_metrics(
    catalog: Catalog, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Aggregate each metric by UTC hour. Redelivered lines count once, and late lines update the affected hours.

    Lines are parsed map-side and dropped if they have no readings. Only digests and readings are shuffled.
    """
    objects_df = lines.filter(starts_with_object("line_text")).select(
        "line_text", digest("line_text").alias("digest")
    )
    totals_df = (
        with_metric_readings(objects_df)
        .select("digest", "readings")
        .filter(size("readings") > 0)
        .transform(first_copies, ["digest"])
        .select(inline("readings"))
        .groupBy(
            utc_hour("emit_date").alias("hour_start"), col("name").alias("metric_name")
        )
        .agg(
            count("*").alias("readings"),
            F.sum("value").alias("total"),
            F.max("value").alias("highest"),
        )
    )
    return upsert_rows(catalog, HOURLY_TABLE, totals_df, _HOURLY_KEY, interval)


def hourly_metrics(catalog: Catalog) -> DataFrame:
    """Read the current output of :func:`total_hourly_metrics`, one row per hour and metric."""
    return read_current_state(catalog, HOURLY_TABLE, _HOURLY_KEY)


def keep_schema_registry(
    catalog: Catalog, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each feed's JSON paths with their merged type, first-seen timestamp and line count."""
    # A path with multiple types in one line has consecutive entries. Count only the first so the line counts once.
    is_first_type = ~col("path").eqNullSafe(get("found", col("place") - 1).path)
    registry_df = (
        lines.filter(starts_with_object("line_text"))
        .select(
            "feed",
            "received_at",
            explode(array(json_paths("line_text"))).alias("found"),
        )
        .select("*", posexplode("found").alias("place", "pair"))
        .select("*", "pair.*")
        .filter(col("path") != ROOT)
        .groupBy("feed", "path")
        .agg(
            merged_type().alias("merged_type"),
            F.min("received_at").alias("first_seen"),
            count_if(is_first_type).alias("line_count"),
        )
    )
    return upsert_rows(catalog, REGISTRY_TABLE, registry_df, _REGISTRY_KEY, interval)


def schema_registry(catalog: Catalog) -> DataFrame:
    """Read the current output of :func:`keep_schema_registry`, one row per feed and path."""
    return read_current_state(catalog, REGISTRY_TABLE, _REGISTRY_KEY)


def watch_feeds(
    catalog: Catalog, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Count each feed's lines by day and class, and quarantine malformed lines as plain text.

    Both tables are partitioned by batch ID, so a replay overwrites its partition. :func:`feed_health` sums the counts.
    """
    classified_df = lines.withColumn("class", classify_line()).select(
        "line_id",
        "feed",
        to_date("received_at").alias("received_day"),
        "class",
        when(col("class") == "malformed", col("line_text")).alias("value"),
    )

    def build_outputs(df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        df = df.withColumn(BATCH_ID, lit(str(batch_id)))
        counts_df = df.groupBy("feed", "received_day", "class", BATCH_ID).count()
        return {
            HEALTH_TABLE: counts_df,
            MALFORMED_TABLE: df.dropna(subset="value").drop("class"),
        }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables = build_outputs(checkpoint(batch_df), batch_id)
        map_concurrently(
            catalog.spark,
            lambda table: catalog.replace_partitions(table, tables[table], BATCH_ID),
            tables,
        )

    for table, df in build_outputs(classified_df, 0).items():
        catalog.declare(table, df.schema, BATCH_ID)
    return for_each_batch(catalog, HEALTH_TABLE, classified_df, write_batch, interval)


def feed_health(catalog: Catalog) -> DataFrame:
    """Return total and per-class line counts by feed and day from the current output of :func:`watch_feeds`."""
    counts = [
        F.sum(when(col("class") == name, col("count")).otherwise(0)).alias(name)
        for name in LINE_CLASSES
    ]
    return (
        catalog.read(HEALTH_TABLE)
        .groupBy("feed", "received_day")
        .agg(F.sum("count").alias("lines"), *counts)
    )
