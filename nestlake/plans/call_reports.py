"""Reports over the typed conversation data and the employee and department tables."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from nestlake.calls import deliveries, quality, reports
from nestlake.calls.fetches import FETCH_KEY, LATEST_TABLE, merge_fetches
from nestlake.functions.arrays import length
from nestlake.operators.joins import anti_join_on_numeric_key
from nestlake.operators.merge import split_batches
from nestlake.session import run_concurrently
from nestlake.sources.files import read_folder
from nestlake.sources.snapshot import (
    empty_catalog,
    read_table,
    round_trip_json_lines,
    unpack_files,
)

log = logging.getLogger(__name__)

_AGENT = "participants.user_id"
_METRICS = "participants.sessions.metrics"
_SEGMENTS = "participants.sessions.segments"
_AUDIO = (
    "originating_direction",
    "media_stats_min_conversation_mos",
    "participants.sessions.media_endpoint_stats",
)


def call_latest_upsert(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert the fetches into a table in daily batches, oldest first, and return each conversation's latest state."""
    catalog = empty_catalog(spark)
    calls_df = read_table(spark, snapshot, "call_details")
    for batch_df in split_batches(calls_df, to_date("fetched_at")).values() or [
        calls_df
    ]:
        merge_fetches(catalog, batch_df)
    return catalog.read(LATEST_TABLE).select(
        *FETCH_KEY,
        "conversation_start",
        "conversation_end",
        length("participants").alias("participant_count"),
    )


def call_sources_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the typed table, the log and the exported files into one table, and return one row per conversation."""
    catalog = empty_catalog(spark)
    archive_df = read_table(spark, snapshot, "metrics_files")
    lines_df, files_df = run_concurrently(
        spark,
        lambda: round_trip_json_lines(read_table(spark, snapshot, "call_lines")),
        lambda: read_folder(spark, unpack_files(archive_df)),
    )
    # Restored files have new modification times, so take the original landing time from the archive.
    files_df = files_df.drop("landed_at").join(
        archive_df.select("file_path", "landed_at"), "file_path"
    )
    deliveries.load_conversations(
        catalog, read_table(spark, snapshot, "call_details"), lines_df, files_df
    )
    return deliveries.summarize_conversations(catalog)


def agent_daily_metrics(spark: SparkSession, snapshot: str) -> DataFrame:
    """Sum deduplicated metric readings per agent and day."""
    return reports.agent_daily_metrics(_read_calls(spark, snapshot, _AGENT, _METRICS))


def agent_busy_time(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute each agent's total busy time and peak number of concurrent segments."""
    return reports.agent_busy_time(_read_calls(spark, snapshot, _AGENT, _SEGMENTS))


def metric_segment_match(spark: SparkSession, snapshot: str) -> DataFrame:
    """Match each metric to the single segment in which it was emitted."""
    return reports.match_metrics_to_segments(
        _read_calls(spark, snapshot, _METRICS, _SEGMENTS)
    )


def division_daily_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize conversations, agents, campaigns and mean durations per division and day."""
    return reports.division_daily_summary(read_table(spark, snapshot, "call_details"))


def approx_metric_percentiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each metric per queue."""
    return reports.metric_percentiles(
        _read_calls(
            spark, snapshot, "routing.queue", f"{_METRICS}.name", f"{_METRICS}.value"
        )
    )


def embedded_json_flatten(spark: SparkSession, snapshot: str) -> DataFrame:
    """Flatten the JSON embedded in each conversation's ``custom_data`` attribute into typed columns."""
    return reports.custom_data(_read_calls(spark, snapshot, "attributes"))


def codec_quality(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize audio quality scores by codec and call direction."""
    return quality.summarize_codec_quality(_read_calls(spark, snapshot, *_AUDIO))


def call_quality_model(spark: SparkSession, snapshot: str) -> DataFrame:
    """Train on calls before 22 June 2025, predict audio quality scores from that date onward, and log the RMSE."""
    forecast = quality.forecast_scores(
        _read_calls(spark, snapshot, "conversation_start", *_AUDIO), date(2025, 6, 22)
    )
    log.info(
        "over %s scored conversations the model's RMSE is %s and the baseline's %s",
        *forecast.errors.first(),
    )
    return forecast.predictions


def employees_without_department(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the employees whose string department ID matches no numeric ID in the departments table."""
    employees_df = read_table(spark, snapshot, "employees")
    departments_df = read_table(spark, snapshot, "departments")
    return anti_join_on_numeric_key(
        employees_df, "emp_dept_id", departments_df, "dept_id"
    )


def _read_calls(spark: SparkSession, snapshot: str, *fields: str) -> DataFrame:
    return read_table(spark, snapshot, "call_details", *FETCH_KEY, *fields)
