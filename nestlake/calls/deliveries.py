"""Consolidate conversations from three sources (typed rows, log lines and export files) into one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    col,
    count,
    lit,
    max_by,
    posexplode,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from nestlake.calls.fetches import flatten_session_field
from nestlake.functions.arrays import flat_map, length
from nestlake.operators.json_read import with_json_object
from nestlake.operators.relational import union_all
from nestlake.sources.catalog import Catalog

CONVERSATION_TABLE = "conversations"
CALL_DAY = "call_day"

# Deduplication keeps the delivery that sorts last by these columns for each conversation.
_DEDUP_ORDER_COLUMNS = ("arrived_at", "source", "line_id", "file_path", "position")


def load_conversations(
    catalog: Catalog, calls: DataFrame, lines: DataFrame, files: DataFrame
) -> None:
    """Write each conversation's latest delivery using the nested schema of ``calls``, partitioned by start date.

    ``lines`` has ``line_id``, ``received_at`` and ``line_text``; ``files`` has ``file_path``, ``landed_at`` and
    ``file_text``. Conversations are read from the ``data`` array of each text that is a JSON object. Missing and
    mistyped values become null, and timestamps are UTC. The table is fully overwritten, so the load is idempotent.
    """
    conversation_schema = calls.drop("fetched_at").schema
    response_schema = StructType().add("data", ArrayType(conversation_schema))

    def parse_conversations(
        df: DataFrame, text_col: str, arrival_col: str, key_col: str
    ) -> DataFrame:
        responses = with_json_object(df, text_col, response_schema, "reply")
        exploded = responses.select(
            arrival_col,
            key_col,
            posexplode("reply.data").alias("position", "conversation"),
        )
        return exploded.select(
            col(arrival_col).alias("arrived_at"), key_col, "position", "conversation.*"
        )

    sources = {
        "call_details": calls.withColumn("arrived_at", col("fetched_at")),
        "call_lines": parse_conversations(lines, "line_text", "received_at", "line_id"),
        "metrics_files": parse_conversations(
            files, "file_text", "landed_at", "file_path"
        ),
    }
    deliveries = union_all(
        df.withColumn("source", lit(name)) for name, df in sources.items()
    )
    payload = struct(*calls.drop("conversation_id").columns, "source", "arrived_at")
    deduplicated = (
        deliveries.dropna(subset="conversation_id")
        .groupBy("conversation_id")
        .agg(
            max_by(payload, struct(*_DEDUP_ORDER_COLUMNS)).alias("last"),
            count("*").alias("deliveries"),
        )
        .select("conversation_id", "last.*", "deliveries")
        .withColumn(CALL_DAY, to_date("conversation_start").cast("string"))
    )
    catalog.declare(CONVERSATION_TABLE, deduplicated.schema, CALL_DAY)
    existing_days = catalog.partitions(CONVERSATION_TABLE)
    catalog.replace_partitions(
        CONVERSATION_TABLE,
        deduplicated.hint("rebalance", CALL_DAY),
        CALL_DAY,
        existing_days,
    )


def summarize_conversations(catalog: Catalog) -> DataFrame:
    """Return each stored conversation's source and main fields, with session, metric and segment aggregates."""
    sessions = array_compact(
        flat_map("participants", lambda participant: participant.sessions)
    )
    metric_values = array_compact(flatten_session_field("metrics").value)
    total = aggregate(
        metric_values, lit(0).cast("bigint"), lambda acc, value: acc + value
    )
    return catalog.read(CONVERSATION_TABLE).select(
        *(
            "conversation_id",
            "source",
            "arrived_at",
            "deliveries",
            "conversation_start",
        ),
        col(CALL_DAY).cast("date"),
        *("division_ids", "media_stats_min_conversation_mos"),
        length(sessions).cast("bigint").alias("sessions"),
        when(length(metric_values) > 0, total).alias("metric_total"),
        array_max(flatten_session_field("segments").segment_end).alias(
            "last_segment_end"
        ),
    )
