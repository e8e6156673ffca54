"""Parse the raw response log with explicit schemas. Each response lists its conversations in the ``data`` array."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline, posexplode, when
from pyspark.sql.types import ArrayType, StructType

from nestlake.functions.arrays import flat_map
from nestlake.functions.times import utc_date
from nestlake.functions.types import prune_type, to_nullable_schema
from nestlake.operators.json_read import (
    ConformanceRules,
    is_json,
    starts_with_object,
    with_json_object,
    with_json_records,
)
from nestlake.scratch import materialize
from nestlake.sources.catalog import Catalog

CONVERSATION_SCHEMA = (
    "conversation_id string, conversation_start timestamp_ltz, division_ids array<string>, priority bigint, "
    "recorded boolean, media_stats_min_conversation_mos double"
)

METRICS_SCHEMA = """
data array<struct<
  conversation_id string,
  participants array<struct<
    participant_id string,
    user_id string,
    sessions array<struct<
      metrics array<struct<name string, value bigint, unit string, emit_date timestamp_ltz>>>>>>>>
"""

QUARANTINE_TABLE = "unreadable_lines"

LINE_CLASSES = ("objects", "other_json", "blank", "malformed")


def read_conversations(
    catalog: Catalog, lines: DataFrame, schema: StructType | str = CONVERSATION_SCHEMA
) -> DataFrame:
    """Return one row per element of each line's ``data``, parsed with ``schema``. Nonconforming values become null.

    Overwrites the quarantine table with the lines that aren't JSON objects. The log is parsed only once.
    """
    response_schema = StructType().add("data", ArrayType(to_nullable_schema(schema)))
    is_invalid = col("reply").isNull()
    parsed = with_json_object(
        lines.select("line_id", "line_text"),
        "line_text",
        response_schema,
        "reply",
        ConformanceRules.WHOLE_ARRAYS,
    )
    parsed = materialize(
        parsed.withColumn("line_text", when(is_invalid, col("line_text")))
    )
    catalog.replace(
        QUARANTINE_TABLE,
        parsed.select("line_id", "line_text").dropna(subset="line_text"),
    )
    exploded = parsed.select(
        "line_id", posexplode("reply.data").alias("position", "conversation")
    )
    return exploded.select("line_id", "position", "conversation.*")


def metric_rows(lines: DataFrame) -> DataFrame:
    """Return one typed row per metric in the log records, with its conversation, participant and UTC date."""
    id_columns = ["conversation_id", "participant_id", "user_id"]
    return (
        with_json_records(
            lines.select("line_text"), "line_text", METRICS_SCHEMA, "replies"
        )
        .select(inline("replies"))
        .select(inline("data"))
        .select("conversation_id", inline("participants"))
        .select(*id_columns, inline("sessions"))
        .select(*id_columns, explode("metrics").alias("metric"))
        .filter(col("metric").isNotNull())
        .select(
            *id_columns,
            col("metric.name").alias("metric_name"),
            col("metric.value").alias("metric_value"),
            "metric.unit",
            col("metric.emit_date").alias("emitted_at"),
            utc_date("metric.emit_date").alias("emit_day"),
        )
    )


def with_metric_readings(lines: DataFrame) -> DataFrame:
    """Add a ``readings`` array of each JSON object line's metrics with non-null name, value and emit date."""
    fields = ("name", "value", "emit_date")
    schema = prune_type(
        to_nullable_schema(METRICS_SCHEMA),
        [f"data.participants.sessions.metrics.{field}" for field in fields],
    )
    participants = flat_map(
        "readings.data", lambda conversation: conversation.participants
    )
    sessions = flat_map(participants, lambda participant: participant.sessions)
    complete_metrics = F.filter(
        flat_map(sessions, lambda session: session.metrics),
        lambda metric: metric["name"].isNotNull()
        & metric.value.isNotNull()
        & metric.emit_date.isNotNull(),
    )
    return with_json_object(lines, "line_text", schema, "readings").withColumn(
        "readings", complete_metrics
    )


def classify_line(text_col: str = "line_text") -> Column:
    """Classify a line as one of :data:`LINE_CLASSES`."""
    objects, other_json, blank, malformed = LINE_CLASSES
    return (
        when(
            is_json(text_col),
            when(starts_with_object(text_col), objects).otherwise(other_json),
        )
        .when(col(text_col).rlike(r"[^ \t]"), malformed)
        .otherwise(blank)
    )
