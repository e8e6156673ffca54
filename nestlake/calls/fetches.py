"""Deduplicate and store conversations. Each is refetched whenever it changes, and a fetch may be delivered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from nestlake.functions.arrays import flat_map
from nestlake.functions.times import format_day
from nestlake.operators.flatten import split_into_child_tables
from nestlake.operators.merge import upsert_latest
from nestlake.operators.relational import latest
from nestlake.scratch import materialize
from nestlake.session import map_concurrently
from nestlake.sources.catalog import Catalog

FETCH_KEY = ("conversation_id", "fetched_at")
SESSION_KEY = ("conversation_id", "participant_pos", "session_pos")

LATEST_TABLE = "latest_conversations"

# Maps each array that is split into a child table to the name of its position column.
_POSITION_COLUMNS = {
    "participants": "participant_pos",
    "participants.sessions": "session_pos",
    "participants.sessions.metrics": "metric_pos",
    "participants.sessions.segments": "segment_pos",
}


def get_latest_fetches(calls: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` from each conversation's latest fetch, projecting first to reduce the shuffle size."""
    return latest(
        calls.select(*FETCH_KEY, *columns), ["conversation_id"], ["fetched_at"]
    )


def flatten_session_field(field: str) -> Column:
    """Concatenate the array ``field`` across all sessions of all participants in a conversation."""
    return flat_map(
        flat_map("participants", lambda participant: participant.sessions),
        lambda session: session[field],
    )


def merge_fetches(catalog: Catalog, calls: DataFrame) -> None:
    """Upsert a batch of fetches into the table of latest conversation states, partitioned by fetch date."""
    batch = calls.withColumn("fetch_day", format_day("fetched_at"))
    upsert_latest(
        catalog, LATEST_TABLE, batch, ["conversation_id"], ["fetched_at"], "fetch_day"
    )


def write_child_tables(catalog: Catalog, calls: DataFrame) -> None:
    """Write the latest fetches to normalized tables: conversations, participants, sessions, metrics and segments."""
    latest_fetches = materialize(latest(calls, ["conversation_id"], ["fetched_at"]))
    tables = split_into_child_tables(
        latest_fetches, ["conversation_id"], _POSITION_COLUMNS
    )

    def write_table(path: str) -> None:
        catalog.replace(path.rpartition(".")[2] or "conversations", tables[path])

    map_concurrently(catalog.spark, write_table, tables)


def summarize_sessions(catalog: Catalog) -> DataFrame:
    """Return the agent, metric count and segment count for each session written by :func:`write_child_tables`."""
    participant_key = list(SESSION_KEY[:2])
    sessions = catalog.read("sessions").join(
        catalog.read("participants"), participant_key
    )
    count_columns = {"metric_rows": "metrics", "segment_rows": "segments"}
    for column, table in count_columns.items():
        child_counts = (
            catalog.read(table).groupBy(*SESSION_KEY).agg(count("*").alias(column))
        )
        sessions = sessions.join(child_counts, list(SESSION_KEY), "left")
    return sessions.select(
        *SESSION_KEY, "user_id", "ani", "flow_name", *count_columns
    ).fillna(0, list(count_columns))
