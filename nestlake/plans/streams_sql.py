"""DuckDB SQL for the expected final results of the queries in :mod:`nestlake.plans.streams`."""

from nestlake.plans.common_sql import (
    FLAT_COLUMNS,
    LATEST_EXPORTS,
    MERGED_TYPE,
    OBJECT_LINES,
    PARSED_LINES,
    STAGED_USAGES,
    unnest_outer,
    build_metrics_sql,
    build_json_nodes_sql,
)

STREAM_SBOM_USAGE = f"SELECT file_path, {FLAT_COLUMNS}, strftime(landed_at, '%Y%m') AS anomes FROM {STAGED_USAGES}"

STREAM_REPOSITORY_STATE = f"""
SELECT name AS document_name, exports, export_id, created_at,
       coalesce(len(list_distinct(list_transform(packages, lambda entry: nullif(entry.name, name)))), 0) AS packages
FROM {LATEST_EXPORTS}
JOIN (SELECT name, count(DISTINCT export_id) AS exports FROM sbom_documents GROUP BY name) USING (name)
"""

STREAM_CALL_FLATTEN = f"""
WITH fetches AS (SELECT DISTINCT ON (conversation_id, fetched_at) * FROM call_details),
participant_rows AS (SELECT conversation_id, fetched_at, {unnest_outer("participants")} AS p FROM fetches),
session_rows AS (SELECT *, {unnest_outer("p.sessions")} AS s FROM participant_rows),
segment_rows AS (SELECT *, {unnest_outer("s.segments")} AS segment FROM session_rows)
SELECT conversation_id, fetched_at,
       p.participant_id AS participants_participant_id,
       p.user_id AS participants_user_id,
       segment.segment_end AS participants_sessions_segments_segment_end,
       segment.segment_start AS participants_sessions_segments_segment_start
FROM segment_rows
"""

STREAM_HOURLY_METRICS = f"""
SELECT date_trunc('hour', emitted_at) AS hour_start, metric_name, count(*) AS readings,
       sum(metric_value)::BIGINT AS total, max(metric_value) AS highest
FROM {build_metrics_sql(f"(SELECT DISTINCT ON (line_text) * FROM {OBJECT_LINES})")}
WHERE emitted_at IS NOT NULL AND metric_name IS NOT NULL AND metric_value IS NOT NULL
GROUP BY ALL
"""

STREAM_SCHEMA_REGISTRY = f"""
SELECT feed, path, {MERGED_TYPE} AS merged_type, min(received_at) AS first_seen, count(DISTINCT line_id) AS line_count
FROM {build_json_nodes_sql(OBJECT_LINES)} WHERE path <> '$' GROUP BY feed, path
"""

STREAM_FEED_HEALTH = rf"""
SELECT feed, received_at::DATE AS received_day, count(*) AS lines,
       count(*) FILTER (json_type(content) = 'OBJECT') AS objects,
       count(*) FILTER (json_type(content) <> 'OBJECT') AS other_json,
       count(*) FILTER (regexp_full_match(line_text, '[ \t]*')) AS blank,
       lines - objects - other_json - blank AS malformed
FROM {PARSED_LINES} GROUP BY feed, received_day
"""
