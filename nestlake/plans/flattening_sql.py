"""DuckDB SQL reference queries for :mod:`nestlake.plans.flattening`."""

from nestlake.plans.common_sql import LATEST_SESSIONS, unnest_outer

_ROUTING_COLUMNS = """
    routing.queue.name AS routing_queue_name,
    routing.queue."wait (ms)" AS routing_queue_wait_ms,
    routing.queue_name AS routing_queue_name_2,
    routing."wrap-up code" AS routing_wrap_up_code,
    routing."ivr.exit" AS routing_ivr_exit,
    routing."_tries[n]" AS routing_tries_n
"""

_MAP_COLUMNS = """
    concat_ws('=', attribute.key, attribute.value) AS attributes,
    concat_ws('=', tag.key, list_aggregate(tag.value, 'string_agg', '=')) AS tags
"""

CALL_DETAILS_FLATTEN = f"""
WITH divisions AS (SELECT *, {unnest_outer("division_ids")} AS division FROM call_details),
attempts AS (SELECT *, {unnest_outer("menu_paths")} AS attempt FROM divisions),
presses AS (SELECT *, {unnest_outer("attempt")} AS press FROM attempts),
attribute_rows AS (SELECT *, {unnest_outer("map_entries(attributes)")} AS attribute FROM presses),
tag_rows AS (SELECT *, {unnest_outer("map_entries(tags)")} AS tag FROM attribute_rows),
participant_rows AS (SELECT *, {unnest_outer("participants")} AS p FROM tag_rows),
session_rows AS (SELECT *, {unnest_outer("p.sessions")} AS s FROM participant_rows),
skills AS (SELECT *, {unnest_outer("s.active_skill_ids")} AS skill FROM session_rows),
endpoints AS (SELECT *, {unnest_outer("s.media_endpoint_stats")} AS endpoint FROM skills),
codec_rows AS (SELECT *, {unnest_outer("endpoint.codecs")} AS codec FROM endpoints),
metric_rows AS (SELECT *, {unnest_outer("s.metrics")} AS metric FROM codec_rows),
segment_rows AS (SELECT *, {unnest_outer("s.segments")} AS segment FROM metric_rows)
SELECT conversation_id, fetched_at, conversation_start, conversation_end, conference_start, originating_direction,
       media_stats_min_conversation_mos, media_stats_min_conversation_r_factor,
       {_ROUTING_COLUMNS},
       division AS division_ids,
       p.participant_id AS participants_participant_id,
       p.user_id AS participants_user_id,
       p.additional_info.status AS participants_additional_info_status,
       press AS menu_paths,
       {_MAP_COLUMNS},
       s.acw_skipped AS participants_sessions_acw_skipped,
       s.ani AS participants_sessions_ani,
       s.session_type AS participants_sessions_session_type,
       s.flow.name AS participants_sessions_flow_name,
       s.flow.version AS participants_sessions_flow_version,
       skill AS participants_sessions_active_skill_ids,
       endpoint.event_time AS participants_sessions_media_endpoint_stats_event_time,
       endpoint.invalid_packets AS participants_sessions_media_endpoint_stats_invalid_packets,
       metric.emit_date AS participants_sessions_metrics_emit_date,
       metric.name AS participants_sessions_metrics_name,
       metric.value AS participants_sessions_metrics_value,
       metric.unit AS participants_sessions_metrics_unit,
       segment.segment_end AS participants_sessions_segments_segment_end,
       segment.segment_start AS participants_sessions_segments_segment_start,
       codec AS participants_sessions_media_endpoint_stats_codecs
FROM segment_rows
"""

FLATTEN_STRUCTS = (
    f"SELECT conversation_id, fetched_at, {_ROUTING_COLUMNS} FROM call_details"
)

FLATTEN_ARRAYS = f"""
WITH divisions AS (SELECT *, {unnest_outer("division_ids")} AS division FROM call_details),
attempts AS (SELECT *, {unnest_outer("menu_paths")} AS attempt FROM divisions)
SELECT conversation_id, fetched_at, division AS division_ids, {unnest_outer("attempt")} AS menu_paths FROM attempts
"""

FLATTEN_MAPS = f"""
WITH attribute_rows AS (SELECT *, {unnest_outer("map_entries(attributes)")} AS attribute FROM call_details),
tag_rows AS (SELECT *, {unnest_outer("map_entries(tags)")} AS tag FROM attribute_rows)
SELECT conversation_id, fetched_at, {_MAP_COLUMNS} FROM tag_rows
"""

FLATTEN_DEPTH_LIMITED = f"""
SELECT export_id, name, created_at, landed_at,
       entry.name AS packages_name,
       entry.versionInfo AS packages_versionInfo,
       entry.licenseConcluded AS packages_licenseConcluded,
       entry.supplier AS packages_supplier,
       entry.filesAnalyzed AS packages_filesAnalyzed,
       {unnest_outer("entry.externalRefs")} AS packages_externalRefs
FROM (SELECT *, {unnest_outer("packages")} AS entry FROM sbom_documents)
"""

FLATTEN_ROW_FORECAST = f"""
WITH copies AS (SELECT conversation_id, fetched_at, count(*) AS copies FROM call_details GROUP BY ALL)
SELECT conversation_id, fetched_at, copies, count(*) // copies AS flat_rows
FROM ({CALL_DETAILS_FLATTEN}) JOIN copies USING (conversation_id, fetched_at)
GROUP BY conversation_id, fetched_at, copies
"""

FLATTEN_CHILD_TABLES = f"""
SELECT conversation_id, participant_pos, session_pos, user_id, session.ani, session.flow.name AS flow_name,
       coalesce(len(session.metrics), 0) AS metric_rows, coalesce(len(session.segments), 0) AS segment_rows
FROM {LATEST_SESSIONS}
"""

SBOM_PACKAGE_ENTRIES = """
SELECT export_id, new_name, entry.*
FROM (SELECT export_id, name AS new_name, unnest(packages) AS entry FROM sbom_documents)
"""
