"""DuckDB SQL reference queries for :mod:`nestlake.plans.call_reports`."""

from nestlake.plans.common_sql import (
    LATEST_FETCHES,
    LATEST_SESSIONS,
    json_as_boolean,
    json_as_double,
    unnest_outer,
    elements,
    parse_utc_timestamp,
    json_as_long,
    try_parse_json,
    json_as_string,
)

CALL_LATEST_UPSERT = f"""
SELECT conversation_id, fetched_at, conversation_start, conversation_end,
       coalesce(len(participants), 0)::INT AS participant_count
FROM {LATEST_FETCHES}
"""

CALL_SOURCES_LOAD = f"""
WITH replies AS (
    SELECT *, {elements("content -> 'data'")} AS data FROM (
        SELECT 'call_lines' AS source, received_at AS arrived_at, line_id, {try_parse_json("line_text")} AS content
        FROM call_lines
        UNION ALL BY NAME
        SELECT 'metrics_files' AS source, landed_at AS arrived_at, file_path, {try_parse_json("file_text")} AS content
        FROM metrics_files
    )
),
objects AS (
    SELECT *,
           flatten(list_transform({elements("c -> 'participants'")}, lambda p: {elements("p -> 'sessions'")})) AS legs
    FROM (SELECT *, generate_subscripts(data, 1) AS place, unnest(data) AS c FROM replies)
),
deliveries AS (
    SELECT {json_as_string("c -> 'conversation_id'")} AS conversation_id, source, arrived_at, line_id, file_path, place,
           {parse_utc_timestamp("(c ->> 'conversation_start')")} AS conversation_start,
           list_transform({elements("c -> 'division_ids'")}, lambda d: {json_as_string("d")}) AS division_ids,
           {json_as_double("c -> 'media_stats_min_conversation_mos'")} AS media_stats_min_conversation_mos,
           len(list_filter(legs, lambda s: json_type(s) = 'OBJECT')) AS sessions,
           list_transform(flatten(list_transform(legs, lambda s: {elements("s -> 'metrics'")})),
                          lambda m: {json_as_long("m -> 'value'")}) AS readings,
           list_transform(flatten(list_transform(legs, lambda s: {elements("s -> 'segments'")})),
                          lambda g: {parse_utc_timestamp("(g ->> 'segment_end')")}) AS ends
    FROM objects
    UNION ALL BY NAME
    SELECT conversation_id, 'call_details' AS source, fetched_at AS arrived_at, conversation_start, division_ids,
           media_stats_min_conversation_mos, len(list_filter(legs, lambda s: s IS NOT NULL)) AS sessions,
           list_transform(flatten(list_transform(legs, lambda s: s.metrics)), lambda m: m.value) AS readings,
           list_transform(flatten(list_transform(legs, lambda s: s.segments)), lambda g: g.segment_end) AS ends
    FROM (SELECT *, flatten(list_transform(participants, lambda p: p.sessions)) AS legs FROM call_details)
)
SELECT conversation_id, source, arrived_at, count(*) OVER (PARTITION BY conversation_id) AS deliveries,
       conversation_start, conversation_start::DATE AS call_day, division_ids, media_stats_min_conversation_mos,
       coalesce(sessions, 0) AS sessions, list_sum(readings)::BIGINT AS metric_total, list_max(ends) AS last_segment_end
FROM deliveries WHERE conversation_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY conversation_id ORDER BY arrived_at DESC, source DESC, line_id DESC, file_path DESC, place DESC
) = 1
"""

AGENT_DAILY_METRICS = f"""
SELECT user_id, emit_date::DATE AS emit_day, name AS metric_name, count(DISTINCT conversation_id) AS conversations,
       count(*) AS readings, sum(value)::BIGINT AS total, max(value) AS highest, avg(value) AS mean
FROM (SELECT conversation_id, user_id, unnest(session.metrics, recursive := true) FROM {LATEST_SESSIONS})
WHERE user_id IS NOT NULL AND name IS NOT NULL AND emit_date IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
"""

AGENT_BUSY_TIME = f"""
WITH segments AS (
    SELECT * FROM (SELECT user_id, unnest(session.segments, recursive := true) FROM {LATEST_SESSIONS})
    WHERE user_id IS NOT NULL AND segment_end > segment_start
),
moments AS (
    SELECT user_id, moment, sum(step) AS step, count(*) FILTER (step = 1) AS starts
    FROM (SELECT user_id, unnest([segment_start, segment_end]) AS moment, unnest([1, -1]) AS step FROM segments)
    GROUP BY user_id, moment
),
swept AS (
    SELECT *, sum(step) OVER sweep AS open, date_diff('microsecond', moment, lead(moment) OVER sweep) AS until_next
    FROM moments WINDOW sweep AS (PARTITION BY user_id ORDER BY moment)
)
SELECT user_id, sum(starts)::BIGINT AS segments, sum(until_next) FILTER (open > 0) / 1e6 AS busy_seconds,
       count(*) FILTER (open = 0) AS stretches, max(open)::BIGINT AS peak
FROM swept GROUP BY user_id
"""

METRIC_SEGMENT_MATCH = f"""
WITH sessions AS (SELECT conversation_id, participant_pos, session_pos, session FROM {LATEST_SESSIONS}),
metrics AS (
    SELECT *, unnest(session.metrics) AS metric, (generate_subscripts(session.metrics, 1) - 1)::INT AS metric_pos
    FROM sessions
),
segments AS (
    SELECT *, unnest(session.segments, recursive := true),
           (generate_subscripts(session.segments, 1) - 1)::INT AS segment_pos
    FROM sessions
)
SELECT m.conversation_id, m.participant_pos, m.session_pos, metric_pos, metric.name AS metric_name,
       metric.value AS metric_value, segment_pos, segment_start
FROM metrics m LEFT JOIN segments s
  ON m.conversation_id = s.conversation_id AND m.participant_pos = s.participant_pos AND m.session_pos = s.session_pos
 AND segment_start < metric.emit_date AND coalesce(segment_end, 'infinity') >= metric.emit_date
WHERE metric IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY m.conversation_id, m.participant_pos, m.session_pos, metric_pos
    ORDER BY segment_start DESC, segment_pos
) = 1
"""

DIVISION_DAILY_SUMMARY = f"""
SELECT division_id, conversation_start::DATE AS call_day, count(*) AS conversations,
       len(list_distinct(flatten(list(list_transform(participants, lambda p: p.user_id))))) AS agents,
       count(DISTINCT attributes['campaign']) AS campaigns,
       avg(date_diff('microsecond', conversation_start, conversation_end) / 1e6)
           FILTER (conversation_end >= conversation_start) AS mean_seconds,
       avg(routing.queue."wait (ms)") AS mean_wait_ms
FROM (SELECT *, {unnest_outer("list_distinct(division_ids)")} AS division_id FROM {LATEST_FETCHES})
GROUP BY division_id, call_day
"""

EMBEDDED_JSON_FLATTEN = f"""
WITH texts AS (SELECT conversation_id, attributes['custom_data'] AS text FROM {LATEST_FETCHES} WHERE text IS NOT NULL),
opened AS (SELECT *, {try_parse_json("text")} AS data FROM texts),
topics AS (
    SELECT *, {try_parse_json(json_as_string("data -> 'origin'"))} AS origin, {unnest_outer(elements("data -> 'topics'"))} AS topic
    FROM opened
)
SELECT conversation_id,
       {json_as_long("data -> 'ticket'")} AS ticket,
       {parse_utc_timestamp("(data ->> 'opened')")} AS opened,
       {json_as_string("data -> 'customer' -> 'tier'")} AS customer_tier,
       {json_as_boolean("data -> 'customer' -> 'verified'")} AS customer_verified,
       {json_as_string("origin -> 'app'")} AS origin_app,
       {json_as_double("origin -> 'score'")} AS origin_score,
       {json_as_string("topic")} AS topics,
       CASE WHEN json_type(data) IS DISTINCT FROM 'OBJECT' THEN text END AS value
FROM topics
"""

CODEC_QUALITY = f"""
WITH endpoints AS (
    SELECT *, media_stats_min_conversation_mos AS mos, unnest(session.media_endpoint_stats) AS endpoint
    FROM {LATEST_SESSIONS}
),
uses AS (
    SELECT DISTINCT conversation_id, originating_direction, unnest(endpoint.codecs) AS codec,
           if(mos BETWEEN 1 AND 5 AND NOT isnan(mos), mos, NULL) AS score
    FROM endpoints
)
SELECT codec, originating_direction, count(*) AS conversations, count(score) AS scored, avg(score) AS mean_mos,
       median(score) AS median_mos, min(score) AS lowest_mos
FROM uses WHERE codec IS NOT NULL GROUP BY ALL
"""

EMPLOYEES_WITHOUT_DEPARTMENT = r"""
SELECT * FROM employees
ANTI JOIN departments ON dept_id = try_cast(regexp_extract(emp_dept_id, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS BIGINT)
"""
