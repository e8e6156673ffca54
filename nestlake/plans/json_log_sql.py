"""DuckDB SQL reference queries for :mod:`nestlake.plans.json_log`."""

from nestlake.plans.common_sql import (
    MERGED_TYPE,
    OBJECT_LINES,
    PARSED_LINES,
    RECORD_LINES,
    ascii_lower,
    json_as_boolean,
    json_as_double,
    elements,
    parse_utc_timestamp,
    json_as_long,
    build_metrics_sql,
    build_json_nodes_sql,
    try_parse_json,
    json_as_string,
)

_ALL_NODES = build_json_nodes_sql(PARSED_LINES)
_OBJECT_NODES = build_json_nodes_sql(OBJECT_LINES)

_LEAF_STATS = f"""
SELECT path, merged_type AS data_type,
       count(*) FILTER (if(merged_type = 'timestamp', moment IS NOT NULL, nodes.data_type <> 'void')) AS value_count,
       sum({json_as_double("value")}) FILTER (merged_type IN ('long', 'double')) AS total,
       max(moment) FILTER (merged_type = 'timestamp') AS latest
FROM leaves JOIN (SELECT *, {parse_utc_timestamp("text")} AS moment FROM nodes) nodes USING (path)
GROUP BY path, merged_type
"""

_FIRST_RECORD_PATHS = """
first_nodes AS (
    SELECT * FROM nodes
    WHERE line_id = (FROM first_line) AND replace(place, '[0]', '[]') = replace(path, '[0]', '[]')
),
places AS (
    SELECT path, schema_type FROM first_nodes
    UNION ALL
    SELECT path || '[]', 'string' FROM first_nodes WHERE data_type = 'array' AND json_array_length(value) = 0
)"""

DYNAMIC_SCHEMA_READ = f"""
WITH nodes AS {build_json_nodes_sql(RECORD_LINES)},
merged AS (SELECT path, any_value(above) AS above, {MERGED_TYPE} AS merged_type FROM nodes GROUP BY path),
leaves AS (
    SELECT path, merged_type FROM merged leaf
    WHERE merged_type NOT IN ('struct', 'array')
      AND NOT EXISTS (FROM merged WHERE merged.merged_type = 'string' AND list_contains(leaf.above, merged.path))
)
{_LEAF_STATS}
"""

EMBEDDED_SCHEMA_READ = f"""
WITH nodes AS {build_json_nodes_sql(OBJECT_LINES, open_embedded=True)},
merged AS (
    SELECT path, any_value(above) AS ancestors, path = ancestors[-1] || '[json]' AS is_opened,
           if(is_opened AND bool_or(data_type = 'struct'), 'struct', {MERGED_TYPE}) AS merged_type
    FROM nodes GROUP BY path
),
cut_off AS (
    SELECT child.path FROM merged child JOIN merged parent ON child.ancestors[-1] = parent.path
    WHERE parent.merged_type = 'struct' AND child.path = parent.path || '[]'
       OR parent.merged_type = 'string' AND NOT child.is_opened
),
leaves AS (
    SELECT path, merged_type FROM merged leaf
    WHERE merged_type NOT IN ('struct', 'array')
      AND NOT EXISTS (FROM cut_off WHERE list_contains(list_append(leaf.ancestors, leaf.path), cut_off.path))
)
{_LEAF_STATS}
"""

FIRST_RECORD_FILE_READ = f"""
WITH nodes AS {_OBJECT_NODES},
first_line AS (SELECT line_id FROM nodes ORDER BY feed, line_id LIMIT 1),
{_FIRST_RECORD_PATHS},
leaves AS (
    SELECT * FROM places WHERE schema_type NOT IN ('struct', 'array')
    UNION
    SELECT nodes.path, 'string' FROM nodes JOIN places ON nodes.above[-1] = places.path
    WHERE places.schema_type = 'struct' AND nodes.path <> places.path || '[]'
      AND nodes.path NOT IN (SELECT path FROM places)
)
SELECT path, leaves.schema_type AS data_type,
       count(*) FILTER (CASE leaves.schema_type
           WHEN 'string' THEN nodes.data_type <> 'void'
           WHEN 'double' THEN nodes.data_type IN ('double', 'long')
           WHEN 'timestamp' THEN {parse_utc_timestamp("text")} IS NOT NULL
           ELSE nodes.data_type = leaves.schema_type
       END) AS value_count
FROM leaves LEFT JOIN nodes USING (path)
GROUP BY path, leaves.schema_type
"""

FIRST_RECORD_SCHEMA_READ = f"""
WITH nodes AS {_OBJECT_NODES},
first_line AS (SELECT min(line_id) FROM nodes),
{_FIRST_RECORD_PATHS},
judged AS (
    SELECT line_id, data_type NOT IN ('struct', 'array', 'void') AS is_scalar,
           coalesce(places.schema_type IN (data_type, 'string', replace(data_type, 'long', 'double')), false)
           OR coalesce(list_has_any(above, (SELECT list(path) FROM places WHERE schema_type = 'string')), false) AS fits
    FROM nodes LEFT JOIN places USING (path)
)
SELECT line_id, count(*) FILTER (is_scalar AND fits) AS kept, count(*) FILTER (is_scalar AND NOT fits) AS lost
FROM judged GROUP BY line_id
"""

IMPOSED_SCHEMA_READ = f"""
WITH replies AS (SELECT line_id, {elements("content -> 'data'")} AS data FROM {OBJECT_LINES}),
conversations AS (SELECT line_id, generate_subscripts(data, 1) - 1 AS place, unnest(data) AS c FROM replies)
SELECT line_id, place::INT AS position,
       {json_as_string("c -> 'conversation_id'")} AS conversation_id,
       {parse_utc_timestamp("(c ->> 'conversation_start')")} AS conversation_start,
       CASE WHEN list_has_all(['VARCHAR', 'NULL'], list_transform(divisions, lambda d: json_type(d)))
            THEN list_transform(divisions, lambda d: d ->> '$') END AS division_ids,
       {json_as_long("c -> 'priority'")} AS priority,
       {json_as_boolean("c -> 'recorded'")} AS recorded,
       {json_as_double("c -> 'media_stats_min_conversation_mos'")} AS media_stats_min_conversation_mos
FROM (SELECT *, {elements("c -> 'division_ids'")} AS divisions FROM conversations)
"""

JSON_LINES_METRIC_TABLE = (
    f"SELECT *, emitted_at::DATE AS emit_day FROM {build_metrics_sql(RECORD_LINES)}"
)

EVOLVING_TABLE_APPEND = f"""
WITH appended AS (
    SELECT * FROM (SELECT received_at, unnest({elements("content -> 'data'")}) AS c FROM {OBJECT_LINES})
    WHERE json_type(c) = 'OBJECT'
)
SELECT {ascii_lower("field.key")} AS column_name, min(received_at)::DATE AS added_on,
       count(DISTINCT row_id) AS filled_rows, (SELECT count(*) FROM appended) - count(DISTINCT row_id) AS null_rows
FROM (SELECT *, row_number() OVER () AS row_id FROM appended), json_each(c) field
WHERE field.type NOT IN ('OBJECT', 'ARRAY', 'NULL')
GROUP BY column_name
"""

JSON_MERGED_TYPES = f"""
WITH merged AS (
    SELECT path, any_value(above) AS above, {MERGED_TYPE} AS merged_type,
           string_agg(DISTINCT schema_type, ',' ORDER BY schema_type) AS seen_types
    FROM {_OBJECT_NODES} WHERE path <> '$' GROUP BY path
)
SELECT path, seen_types, merged_type,
       NOT EXISTS (FROM merged WHERE merged_type = 'string' AND list_contains(own.above, merged.path)) AS in_schema
FROM merged own
"""

JSON_PATH_PROFILE = f"""
SELECT path, data_type, count(*) AS value_count, count(DISTINCT line_id) AS line_count FROM {_ALL_NODES} GROUP BY ALL
"""

JSON_LEAF_VALUES = f"""
SELECT line_id, place AS path,
       CASE WHEN text IS NOT NULL THEN 'text' WHEN data_type IN ('long', 'double') THEN 'number'
            ELSE data_type END AS kind,
       coalesce(text, {json_as_boolean("value")}::VARCHAR) AS text_value,
       {json_as_double("value")} AS number_value
FROM {_ALL_NODES} WHERE data_type NOT IN ('struct', 'array')
"""

JSON_DOCUMENT_SHAPES = f"""
SELECT min(line_id) AS first_line_id, len(shape) - 1 AS path_count, count(*) AS line_count,
       count(DISTINCT feed) AS feed_count
FROM (SELECT line_id, feed, list(DISTINCT path ORDER BY path) AS shape FROM {_OBJECT_NODES} GROUP BY ALL)
GROUP BY shape
"""

CLEAN_FIELD_NAMES = f"""
WITH named AS (
    SELECT DISTINCT path,
           trim(regexp_replace(translate(array_to_string(keys, '_'), ' -.()[]', '_______'), '_+', '_', 'g'), '_')
               AS column_name
    FROM {_OBJECT_NODES} WHERE data_type NOT IN ('struct', 'array')
)
SELECT *, count(*) OVER clash AS sharing, (row_number() OVER (clash ORDER BY path))::INT AS clash_rank
FROM named WINDOW clash AS (PARTITION BY {ascii_lower("column_name")})
"""

EMBEDDED_JSON_PROFILE = rf"""
SELECT path, data_type, count(*) AS value_count
FROM {build_json_nodes_sql(PARSED_LINES, open_embedded=True)}
WHERE contains(regexp_replace(path, '\\.', '_', 'g'), '[json]')
GROUP BY ALL
"""

TIMESTAMP_TEXT_AUDIT = f"""
SELECT path, count(*) AS texts, count(*) FILTER (data_type = 'timestamp') AS shaped, count(moment) AS valid,
       min(moment) AS earliest, max(moment) AS latest
FROM (SELECT *, {parse_utc_timestamp("text", fraction="[0-9]{1,6}")} AS moment FROM {_ALL_NODES} WHERE text IS NOT NULL)
GROUP BY path HAVING shaped > 0
"""

SCHEMA_DRIFT_LOG = f"""
WITH weekly AS (
    SELECT date_trunc('week', received_at)::DATE AS week, path,
           string_agg(DISTINCT data_type, ',' ORDER BY data_type) AS types
    FROM {_OBJECT_NODES} WHERE data_type <> 'void' GROUP BY ALL
),
steps AS (
    SELECT week AS week_start, lag(week) OVER (ORDER BY week) AS week_before
    FROM (SELECT DISTINCT week FROM weekly) QUALIFY week_before IS NOT NULL
),
earlier AS (SELECT week_start, path, types AS old_types FROM steps JOIN weekly ON week = week_before),
later AS (SELECT week_start, path, types AS new_types FROM steps JOIN weekly ON week = week_start)
SELECT week_start, path,
       CASE WHEN old_types IS NULL THEN 'added' WHEN new_types IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       old_types, new_types
FROM earlier FULL JOIN later USING (week_start, path)
WHERE old_types IS DISTINCT FROM new_types
"""

SCHEMA_BASELINE_CHECK = f"""
WITH kinds AS (
    SELECT line_id, received_at, path,
           CASE data_type WHEN 'long' THEN 'double' WHEN 'timestamp' THEN 'string' ELSE data_type END AS kind
    FROM {_OBJECT_NODES} WHERE data_type <> 'void'
),
baseline AS (SELECT path, kind FROM kinds WHERE received_at < '2025-06-08' UNION SELECT '$', 'struct'),
counted AS (
    SELECT line_id,
           count(DISTINCT path) FILTER (NOT is_known) AS unknown_paths,
           count(DISTINCT path) FILTER (is_known AND NOT has_kind) AS retyped_paths
    FROM (
        SELECT *, path IN (SELECT path FROM baseline) AS is_known,
               EXISTS (FROM baseline WHERE baseline.path = kinds.path AND baseline.kind = kinds.kind) AS has_kind
        FROM kinds
    )
    GROUP BY line_id
)
SELECT line_id,
       CASE WHEN unknown_paths IS NULL THEN 'unreadable' WHEN retyped_paths > 0 THEN 'retyped'
            WHEN unknown_paths > 0 THEN 'extended' ELSE 'ok' END AS verdict,
       unknown_paths, retyped_paths
FROM call_lines LEFT JOIN counted USING (line_id)
WHERE received_at >= '2025-06-08'
"""

_EXPORT_FILES = f"""(
    SELECT file_path AS line_id, '' AS feed, landed_at AS received_at, {try_parse_json("file_text")} AS content
    FROM metrics_files
)"""

METRICS_FIELD_COVERAGE = f"""
SELECT path, count(DISTINCT line_id) AS files, min(received_at) AS first_landed, max(received_at) AS last_landed
FROM {build_json_nodes_sql(_EXPORT_FILES)} WHERE data_type NOT IN ('struct', 'array', 'void') GROUP BY path
"""
