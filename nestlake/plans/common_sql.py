"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from __future__ import annotations

TIMESTAMP_SHAPE = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d"


def is_json(text: str) -> str:
    """Build a strict JSON validity check. DuckDB alone would also accept trailing commas, NaN and Infinity."""
    masked_text = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    return rf"(json_valid({text}) AND NOT regexp_matches({masked_text}, '(?i),\s*[\]}}]|nan|inf'))"


def try_parse_json(text: str) -> str:
    """Build SQL that parses a string as JSON, returning null if it is invalid."""
    return f"(CASE WHEN {is_json(text)} THEN {text} END)::JSON"


def elements(value: str) -> str:
    """Build SQL that converts a JSON array to a list, returning null for other types."""
    return f"(CASE WHEN json_type({value}) = 'ARRAY' THEN json_extract({value}, '$[*]') END)"


def records(value: str) -> str:
    """Build SQL that extracts a JSON value's top-level objects as a list."""
    return f"list_filter(coalesce({elements(value)}, [{value}]), lambda r: json_type(r) = 'OBJECT')"


def json_as_string(value: str) -> str:
    """Build SQL that extracts a JSON string as VARCHAR, returning null for other types."""
    return f"(CASE WHEN json_type({value}) = 'VARCHAR' THEN ({value}) ->> '$' END)"


def json_as_long(value: str) -> str:
    """Build SQL that casts a JSON integer to BIGINT, returning null for other types."""
    return f"(CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') THEN ({value})::BIGINT END)"


def json_as_double(value: str) -> str:
    """Build SQL that casts a JSON number to DOUBLE, returning null for other types."""
    return f"(CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN ({value})::DOUBLE END)"


def json_as_boolean(value: str) -> str:
    """Build SQL that casts a JSON boolean to BOOLEAN, returning null for other types."""
    return f"(CASE WHEN json_type({value}) = 'BOOLEAN' THEN ({value})::BOOLEAN END)"


def parse_utc_timestamp(text: str, fraction: str = r"\d+") -> str:
    """Build SQL that parses a string into a UTC timestamp, returning null if it is invalid."""
    timestamp_pattern = (
        rf"\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.{fraction})?"
    )
    offset_pattern = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
    return f"""timezone('UTC', try_cast(CASE
        WHEN starts_with({text}, '0000') THEN NULL
        WHEN regexp_full_match({text}, '{timestamp_pattern}') THEN {text} || 'Z'
        WHEN regexp_full_match({text}, '{timestamp_pattern}{offset_pattern}') THEN {text}
    END AS TIMESTAMPTZ))"""


def ascii_lower(text: str) -> str:
    """Build SQL that lowercases only the ASCII letters in a string."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def unnest_outer(array: str) -> str:
    """Build SQL that unnests an array, producing a single null if the array is null or empty."""
    return f"unnest(CASE WHEN len({array}) > 0 THEN {array} ELSE [NULL] END)"


def build_usages_sql(documents: str) -> str:
    """Build a subquery of package usages from SBOM documents, with full names and their parsed components."""
    return f"""(
    SELECT * EXCLUDE (name, entry),
           name AS document_name,
           entry.name AS package_name,
           entry.versionInfo AS versao_biblioteca,
           entry.licenseConcluded AS licenca_biblioteca,
           string_split(name, '/')[2] AS nome_repositorio,
           string_split(entry.name, ':')[1] AS gerenciador_biblioteca,
           string_split(entry.name, ':')[2] AS nome_biblioteca
    FROM (SELECT * EXCLUDE (packages), unnest(packages) AS entry FROM {documents})
    WHERE entry.name <> name
)"""


FLAT_COLUMNS = "versao_biblioteca, licenca_biblioteca, nome_repositorio, gerenciador_biblioteca, nome_biblioteca"

LATEST_EXPORTS = """(
    SELECT * FROM sbom_documents
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY created_at DESC, export_id DESC) = 1
)"""

USAGES = build_usages_sql("sbom_documents")

CURRENT_USAGES = build_usages_sql(LATEST_EXPORTS)

STAGED_DOCUMENTS = f"""(
    SELECT file_path, landed_at, document ->> 'name' AS name,
           from_json(document -> 'packages',
                     '[{{"name": "VARCHAR", "versionInfo": "VARCHAR", "licenseConcluded": "VARCHAR"}}]') AS packages
    FROM (
        SELECT file_path, landed_at, unnest({records("content")}) AS document
        FROM (SELECT *, {try_parse_json("file_text")} AS content FROM sbom_files)
    )
)"""

STAGED_USAGES = build_usages_sql(STAGED_DOCUMENTS)

LATEST_FETCHES = """(
    SELECT * FROM call_details QUALIFY row_number() OVER (PARTITION BY conversation_id ORDER BY fetched_at DESC) = 1
)"""

LATEST_SESSIONS = f"""(
    SELECT *, participant.user_id, unnest(participant.sessions) AS session,
           (generate_subscripts(participant.sessions, 1) - 1)::INT AS session_pos
    FROM (
        SELECT *, unnest(participants) AS participant,
               (generate_subscripts(participants, 1) - 1)::INT AS participant_pos
        FROM {LATEST_FETCHES}
    )
)"""

PARSED_LINES = f"(SELECT *, {try_parse_json('line_text')} AS content FROM call_lines)"

OBJECT_LINES = f"(SELECT * FROM {PARSED_LINES} WHERE json_type(content) = 'OBJECT')"

RECORD_LINES = (
    f"(SELECT * REPLACE (unnest({records('content')}) AS content) FROM {PARSED_LINES})"
)


def build_json_nodes_sql(lines: str, open_embedded: bool = False) -> str:
    """Build a recursive subquery listing every JSON node in ``content`` with its paths, type and ancestor paths."""
    embedded_json = f"(CASE WHEN {str(open_embedded)} THEN {try_parse_json(json_as_string('walk.value'))} END)"
    key_segment = r"'.' || regexp_replace(child.key, '([.\[\\])', '\\\1', 'g')"
    return f"""(
    WITH RECURSIVE walk AS (
        SELECT line_id, feed, received_at, '$' AS path, '$' AS place, []::VARCHAR[] AS above,
               []::VARCHAR[] AS keys, content AS value
        FROM {lines} WHERE content IS NOT NULL
        UNION ALL
        SELECT line_id, feed, received_at,
               parent.path || CASE kind WHEN 'OBJECT' THEN {key_segment} WHEN 'ARRAY' THEN '[]' ELSE '[json]' END,
               place || CASE kind WHEN 'OBJECT' THEN {key_segment} ELSE '[' || child.key || ']' END,
               list_append(above, parent.path),
               CASE kind WHEN 'OBJECT' THEN list_append(keys, child.key) ELSE keys END,
               child.value
        FROM (
            SELECT *, CASE WHEN kind IN ('OBJECT', 'ARRAY') THEN value
                           WHEN json_type(embedded) IN ('OBJECT', 'ARRAY') THEN json_array(embedded) END AS children
            FROM (SELECT *, json_type(walk.value) AS kind, {embedded_json} AS embedded FROM walk)
        ) parent, json_each(children) child
        WHERE children IS NOT NULL
    )
    SELECT *, replace(data_type, 'void', 'string') AS schema_type
    FROM (
        SELECT *, {json_as_string("value")} AS text,
               CASE coalesce(json_type(value), 'NULL')
                   WHEN 'OBJECT' THEN 'struct' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'void'
                   WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DOUBLE' THEN 'double'
                   WHEN 'VARCHAR' THEN if(regexp_matches(text, '{TIMESTAMP_SHAPE}'), 'timestamp', 'string')
                   ELSE 'long'
               END AS data_type
        FROM walk
    )
)"""


MERGED_TYPE = "if(count(DISTINCT schema_type) = 1, min(schema_type), 'string')"


def build_metrics_sql(lines: str) -> str:
    """Build a subquery with one typed row per metric object in the ``content`` column."""
    return f"""(
    WITH conversations AS (SELECT unnest({elements("content -> 'data'")}) AS c FROM {lines}),
    participants AS (
        SELECT {json_as_string("c -> 'conversation_id'")} AS conversation_id, unnest({elements("c -> 'participants'")}) AS p
        FROM conversations
    ),
    sessions AS (SELECT *, unnest({elements("p -> 'sessions'")}) AS s FROM participants),
    metrics AS (SELECT *, unnest({elements("s -> 'metrics'")}) AS m FROM sessions)
    SELECT conversation_id,
           {json_as_string("p -> 'participant_id'")} AS participant_id,
           {json_as_string("p -> 'user_id'")} AS user_id,
           {json_as_string("m -> 'name'")} AS metric_name,
           {json_as_long("m -> 'value'")} AS metric_value,
           {json_as_string("m -> 'unit'")} AS unit,
           {parse_utc_timestamp("(m ->> 'emit_date')")} AS emitted_at
    FROM metrics WHERE json_type(m) = 'OBJECT'
)"""
