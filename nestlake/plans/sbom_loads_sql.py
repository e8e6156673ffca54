"""DuckDB SQL equivalents of the queries in :mod:`nestlake.plans.sbom_loads`."""

from nestlake.plans.common_sql import (
    CURRENT_USAGES,
    FLAT_COLUMNS,
    STAGED_DOCUMENTS,
    STAGED_USAGES,
    USAGES,
    is_json,
    build_usages_sql,
)
from nestlake.sbom.star import DIMENSIONS, LIBRARY, MANAGER, REPOSITORY, Dimension


def _build_members_sql(dimension: Dimension) -> str:
    """Build a subquery for a dimension's rows after loading the ``usages`` relation into it."""
    table = dimension.table
    id_column = dimension.id_column
    name_column = dimension.name_column
    return f"""(
    SELECT '{table}' AS table_name, {id_column} AS member_id, {name_column} AS member_name, false AS is_new FROM {table}
    UNION ALL
    SELECT '{table}',
           (SELECT coalesce(max({id_column}), 0) FROM {table}) + row_number() OVER (ORDER BY name NULLS FIRST),
           name, true
    FROM (SELECT DISTINCT {dimension.usage_column} AS name FROM usages)
    WHERE coalesce(name, '') NOT IN (SELECT coalesce({name_column}, '') FROM {table})
)"""


def _build_dimension_join_sql(dimension: Dimension) -> str:
    """Build a JOIN clause that maps each name in ``usages`` to its minimum id in the loaded dimension."""
    return f"""JOIN (
    SELECT coalesce(member_name, '') AS name, min(member_id) AS {dimension.id_column}
    FROM {_build_members_sql(dimension)} GROUP BY ALL
) {dimension.table}_ids ON {dimension.table}_ids.name = coalesce({dimension.usage_column}, '')"""


_ALL_MEMBERS = " UNION ALL ".join(
    f"FROM {_build_members_sql(dimension)}" for dimension in DIMENSIONS
)

SBOM_STAGE_FLATTEN = f"SELECT {FLAT_COLUMNS}, '202507' AS anomes FROM {STAGED_USAGES}"

SBOM_FOLDER_INVENTORY = f"""
SELECT {FLAT_COLUMNS} FROM (
    SELECT DISTINCT document_name, package_name, {FLAT_COLUMNS} FROM {STAGED_USAGES}
    WHERE regexp_full_match(file_path, 'data/[^/]*[.]json')
)
"""

SBOM_COMBINED_INVENTORY = f"""
SELECT {FLAT_COLUMNS} FROM (
    SELECT document_name, package_name, {FLAT_COLUMNS} FROM {STAGED_USAGES}
    UNION
    SELECT document_name, package_name, {FLAT_COLUMNS} FROM {USAGES}
)
"""

SBOM_FILE_VALIDATION = rf"""
WITH counted AS (
    SELECT file_path, count(*) AS documents, count(name) AS names, sum(len(packages)) AS entries,
           sum(len(list_filter(packages, lambda entry: entry.name <> name))) AS usages
    FROM {STAGED_DOCUMENTS} GROUP BY file_path
)
SELECT file_path,
       CASE WHEN regexp_full_match(file_text, '[ \t\r\n]*') THEN 'blank'
            WHEN NOT {is_json("file_text")} THEN 'malformed'
            WHEN coalesce(names, 0) = 0 THEN 'no_name'
            WHEN coalesce(entries, 0) = 0 THEN 'no_packages'
            ELSE 'ok' END AS status,
       coalesce(documents, 0) AS documents, coalesce(entries, 0)::BIGINT AS entries,
       coalesce(usages, 0)::BIGINT AS usages
FROM sbom_files LEFT JOIN counted USING (file_path)
"""

SBOM_REPEATED_FILES = """
SELECT file_path, landed_at, first(file_path) OVER (same_text ORDER BY landed_at, file_path) AS first_path,
       count(*) OVER same_text AS copies
FROM sbom_files WINDOW same_text AS (PARTITION BY file_text)
QUALIFY file_path <> first_path
"""

SBOM_DIMENSION_DOMAINS = f"WITH usages AS {USAGES} " + " UNION ALL ".join(f"""
SELECT '{d.table}' AS table_name, {d.usage_column} AS member_name, count(*) AS usages,
       coalesce({d.usage_column}, '') NOT IN (SELECT coalesce({d.name_column}, '') FROM {d.table}) AS is_new
FROM usages GROUP BY member_name
""" for d in DIMENSIONS)

SBOM_LIBRARY_LOAD = f"""
WITH usages AS {STAGED_USAGES}
SELECT member_id AS biblioteca_id, member_name AS nome_biblioteca FROM {_build_members_sql(LIBRARY)}
"""

SBOM_DIMENSIONS_LOAD = f"WITH usages AS {STAGED_USAGES} {_ALL_MEMBERS}"

SBOM_STAR_LOAD = f"""
WITH usages AS {STAGED_USAGES}
SELECT repositorio_id, gerenciador_id, biblioteca_id, versao_biblioteca, '20250701' AS anomesdia
FROM usages {_build_dimension_join_sql(REPOSITORY)} {_build_dimension_join_sql(MANAGER)} {_build_dimension_join_sql(LIBRARY)}
"""

STAR_LOAD_RESTART = f"""
WITH usages AS {build_usages_sql("(SELECT DISTINCT ON (export_id) * FROM sbom_documents)")}
SELECT table_name, count(*) FILTER (NOT is_new) AS rows_before, count(member_id) AS rows_after,
       coalesce(max(member_id), 0) AS max_id
FROM (SELECT unnest({[dimension.table for dimension in DIMENSIONS]}) AS table_name)
LEFT JOIN ({_ALL_MEMBERS}) USING (table_name)
GROUP BY table_name
UNION ALL
SELECT 'tbl_conformidade_open_source', count(*),
       count(*) FILTER (anomesdia <> '20250701') + (SELECT count(*) FROM usages), NULL
FROM tbl_conformidade_open_source
"""

LIBRARY_FIRST_LOAD = f"""
SELECT row_number() OVER (ORDER BY nome_biblioteca NULLS FIRST) AS biblioteca_id, nome_biblioteca
FROM (SELECT DISTINCT nome_biblioteca FROM {USAGES})
"""

LIBRARY_MONTHLY_BACKFILL = f"""
WITH unseen AS (
    SELECT DISTINCT nome_biblioteca, strftime(landed_at, '%Y%m') AS anomes FROM {USAGES}
    WHERE coalesce(nome_biblioteca, '') NOT IN (SELECT coalesce(nome_biblioteca, '') FROM tbl_biblioteca)
    QUALIFY anomes = min(anomes) OVER (PARTITION BY coalesce(nome_biblioteca, ''))
)
SELECT (SELECT coalesce(max(biblioteca_id), 0) FROM tbl_biblioteca)
           + row_number() OVER (ORDER BY anomes, nome_biblioteca NULLS FIRST) AS biblioteca_id,
       nome_biblioteca, anomes
FROM unseen
"""

USAGE_PARTITIONED_APPEND = f"""
SELECT strftime(landed_at, '%Y%m') AS anomes, gerenciador_biblioteca, count(*) AS usages,
       count(DISTINCT nome_repositorio) AS repositories, count(DISTINCT nome_biblioteca) AS libraries
FROM {USAGES} GROUP BY ALL
"""

CURRENT_INVENTORY_UPSERT = f"""
SELECT DISTINCT document_name, package_name, versao_biblioteca, licenca_biblioteca, export_id FROM {CURRENT_USAGES}
"""
