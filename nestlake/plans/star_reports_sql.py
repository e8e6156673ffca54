"""DuckDB SQL equivalents of the queries in :mod:`nestlake.plans.star_reports`."""

from nestlake.plans.common_sql import USAGES, build_usages_sql
from nestlake.sbom.star import DIMENSIONS, FACT_DIMENSIONS, FACT_TABLE

_FACT_COLUMNS = (
    "repositorio_id",
    "gerenciador_id",
    "biblioteca_id",
    "versao_biblioteca",
    "anomesdia",
)
_COLUMNS = [
    (d.table, column) for d in DIMENSIONS for column in (d.id_column, d.name_column)
]
_COLUMNS += [(FACT_TABLE, column) for column in _FACT_COLUMNS]

STAR_SQL_VIEW = """
SELECT anomesdia, nome_repositorio, nome_gerenciador_biblioteca, nome_biblioteca, versao_biblioteca
FROM tbl_conformidade_open_source
LEFT JOIN tbl_repositorio USING (repositorio_id)
LEFT JOIN tbl_gerenciador_biblioteca USING (gerenciador_id)
LEFT JOIN tbl_biblioteca USING (biblioteca_id)
"""

FACT_HASH_DELTA = f"""
SELECT DISTINCT nome_repositorio, gerenciador_biblioteca, nome_biblioteca, versao_biblioteca FROM {USAGES}
WHERE md5(concat_ws(':', nome_repositorio, gerenciador_biblioteca, nome_biblioteca, versao_biblioteca)) NOT IN (
    SELECT md5(concat_ws(':', nome_repositorio, nome_gerenciador_biblioteca, nome_biblioteca, versao_biblioteca))
    FROM ({STAR_SQL_VIEW})
)
"""

FACT_ROW_NUMBERS = """
SELECT 1 + row_number() OVER (
           ORDER BY anomesdia, repositorio_id NULLS FIRST, gerenciador_id NULLS FIRST, biblioteca_id NULLS FIRST,
                    versao_biblioteca NULLS FIRST
       ) AS row_id, *
FROM tbl_conformidade_open_source
"""

FACT_LOAD_CALENDAR = """
WITH dated AS (
    SELECT try_strptime(anomesdia, '%Y%m%d')::DATE AS day, repositorio_id FROM tbl_conformidade_open_source
    WHERE regexp_full_match(anomesdia, '[0-9]{8}') AND NOT starts_with(anomesdia, '0000')
),
days AS (SELECT min(day) AS first_day, unnest(range(max(day) - min(day) + 1)) AS day_index FROM dated)
SELECT first_day + day_index::INT AS load_day, day_index, count(day) AS fact_rows,
       count(DISTINCT repositorio_id) AS repositories
FROM days LEFT JOIN dated ON day = first_day + day_index::INT
GROUP BY ALL
"""

FACT_ORPHAN_IDS = " UNION ALL ".join(f"""
    SELECT '{d.id_column}' AS column_name, {d.id_column} AS missing_id, count(*) AS fact_rows,
           min(anomesdia) AS first_day, max(anomesdia) AS last_day
    FROM tbl_conformidade_open_source ANTI JOIN {d.table} USING ({d.id_column}) GROUP BY {d.id_column}
    """ for d in FACT_DIMENSIONS)

CATALOG_COLUMN_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{"bigint" if is_id else "string"}' AS data_type,
           count(*) AS row_count, count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           {f"coalesce(max({column}), 0)" if is_id else "NULL"} AS max_id
    FROM {table}
    """ for table, column in _COLUMNS for is_id in [column.endswith("_id")])

UNUSED_DIMENSION_MEMBERS = """
SELECT 'tbl_repositorio' AS table_name, repositorio_id AS member_id, nome_repositorio AS member_name
FROM tbl_repositorio ANTI JOIN tbl_conformidade_open_source USING (repositorio_id)
UNION ALL
SELECT 'tbl_gerenciador_biblioteca', gerenciador_id, nome_gerenciador_biblioteca
FROM tbl_gerenciador_biblioteca ANTI JOIN tbl_conformidade_open_source USING (gerenciador_id)
UNION ALL
SELECT 'tbl_biblioteca', biblioteca_id, nome_biblioteca
FROM tbl_biblioteca ANTI JOIN tbl_conformidade_open_source USING (biblioteca_id)
"""

FACT_COMPACTION = """
SELECT anomesdia, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after
FROM (SELECT *, count(*) AS copies FROM tbl_conformidade_open_source GROUP BY ALL)
GROUP BY anomesdia
"""

LIBRARY_DUPLICATE_MERGE = """
SELECT *, (SELECT count(*) FROM tbl_conformidade_open_source WHERE biblioteca_id = dropped_id) AS facts_moved
FROM (
    SELECT biblioteca_id AS dropped_id,
           min(biblioteca_id) OVER (PARTITION BY coalesce(nome_biblioteca, '')) AS kept_id, nome_biblioteca
    FROM tbl_biblioteca
)
WHERE dropped_id <> kept_id
"""

FACT_LICENSE_BACKFILL = f"""
WITH stated AS (
    SELECT gerenciador_biblioteca, nome_biblioteca AS library, versao_biblioteca AS version, licenca_biblioteca
    FROM {build_usages_sql("(SELECT DISTINCT ON (export_id) * FROM sbom_documents)")}
    WHERE trim(licenca_biblioteca, ' ') NOT IN ('', 'NOASSERTION')
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (
        PARTITION BY gerenciador_biblioteca, library, version ORDER BY count(*) DESC, licenca_biblioteca
    ) = 1
),
licensed AS (
    SELECT facts.*, licenca_biblioteca AS nome_licenca
    FROM {FACT_TABLE} facts
    LEFT JOIN tbl_gerenciador_biblioteca USING (gerenciador_id)
    LEFT JOIN tbl_biblioteca USING (biblioteca_id)
    LEFT JOIN stated ON gerenciador_biblioteca = nome_gerenciador_biblioteca AND library = nome_biblioteca
                    AND version IS NOT DISTINCT FROM versao_biblioteca
),
licenses AS (
    SELECT nome_licenca, min(licenca_id) AS licenca_id FROM tbl_licenca GROUP BY nome_licenca
    UNION ALL
    SELECT nome_licenca, (SELECT coalesce(max(licenca_id), 0) FROM tbl_licenca) + rank() OVER (ORDER BY nome_licenca)
    FROM (SELECT nome_licenca FROM licensed WHERE nome_licenca IS NOT NULL EXCEPT SELECT nome_licenca FROM tbl_licenca)
)
SELECT repositorio_id, gerenciador_id, biblioteca_id, versao_biblioteca, licenca_id, anomesdia
FROM licensed LEFT JOIN licenses USING (nome_licenca)
"""

TOP_LIBRARIES_BY_MANAGER = """
WITH reach AS (
    SELECT gerenciador_id, biblioteca_id, count(DISTINCT repositorio_id) AS repositories,
           count(DISTINCT versao_biblioteca) AS versions
    FROM tbl_conformidade_open_source
    WHERE repositorio_id IS NOT NULL AND gerenciador_id IS NOT NULL AND biblioteca_id IS NOT NULL
    GROUP BY ALL
)
SELECT gerenciador_id,
       (row_number() OVER (PARTITION BY gerenciador_id ORDER BY repositories DESC, biblioteca_id))::INT AS place,
       biblioteca_id, nome_biblioteca, repositories, versions
FROM reach LEFT JOIN tbl_biblioteca USING (biblioteca_id)
QUALIFY place <= 10
"""

DEPENDENCY_PERIODS = """
WITH calendar AS (
    SELECT *, row_number() OVER loads AS load_number, lead(anomesdia) OVER loads AS next_day
    FROM (SELECT DISTINCT repositorio_id, anomesdia FROM tbl_conformidade_open_source)
    WINDOW loads AS (PARTITION BY repositorio_id ORDER BY anomesdia)
),
sightings AS (
    SELECT *, load_number - row_number() OVER (
               PARTITION BY repositorio_id, biblioteca_id, versao_biblioteca ORDER BY anomesdia
           ) AS run
    FROM (SELECT DISTINCT * EXCLUDE (gerenciador_id) FROM tbl_conformidade_open_source WHERE biblioteca_id IS NOT NULL)
    JOIN calendar USING (repositorio_id, anomesdia)
)
SELECT repositorio_id, biblioteca_id, versao_biblioteca, min(anomesdia) AS valid_from,
       last(next_day ORDER BY anomesdia) AS valid_to, count(*) AS loads
FROM sightings GROUP BY repositorio_id, biblioteca_id, versao_biblioteca, run
"""

LIBRARY_ADOPTION_TREND = """
WITH uses AS (
    SELECT DISTINCT biblioteca_id, repositorio_id, left(anomesdia, 6) AS anomes FROM tbl_conformidade_open_source
    WHERE biblioteca_id IS NOT NULL AND repositorio_id IS NOT NULL
)
SELECT biblioteca_id, anomes, count(*) AS repositories, count(*) FILTER (anomes = first_month) AS adopters,
       (sum(adopters) OVER (PARTITION BY biblioteca_id ORDER BY anomes))::BIGINT AS adopters_to_date
FROM (SELECT *, min(anomes) OVER (PARTITION BY biblioteca_id, repositorio_id) AS first_month FROM uses)
GROUP BY biblioteca_id, anomes
"""
