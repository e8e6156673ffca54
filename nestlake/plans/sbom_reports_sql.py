"""DuckDB SQL equivalents of the queries in :mod:`nestlake.plans.sbom_reports`."""

from nestlake.plans.common_sql import (
    CURRENT_USAGES,
    LATEST_EXPORTS,
    USAGES,
    ascii_lower,
)

_DENY_LIST = (
    "(VALUES ('Recip-2.0'), ('Recip-3.0'), ('NetRecip-3.0')) deny_list(denied_license)"
)

_HAS_DENIED_LICENSE = f"list_contains(regexp_split_to_array({ascii_lower('licenca_biblioteca')}, '[ ()]'), lower(denied_license))"

_PACKAGE_SETS = (
    f"sets AS (SELECT DISTINCT document_name, package_name FROM {CURRENT_USAGES})"
)

_GRAPH = f"""
exports AS (SELECT string_split(name, '/')[2] AS repository, packages FROM {LATEST_EXPORTS} WHERE contains(name, '/')),
repositories AS (SELECT DISTINCT repository FROM exports),
entries AS (SELECT repository, unnest(packages) AS entry FROM exports),
edges AS (
    SELECT DISTINCT entries.repository AS source, used.repository AS target
    FROM entries JOIN repositories used ON entry.name = 'inhouse:' || used.repository
    WHERE source <> target
)"""

_TRANSITIVE_CLOSURE = """
reach(source, target, hops) USING KEY (source, target) AS (
    SELECT source, target, 1 FROM edges
    UNION ALL
    SELECT DISTINCT reach.source, edges.target, hops + 1
    FROM reach JOIN edges ON edges.source = reach.target
    WHERE NOT EXISTS (FROM recurring.reach known WHERE known.source = reach.source AND known.target = edges.target)
)"""

USAGE_ROW_HASH = f"""
SELECT *, md5(concat_ws(':', gerenciador_biblioteca, nome_biblioteca, versao_biblioteca)) AS id_check,
       count(*) OVER (PARTITION BY id_check) AS sharing
FROM (SELECT DISTINCT gerenciador_biblioteca, nome_biblioteca, versao_biblioteca FROM {USAGES})
"""

NAME_SPLIT_COLLISIONS = f"""
WITH usages AS {USAGES}
SELECT kind, short_name, count(*) AS full_names, min(full_name) AS first_full_name, max(full_name) AS last_full_name
FROM (
    SELECT 'repository' AS kind, nome_repositorio AS short_name, document_name AS full_name FROM usages
    UNION
    SELECT 'library', nome_biblioteca, package_name FROM usages
)
GROUP BY kind, short_name HAVING count(*) > 1
"""

# DuckDB's levenshtein counts bytes, so single-edit matching is implemented on Unicode code points instead.
LOOKALIKE_LIBRARIES = f"""
WITH known AS (SELECT DISTINCT nome_biblioteca AS name FROM tbl_biblioteca WHERE name <> ''),
names AS (
    SELECT name, false AS is_new FROM known
    UNION
    SELECT nome_biblioteca, true FROM {USAGES} WHERE nome_biblioteca <> '' AND nome_biblioteca NOT IN (FROM known)
),
places AS (SELECT *, {ascii_lower("name")} AS folded, unnest(range(length(name) + 1)) AS place FROM names),
cuts AS (SELECT *, left(folded, place) AS head, substr(folded, place + unnest([1, 2])) AS tail FROM places)
SELECT DISTINCT a.name AS new_name, b.name AS known_name, (a.folded <> b.folded)::INT AS distance
FROM cuts a JOIN cuts b USING (head, tail)
WHERE a.is_new AND NOT b.is_new
"""

LIBRARY_JOIN_MODES = f"""
WITH exported AS (
    SELECT DISTINCT true AS has_left, nome_biblioteca AS exported_name, coalesce(nome_biblioteca, '') AS name
    FROM {USAGES}
),
stored AS (SELECT *, coalesce(nome_biblioteca, '') AS name FROM tbl_biblioteca)
SELECT join_type, coalesce(has_left, false) AS has_left, exported_name, biblioteca_id, nome_biblioteca
FROM (
    SELECT 'inner' AS join_type, * FROM exported JOIN stored USING (name)
    UNION ALL BY NAME SELECT 'left' AS join_type, * FROM exported LEFT JOIN stored USING (name)
    UNION ALL BY NAME SELECT 'right' AS join_type, * FROM exported RIGHT JOIN stored USING (name)
    UNION ALL BY NAME SELECT 'full' AS join_type, * FROM exported FULL JOIN stored USING (name)
    UNION ALL BY NAME SELECT 'left_semi' AS join_type, * FROM exported SEMI JOIN stored USING (name)
    UNION ALL BY NAME SELECT 'left_anti' AS join_type, * FROM exported ANTI JOIN stored USING (name)
)
"""

LICENSE_POLICY_FINDINGS = f"""
SELECT document_name, package_name, denied_license, count(*) AS usages
FROM {CURRENT_USAGES} JOIN {_DENY_LIST} ON {_HAS_DENIED_LICENSE}
GROUP BY ALL
"""

LICENSE_COVERAGE_ROLLUP = f"""
SELECT CASE grouping(org, manager) WHEN 0 THEN 'manager' WHEN 1 THEN 'org' ELSE 'all' END AS level, org, manager,
       count(DISTINCT document_name) AS documents, count(*) AS usages,
       count(*) FILTER (coalesce(trim(licenca_biblioteca, ' '), '') IN ('', 'NOASSERTION')) AS unstated,
       unstated / usages AS unstated_share
FROM (SELECT *, string_split(document_name, '/')[1] AS org, gerenciador_biblioteca AS manager FROM {CURRENT_USAGES})
GROUP BY ROLLUP (org, manager) HAVING count(*) > 0
"""

PACKAGE_LICENSE_CONFLICTS = f"""
WITH stated AS (
    SELECT DISTINCT package_name, versao_biblioteca, {ascii_lower("trim(licenca_biblioteca, ' ')")} AS license
    FROM {USAGES} WHERE license NOT IN ('', 'noassertion')
)
SELECT package_name, count(DISTINCT license) AS license_count,
       string_agg(DISTINCT license, '|' ORDER BY license) AS licenses,
       count(DISTINCT versao_biblioteca) FILTER (claims > 1) AS disputed_versions
FROM (SELECT *, count(*) OVER (PARTITION BY package_name, versao_biblioteca) AS claims FROM stated)
GROUP BY package_name HAVING license_count > 1
"""

OUTDATED_DEPENDENCIES = f"""
WITH comparable AS (
    SELECT DISTINCT document_name, package_name, versao_biblioteca AS used_version,
           string_split(ltrim(versao_biblioteca, 'v') || '.0.0', '.')[1:3]::INT[] AS used
    FROM {CURRENT_USAGES} WHERE regexp_full_match(versao_biblioteca, 'v?[0-9]{{1,9}}([.][0-9]{{1,9}}){{0,2}}')
)
SELECT document_name, package_name, used_version, array_to_string(newest, '.') AS newest_version,
       CASE WHEN used[1] < newest[1] THEN 'major' WHEN used[2] < newest[2] THEN 'minor' ELSE 'patch' END AS gap
FROM (SELECT *, max(used) OVER (PARTITION BY package_name) AS newest FROM comparable)
WHERE used < newest
"""

DEPENDENCY_CHANGES = f"""
WITH steps AS (
    SELECT export_id, name AS document_name,
           lag(export_id) OVER (PARTITION BY name ORDER BY created_at, export_id) AS previous_export_id
    FROM (SELECT DISTINCT export_id, name, created_at FROM sbom_documents WHERE name IS NOT NULL)
    QUALIFY previous_export_id IS NOT NULL
),
contents AS (
    SELECT export_id AS id, package_name, list_sort(list(DISTINCT coalesce('v' || versao_biblioteca, ''))) AS versions
    FROM {USAGES} GROUP BY ALL
),
earlier AS (SELECT steps.*, package_name, versions AS was FROM steps JOIN contents ON id = previous_export_id),
later AS (SELECT steps.*, package_name, versions AS now FROM steps JOIN contents ON id = export_id)
SELECT export_id, package_name, document_name, previous_export_id,
       CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'version' END AS change
FROM earlier FULL JOIN later USING (export_id, package_name, document_name, previous_export_id)
WHERE was IS DISTINCT FROM now
"""

PACKAGE_PAIRS = f"""
WITH {_PACKAGE_SETS},
counted AS (SELECT *, count(*) OVER (PARTITION BY package_name) AS users FROM sets),
total AS (SELECT count(DISTINCT document_name) FROM sets)
SELECT a.package_name AS package_a, b.package_name AS package_b, count(*) AS documents,
       count(*) * (FROM total) / (a.users * b.users) AS lift
FROM counted a JOIN counted b ON a.document_name = b.document_name AND a.package_name < b.package_name
WHERE least(a.users, b.users) * 200 >= (FROM total)
GROUP BY a.package_name, b.package_name, a.users, b.users
HAVING count(*) >= 2 AND count(*) * 200 >= (FROM total)
"""

SIMILAR_REPOSITORIES = f"""
WITH {_PACKAGE_SETS},
sized AS (SELECT *, count(*) OVER (PARTITION BY document_name) AS size FROM sets)
SELECT a.document_name AS document_a, b.document_name AS document_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.package_name = b.package_name AND a.document_name < b.document_name
GROUP BY a.document_name, b.document_name, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""

ADVISORY_EXPOSURE = r"""
WITH advisories(advisory, package, introduced, fixed) AS (VALUES
    ('A1', 'webpkg:juloteka-bivi', [5, 9, 0], [6, 5, 12]),
    ('A2', 'pyshelf:gadobo-bivega', [0, 9, 0], [1, 2, 12]),
    ('A3', 'webpkg:hukemogahuvi-cli', [0, 0, 0], [5, 10, 0])
),
listed AS (
    SELECT *, list_transform(
        list_filter(packages, lambda entry: entry.name = package),
        lambda entry: CASE WHEN regexp_full_match(entry.versionInfo, 'v?\d{1,9}(\.\d{1,9}){0,2}')
                           THEN string_split(ltrim(entry.versionInfo, 'v') || '.0.0', '.')[:3]::INT[] END
    ) AS versions
    FROM sbom_documents, advisories WHERE name IS NOT NULL
),
judged AS (
    SELECT advisory, name AS document_name, created_at,
           dense_rank() OVER (PARTITION BY advisory, name ORDER BY created_at, export_id) AS place,
           CASE WHEN len(list_filter(versions, lambda v: v >= introduced AND v < fixed)) > 0 THEN 'affected'
                WHEN len(list_filter(versions, lambda v: v IS NULL)) > 0 THEN 'unknown'
                ELSE 'clear' END AS state
    FROM listed
)
SELECT advisory, document_name, arg_max(state, place) AS status,
       min(created_at) FILTER (state = 'affected') AS first_affected,
       min(created_at) FILTER (state = 'clear' AND place > last_affected) AS cleared_at
FROM (
    SELECT *, max(place) FILTER (state = 'affected') OVER (PARTITION BY advisory, document_name) AS last_affected
    FROM judged
)
GROUP BY advisory, document_name HAVING bool_or(state <> 'clear')
"""

INHOUSE_DEPENDENCY_CLOSURE = f"""
WITH RECURSIVE {_GRAPH}, {_TRANSITIVE_CLOSURE}
SELECT source AS repository, target AS depends_on, hops FROM reach WHERE source <> target
"""

INHERITED_LICENSE_RISK = f"""
WITH RECURSIVE {_GRAPH}, {_TRANSITIVE_CLOSURE},
tainted AS (
    SELECT repository FROM (SELECT repository, entry.licenseConcluded AS licenca_biblioteca FROM entries)
    JOIN {_DENY_LIST} ON {_HAS_DENIED_LICENSE}
)
SELECT source AS repository, hops, target AS nearest_source
FROM (FROM reach UNION ALL SELECT repository, repository, 0 FROM repositories)
WHERE target IN (FROM tainted)
QUALIFY row_number() OVER (PARTITION BY source ORDER BY hops, target) = 1
"""

REPOSITORY_COMPONENTS = f"""
WITH RECURSIVE {_GRAPH},
links AS (FROM edges UNION SELECT target, source FROM edges),
linked AS (
    SELECT repository, repository AS other FROM repositories
    UNION
    SELECT repository, target FROM linked JOIN links ON source = other
)
SELECT repository, min(other) AS component, count(*) AS component_size FROM linked GROUP BY repository
"""

REPOSITORY_UPGRADE_ORDER = f"""
WITH RECURSIVE {_GRAPH}, {_TRANSITIVE_CLOSURE},
stuck AS (SELECT source FROM reach WHERE target IN (SELECT source FROM reach WHERE source = target)),
chains AS (
    SELECT repository, 0 AS steps FROM repositories WHERE repository NOT IN (SELECT source FROM edges)
    UNION
    SELECT source, steps + 1 FROM chains JOIN edges ON target = repository WHERE source NOT IN (FROM stuck)
)
SELECT repository, max(steps) AS wave, repository IN (FROM stuck) AS blocked
FROM repositories LEFT JOIN chains USING (repository) GROUP BY repository
"""

REPOSITORY_CRITICALITY = f"""
WITH RECURSIVE {_GRAPH},
total AS (SELECT count(*) FROM repositories),
shares AS (SELECT *, 1 / count(*) OVER (PARTITION BY source) AS share FROM edges),
scores AS (
    SELECT 0 AS iteration, repository, 1 / (FROM total) AS score FROM repositories
    UNION ALL
    SELECT iteration + 1, repository,
           0.15 / (FROM total) + 0.85 * (coalesce(received, 0) + dangling / (FROM total))
    FROM (
        SELECT *, sum(if(repository IN (SELECT source FROM edges), 0, score)) OVER () AS dangling FROM scores
    )
    LEFT JOIN (
        SELECT target, sum(score * share) AS received FROM scores JOIN shares ON source = repository GROUP BY target
    ) ON target = repository
    WHERE iteration < 20
)
SELECT repository, (SELECT count(*) FROM edges WHERE target = repository) AS dependents, score
FROM scores WHERE iteration = 20
"""
