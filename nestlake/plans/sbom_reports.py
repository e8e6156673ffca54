"""Reports over the SBOM exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nestlake.operators.joins import join_on_check_hash
from nestlake.operators.relational import select_distinct_values, preview, union_all
from nestlake.operators.sketches import find_frequent_values
from nestlake.sbom import advisories, anomalies, dependencies, licenses, naming
from nestlake.sbom.inhouse import RepositoryGraph, find_inherited_risk
from nestlake.sbom.star import LIBRARY
from nestlake.sbom.usages import EXPORT_ORDER, VERSION, flatten_usages, usages
from nestlake.scratch import materialize
from nestlake.sources.literals import create_literal_df
from nestlake.sources.snapshot import read_table

JOIN_TYPES = ("inner", "left", "right", "full", "left_semi", "left_anti")

# (advisory id, package, first affected version, first fixed version)
ADVISORIES = (
    ("A1", "webpkg:juloteka-bivi", "5.9.0", "6.5.12"),
    ("A2", "pyshelf:gadobo-bivega", "0.9.0", "1.2.12"),
    ("A3", "webpkg:hukemogahuvi-cli", "0.0.0", "5.10.0"),
)


def usage_preview(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return five flattened usages with the total usage count."""
    return preview(flatten_usages(_read_exports(spark, snapshot)), rows=5)


def usage_row_hash(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the check hash of each (manager, library, version) and count the distinct rows sharing it."""
    return naming.count_check_hash_collisions(_read_exports(spark, snapshot))


def name_split_collisions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find short-name collisions, where different repositories or packages map to one dimension member."""
    return naming.find_short_name_collisions(_read_exports(spark, snapshot))


def lookalike_libraries(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find new library names within edit distance 1 of an existing name, ignoring case."""
    return naming.find_similar_library_names(
        _read_exports(spark, snapshot), read_table(spark, snapshot, LIBRARY.table)
    )


def library_join_modes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Join exported libraries to the library dimension with each of six join types and union the results."""
    names = select_distinct_values(
        flatten_usages(_read_exports(spark, snapshot), fields=()), LIBRARY.usage_column
    )
    exported = materialize(
        names.select(lit(True).alias("has_left"), names[0].alias("exported_name"))
    )
    library_dim = read_table(spark, snapshot, LIBRARY.table)
    joins = {
        how: join_on_check_hash(
            exported, library_dim, ["exported_name"], [LIBRARY.name_column], how
        )
        for how in JOIN_TYPES
    }
    labelled = union_all(
        df.select(lit(how).alias("join_type"), "*") for how, df in joins.items()
    )
    return labelled.fillna({"has_left": False})


def license_policy_findings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find current dependencies whose license expression includes a denied license."""
    return licenses.find_policy_violations(_read_exports(spark, snapshot))


def license_coverage_rollup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the share of current dependencies with no stated license, by org and manager, with subtotals."""
    return licenses.compute_coverage_rollup(_read_exports(spark, snapshot))


def package_license_conflicts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find packages exported under more than one license."""
    return licenses.find_license_conflicts(_read_exports(spark, snapshot))


def outdated_dependencies(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find current dependencies that are older than the latest version in use across all documents."""
    return dependencies.find_outdated_dependencies(_read_exports(spark, snapshot))


def dependency_changes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the dependencies added, removed or changed between consecutive exports of each document."""
    return dependencies.changes(_read_exports(spark, snapshot))


def package_pairs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find package pairs that co-occur in at least 0.5% of documents."""
    return dependencies.find_frequent_package_pairs(
        _read_exports(spark, snapshot), min_share=0.005
    )


def similar_repositories(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find document pairs, such as forks and template copies, whose package sets have Jaccard similarity >= 0.8."""
    return dependencies.find_near_duplicates(
        _read_exports(spark, snapshot), threshold=0.8
    )


def approx_frequent_packages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find packages that account for at least 0.1% of all usages, with approximate counts."""
    frequent = find_frequent_values(
        usages(_read_exports(spark, snapshot), fields=()),
        "package_name",
        min_share=0.001,
    )
    return frequent.withColumnRenamed("estimate", "usages")


def unusual_export_detection(spark: SparkSession, snapshot: str) -> DataFrame:
    """Score each export against its document's earlier exports and flag anomalies with a reason."""
    return anomalies.score_exports(
        anomalies.extract_export_features(_read_exports(spark, snapshot))
    )


def advisory_exposure(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the documents ever exposed to each advisory, with first-affected and cleared timestamps."""
    fields = ("name", *EXPORT_ORDER, "packages.name", f"packages.{VERSION}")
    exports = read_table(spark, snapshot, "sbom_documents", *fields)
    return advisories.compute_exposure(
        exports, create_literal_df(spark, ADVISORIES, advisories.ADVISORY_SCHEMA)
    )


def inhouse_dependency_closure(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the transitive closure of repository dependencies through in-house packages."""
    return _build_repository_graph(spark, snapshot).closure()


def inherited_license_risk(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find repositories that inherit a denied license through in-house packages, with its nearest source."""
    return find_inherited_risk(_read_exports(spark, snapshot))


def repository_components(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the connected components of repositories linked by in-house packages."""
    return _build_repository_graph(spark, snapshot).components()


def repository_upgrade_order(spark: SparkSession, snapshot: str) -> DataFrame:
    """Assign repositories to upgrade waves in topological order, flagging those blocked by a dependency cycle."""
    return _build_repository_graph(spark, snapshot).upgrade_order()


def repository_criticality(spark: SparkSession, snapshot: str) -> DataFrame:
    """Score each repository's criticality by its PageRank in the dependency graph."""
    return _build_repository_graph(spark, snapshot).criticality()


def _read_exports(spark: SparkSession, snapshot: str) -> DataFrame:
    return read_table(spark, snapshot, "sbom_documents")


def _build_repository_graph(spark: SparkSession, snapshot: str) -> RepositoryGraph:
    return RepositoryGraph.from_documents(_read_exports(spark, snapshot))
