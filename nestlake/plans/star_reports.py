"""Query, audit and repair the star schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from nestlake.operators.ordered import with_row_numbers
from nestlake.sbom import history, star, upkeep
from nestlake.sbom.recommendations import count_hits, recommend
from nestlake.sbom.stacks import cluster_stacks
from nestlake.sbom.star import (
    FACT_DIMENSIONS,
    FACT_TABLE,
    LIBRARY,
    LOAD_DAY,
    PARTITION_KEYS,
)
from nestlake.sbom.usages import USAGE_FIELDS, VERSION, flatten_usages
from nestlake.scratch import checkpoint
from nestlake.session import map_concurrently
from nestlake.sources.catalog import Catalog, partition_value
from nestlake.sources.snapshot import (
    create_copied_catalog,
    empty_catalog,
    create_linked_catalog,
    read_table,
)

log = logging.getLogger(__name__)


def star_sql_view(spark: SparkSession, snapshot: str) -> DataFrame:
    """Join each fact to its repository, manager and library names using Spark SQL."""
    return _create_star_catalog(spark, snapshot).sql(star.NAMED_FACTS_VIEW)


def fact_hash_delta(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find exported (repository, manager, library, version) combinations missing from the fact table."""
    exported_usages = flatten_usages(
        read_table(spark, snapshot, "sbom_documents"), fields=[VERSION]
    )
    return star.find_unloaded_usages(
        _create_star_catalog(spark, snapshot), exported_usages
    )


def fact_row_numbers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Assign consecutive row numbers to all facts, starting at 2 and ordered by load day, ids and version."""
    facts = _read_facts(spark, snapshot)
    # Duplicate facts can be numbered in any order. Adding the file row index distributes them across tasks.
    order = [
        LOAD_DAY,
        *[dimension.id_column for dimension in FACT_DIMENSIONS],
        "versao_biblioteca",
        "file_place",
    ]
    numbered = with_row_numbers(
        facts.withColumn("file_place", col("_metadata.row_index")),
        order,
        "row_id",
        offset=1,
    )
    return numbered.select("row_id", *facts.columns)


def fact_load_calendar(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return fact and repository counts for every calendar day from the first load to the last."""
    return upkeep.build_load_calendar(_read_facts(spark, snapshot))


def fact_orphan_ids(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find foreign keys in the fact table with no matching dimension row."""
    return upkeep.find_orphan_ids(_create_star_catalog(spark, snapshot))


def unused_dimension_members(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find repositories, managers and libraries that no fact references."""
    return upkeep.find_unused_members(_create_star_catalog(spark, snapshot))


def catalog_column_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Profile each column in the catalog: data type, row count, null count, distinct count and maximum id."""
    return upkeep.audit_columns(create_linked_catalog(spark, snapshot, PARTITION_KEYS))


def fact_compaction(spark: SparkSession, snapshot: str) -> DataFrame:
    """Deduplicate the stored fact table and return each load day's row count before and after."""
    catalog = create_copied_catalog(spark, snapshot, {FACT_TABLE: LOAD_DAY})

    def count_rows_by_day(count_column: str) -> DataFrame:
        return (
            catalog.read(FACT_TABLE)
            .groupBy(partition_value(LOAD_DAY))
            .agg(count("*").alias(count_column))
        )

    counts_before = checkpoint(count_rows_by_day("rows_before"))
    upkeep.compact_facts(catalog)
    return counts_before.join(count_rows_by_day("rows_after"), LOAD_DAY)


def library_duplicate_merge(spark: SparkSession, snapshot: str) -> DataFrame:
    """Merge libraries stored under multiple ids and return each dropped id with its count of remapped facts."""
    catalog = create_copied_catalog(
        spark, snapshot, {LIBRARY.table: None, FACT_TABLE: LOAD_DAY}
    )
    return upkeep.merge_duplicates(catalog, LIBRARY)


def fact_license_backfill(spark: SparkSession, snapshot: str) -> DataFrame:
    """Backfill license ids from the license exported for each library version, and return the fact table."""
    catalog = create_copied_catalog(spark, snapshot, PARTITION_KEYS)
    exports = read_table(spark, snapshot, "sbom_documents", "export_id", *USAGE_FIELDS)
    upkeep.backfill_licenses(
        catalog, flatten_usages(exports.dropDuplicates(["export_id"]))
    )
    return catalog.read(FACT_TABLE).withColumn(LOAD_DAY, partition_value(LOAD_DAY))


def top_libraries_by_manager(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the top ten libraries per package manager, ranked by repository count."""
    return history.rank_top_libraries(
        _read_facts(spark, snapshot), read_table(spark, snapshot, LIBRARY.table)
    )


def dependency_periods(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the date ranges during which each repository used each library version."""
    return history.compute_usage_periods(_read_facts(spark, snapshot))


def library_adoption_trend(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the repositories using and first adopting each library per month."""
    return history.compute_adoption_trend(_read_facts(spark, snapshot))


def approx_library_reach(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate each library's distinct repository count, per month and overall, from stored monthly sketches."""
    catalog = empty_catalog(spark)
    catalog.append(
        "library_reach",
        history.build_reach_sketches(_read_facts(spark, snapshot)),
        "anomes",
    )
    sketches = catalog.read("library_reach")
    monthly_reach = history.estimate_monthly_reach(sketches).withColumnRenamed(
        "anomes", "period"
    )
    return monthly_reach.unionByName(
        history.estimate_reach_between(sketches).withColumn("period", lit("all"))
    )


def library_recommendations(spark: SparkSession, snapshot: str) -> DataFrame:
    """Recommend ten libraries per repository using a model trained on loads before October 2024.

    Logs the hit count (recommendations adopted later) for both the model and a popularity baseline.
    """
    facts = _read_facts(spark, snapshot)
    is_train = col(LOAD_DAY) < "20241001"
    model_recs, baseline_recs = recommend(facts.filter(is_train), places=10)
    model_recs = checkpoint(model_recs)
    hits = map_concurrently(
        spark,
        lambda recs: count_hits(recs, facts.filter(~is_train)),
        [model_recs, baseline_recs],
    )
    log.info(
        "recommendations taken up later: %d of the model's, %d of the baseline's", *hits
    )
    return model_recs


def repository_stack_clusters(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group repositories into at most eight clusters by package manager mix, and store each cluster's mean profile."""
    clusters = cluster_stacks(_read_facts(spark, snapshot), clusters=8)
    empty_catalog(spark).append("stack_profiles", clusters.profiles)
    return clusters.members


def _read_facts(spark: SparkSession, snapshot: str) -> DataFrame:
    return read_table(spark, snapshot, FACT_TABLE)


def _create_star_catalog(spark: SparkSession, snapshot: str) -> Catalog:
    return create_linked_catalog(
        spark,
        snapshot,
        [FACT_TABLE, *[dimension.table for dimension in FACT_DIMENSIONS]],
    )
