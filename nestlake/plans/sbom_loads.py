"""Load SBOM files and exports into the catalog."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, last_day, lit, to_date

from nestlake.functions.times import format_month
from nestlake.operators.joins import lookup
from nestlake.operators.merge import split_batches
from nestlake.operators.relational import get_max_id, union_all
from nestlake.sbom import dependencies, stage, star
from nestlake.sbom.jobs import StageJob
from nestlake.sbom.star import DIMENSIONS, FACT_TABLE, LIBRARY, LOAD_DAY, PARTITION_KEYS
from nestlake.sbom.upkeep import get_table_sizes
from nestlake.sbom.usages import USAGE_FIELDS, flatten_usages
from nestlake.scratch import checkpoint
from nestlake.session import run_concurrently
from nestlake.sources.files import read_folder
from nestlake.sources.snapshot import (
    create_copied_catalog,
    empty_catalog,
    create_linked_catalog,
    read_table,
    spread,
    unpack_files,
)

RUN_MONTH = "202507"
RUN_DAY = "20250701"


def sbom_stage_flatten(spark: SparkSession, snapshot: str) -> DataFrame:
    """Flatten staged files to one row per usage: repository, manager, library, version, license and run month."""
    return stage.flatten_stage(spark, _unpack_stage_files(spark, snapshot), RUN_MONTH)


def sbom_folder_inventory(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the distinct usages in files matching ``data/*.json``."""
    files = read_folder(spark, _unpack_stage_files(spark, snapshot), "data/*.json")
    return stage.inventory([stage.parse_documents(files)])


def sbom_combined_inventory(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the distinct usages across both SBOM sources: raw files and typed exports."""
    parsed_documents = stage.parse_documents(
        spread(read_table(spark, snapshot, "sbom_files"))
    )
    return stage.inventory(
        [parsed_documents, read_table(spark, snapshot, "sbom_documents")]
    )


def sbom_file_validation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Validate staged files, quarantine invalid ones, and return each file's status and counts."""
    return _create_stage_job(
        "sbom_file_validation", spark, snapshot, tables=[]
    ).validate()


def sbom_repeated_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find staged files that duplicate an earlier file's content and would be loaded twice."""
    return stage.find_duplicate_files(read_table(spark, snapshot, "sbom_files"))


def sbom_dimension_domains(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the distinct exported repositories, managers, libraries and licenses, flagging those a load would add."""
    catalog = create_linked_catalog(
        spark, snapshot, [dimension.table for dimension in DIMENSIONS]
    )
    return star.preview_dimension_load(
        catalog, flatten_usages(read_table(spark, snapshot, "sbom_documents"))
    )


def sbom_library_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Append new libraries from staged files with the next surrogate keys, and return the library dimension."""
    job = _create_stage_job("sbom_library_load", spark, snapshot, [LIBRARY.table])
    job.load_libraries()
    return job.catalog.read(LIBRARY.table)


def sbom_dimensions_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load all four dimensions from staged files and return their members, flagging new ones."""
    job = _create_stage_job(
        "sbom_dimensions_load",
        spark,
        snapshot,
        [dimension.table for dimension in DIMENSIONS],
    )
    previous_max_ids = job.load_dimensions()
    return union_all(
        job.catalog.read(dimension.table).select(
            lit(dimension.table).alias("table_name"),
            col(dimension.id_column).alias("member_id"),
            col(dimension.name_column).alias("member_name"),
            (col(dimension.id_column) > previous_max_id).alias("is_new"),
        )
        for dimension, previous_max_id in previous_max_ids.items()
    )


def sbom_star_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load dimensions and facts from the staged files, and return the run day's partition of the fact table."""
    job = _create_stage_job("sbom_star_load", spark, snapshot, PARTITION_KEYS)
    job.load_star(RUN_DAY)
    return job.catalog.read(FACT_TABLE).filter(col(LOAD_DAY) == RUN_DAY)


def star_load_restart(spark: SparkSession, snapshot: str) -> DataFrame:
    """Simulate restarting a load interrupted after two dimensions, and return table row counts before and after."""
    catalog = create_copied_catalog(spark, snapshot, PARTITION_KEYS)
    counts_before = checkpoint(get_table_sizes(catalog)).select(
        "table_name", col("rows").alias("rows_before")
    )
    exports = read_table(spark, snapshot, "sbom_documents", "export_id", *USAGE_FIELDS)
    star.load_dimensions(
        catalog, flatten_usages(exports, fields=()), [star.REPOSITORY, star.MANAGER]
    )
    star.load_star_once(
        catalog, flatten_usages(exports.dropDuplicates(["export_id"])), RUN_DAY
    )
    return counts_before.join(
        get_table_sizes(catalog).withColumnRenamed("rows", "rows_after"), "table_name"
    )


def library_first_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the library dimension after an initial load, with consecutive ids starting at 1."""
    catalog = empty_catalog(spark)
    star.load_dimension(
        catalog,
        LIBRARY,
        flatten_usages(read_table(spark, snapshot, "sbom_documents"), fields=()),
    )
    return catalog.read(LIBRARY.table)


def library_monthly_backfill(spark: SparkSession, snapshot: str) -> DataFrame:
    """Backfill the library dimension by arrival month and return the new libraries with their load month."""
    catalog = create_copied_catalog(spark, snapshot, {LIBRARY.table: None})
    previous_max_id = get_max_id(catalog.read(LIBRARY.table), LIBRARY.id_column)
    exports = read_table(spark, snapshot, "sbom_documents").withColumn(
        "month", last_day(to_date("landed_at"))
    )
    first_seen = star.backfill_dimension(
        catalog, LIBRARY, flatten_usages(exports, "month", fields=()), "month"
    )
    appended = catalog.read(LIBRARY.table).filter(
        col(LIBRARY.id_column) > previous_max_id
    )
    return (
        lookup(appended, first_seen, [LIBRARY.name_column])
        .withColumn("anomes", format_month("month"))
        .drop("month")
    )


def usage_partitioned_append(spark: SparkSession, snapshot: str) -> DataFrame:
    """Append flattened usages to a partitioned table in monthly batches, then aggregate by month and manager."""
    catalog = empty_catalog(spark)
    table = "sbom_usage"
    exports = read_table(spark, snapshot, "sbom_documents", "landed_at", *USAGE_FIELDS)
    exports = exports.withColumn("anomes", format_month("landed_at"))
    catalog.declare(table, flatten_usages(exports, "anomes").schema, "anomes")
    for batch in split_batches(exports, col("anomes")).values():
        catalog.append(table, flatten_usages(batch, "anomes"), "anomes")
    return (
        catalog.read(table)
        .groupBy("anomes", "gerenciador_biblioteca")
        .agg(
            count("*").alias("usages"),
            count_distinct("nome_repositorio").alias("repositories"),
            count_distinct("nome_biblioteca").alias("libraries"),
        )
    )


def current_inventory_upsert(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert monthly export batches in arrival order and return each document's current dependencies."""
    catalog = empty_catalog(spark)
    exports = read_table(
        spark,
        snapshot,
        "sbom_documents",
        "export_id",
        "created_at",
        "landed_at",
        *USAGE_FIELDS,
    )
    for batch in split_batches(exports, format_month("landed_at")).values() or [
        exports
    ]:
        dependencies.merge_inventory(catalog, batch)
    return dependencies.read_inventory(catalog)


def _unpack_stage_files(spark: SparkSession, snapshot: str) -> str:
    return unpack_files(read_table(spark, snapshot, "sbom_files"))


def _create_stage_job(
    name: str, spark: SparkSession, snapshot: str, tables: Iterable[str]
) -> StageJob:
    """Create a job that loads the snapshot's files into copies of the given snapshot tables."""
    stage_folder, catalog = run_concurrently(
        spark,
        lambda: _unpack_stage_files(spark, snapshot),
        lambda: create_copied_catalog(
            spark, snapshot, {table: PARTITION_KEYS[table] for table in tables}
        ),
    )
    return StageJob(spark, name, stage_folder, catalog.folder, catalog.database)
