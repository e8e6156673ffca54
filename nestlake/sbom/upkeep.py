"""Audit and maintenance operations for the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    inline,
    lit,
    struct,
    unix_date,
)
from pyspark.sql.types import IntegralType, StructField

from nestlake.functions.names import quote_identifier
from nestlake.functions.text import dedup_key
from nestlake.functions.times import parse_day
from nestlake.operators.joins import lookup
from nestlake.operators.relational import select_distinct_values, union_all
from nestlake.sbom.licenses import is_license_missing
from nestlake.sbom.star import (
    DIMENSIONS,
    FACT_DIMENSIONS,
    FACT_TABLE,
    LIBRARY,
    LICENSE,
    LOAD_DAY,
    MANAGER,
    Dimension,
    load_dimension,
)
from nestlake.scratch import checkpoint, materialize
from nestlake.session import map_concurrently
from nestlake.sources.catalog import Catalog, in_partition


def audit_columns(catalog: Catalog) -> DataFrame:
    """Profile every column of every table: data type, row count, null count, distinct count and maximum id."""

    def build_column_stats(table: str, field: StructField) -> Column:
        column = col(quote_identifier(field.name))
        is_id = field.name.endswith("_id") and isinstance(field.dataType, IntegralType)
        return struct(
            lit(table).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            count_if(column.isNull()).alias("null_count"),
            count_distinct(column).alias("distinct_count"),
            (coalesce(F.max(column), lit(0)) if is_id else lit(None))
            .cast("bigint")
            .alias("max_id"),
        )

    def profile_table(table: str) -> DataFrame:
        df = catalog.read(table)
        column_stats = array(*[build_column_stats(table, field) for field in df.schema])
        return df.agg(column_stats.alias("columns")).select(inline("columns"))

    return union_all(profile_table(table) for table in catalog.tables())


def get_table_sizes(catalog: Catalog) -> DataFrame:
    """Return the row count (``rows``) of each star schema table and the ``max_id`` of each dimension."""
    max_ids = {d.table: coalesce(F.max(d.id_column), lit(0)) for d in DIMENSIONS} | {
        FACT_TABLE: lit(None)
    }
    return union_all(
        catalog.read(table).agg(
            lit(table).alias("table_name"),
            count("*").alias("rows"),
            max_id.cast("bigint").alias("max_id"),
        )
        for table, max_id in max_ids.items()
    )


def find_orphan_ids(catalog: Catalog) -> DataFrame:
    """Return fact foreign keys that are null or missing from their dimension, with row counts and load day ranges."""
    id_columns = [dimension.id_column for dimension in FACT_DIMENSIONS]
    join_keys = ["column_name", "missing_id"]
    foreign_keys = catalog.read(FACT_TABLE).unpivot(LOAD_DAY, id_columns, *join_keys)
    dimension_ids = union_all(
        catalog.read(d.table).unpivot([], d.id_column, *join_keys)
        for d in FACT_DIMENSIONS
    )
    daily_orphans = (
        foreign_keys.groupBy(*join_keys, LOAD_DAY)
        .count()
        .join(dimension_ids, join_keys, "left_anti")
    )
    return daily_orphans.groupBy(*join_keys).agg(
        F.sum("count").alias("fact_rows"),
        F.min(LOAD_DAY).alias("first_day"),
        F.max(LOAD_DAY).alias("last_day"),
    )


def find_unused_members(catalog: Catalog) -> DataFrame:
    """Return the repositories, managers and libraries that no fact references."""
    facts = catalog.read(FACT_TABLE)
    unused_members = [
        catalog.read(dimension.table)
        .join(
            select_distinct_values(facts, dimension.id_column),
            dimension.id_column,
            "left_anti",
        )
        .select(lit(dimension.table), dimension.id_column, dimension.name_column)
        .toDF("table_name", "member_id", "member_name")
        for dimension in FACT_DIMENSIONS
    ]
    return union_all(unused_members)


def build_load_calendar(facts: DataFrame) -> DataFrame:
    """Return daily row and repository counts from the first load to the last, with zeros for days without a load."""
    daily_counts = checkpoint(
        facts.groupBy(LOAD_DAY)
        .agg(
            count("*").alias("fact_rows"),
            count_distinct("repositorio_id").alias("repositories"),
        )
        .select(parse_day(LOAD_DAY).alias("load_day"), "fact_rows", "repositories")
    )
    start, end = daily_counts.agg(
        F.min(unix_date("load_day")), F.max(unix_date("load_day"))
    ).first()
    date_spine = facts.sparkSession.range(
        0 if start is None else end - start + 1
    ).select(
        date_from_unix_date(col("id").cast("int") + (start or 0)).alias("load_day"),
        col("id").alias("day_index"),
    )
    return date_spine.join(daily_counts, "load_day", "left").fillna(0)


def compact_facts(catalog: Catalog) -> None:
    """Deduplicate and compact every partition of the fact table.

    Each day runs as a separate job, so a single shuffle both removes duplicates and keeps the file count low.
    """
    facts = catalog.read(FACT_TABLE)

    def compact_partition(day: str) -> str:
        return catalog.write_version(
            FACT_TABLE,
            facts.filter(in_partition(LOAD_DAY, day)).drop(LOAD_DAY).distinct(),
        )

    days = catalog.partitions(FACT_TABLE)
    catalog.publish_partitions(
        FACT_TABLE,
        LOAD_DAY,
        dict(zip(days, map_concurrently(catalog.spark, compact_partition, days))),
    )


def merge_duplicates(catalog: Catalog, dimension: Dimension) -> DataFrame:
    """Deduplicate a dimension, keeping the lowest id per name and remapping facts to it. Return the dropped ids.

    Facts are remapped before dimension rows are deleted, so no fact ever references a deleted id and an interrupted
    merge can be completed by rerunning it. Only partitions that contain a dropped id are rewritten.
    """
    id_column = dimension.id_column
    members = catalog.read(dimension.table)
    facts = catalog.read(FACT_TABLE)
    keyed_members = members.withColumn("_name", dedup_key(dimension.name_column))
    canonical_ids = keyed_members.groupBy("_name").agg(
        F.min(id_column).alias("kept_id")
    )
    duplicates = materialize(
        lookup(keyed_members, canonical_ids, ["_name"]).filter(
            col(id_column) != col("kept_id")
        )
    )
    remap_counts = checkpoint(
        facts.groupBy(id_column, LOAD_DAY)
        .count()
        .join(duplicates, id_column, "left_semi")
    )
    affected_days = [
        row[LOAD_DAY] for row in remap_counts.select(LOAD_DAY).distinct().collect()
    ]
    if affected_days:
        partition_filter = coalesce(
            col(LOAD_DAY).isin(affected_days), col(LOAD_DAY).isNull()
        )
        remapped_facts = facts.filter(partition_filter).join(
            duplicates.select(id_column, "kept_id"), id_column, "left"
        )
        remapped_facts = remapped_facts.withColumn(
            id_column, coalesce("kept_id", id_column)
        ).drop("kept_id")
        catalog.replace_partitions(
            FACT_TABLE, remapped_facts.hint("rebalance", LOAD_DAY), LOAD_DAY
        )
    if not duplicates.isEmpty():
        catalog.replace(
            dimension.table, members.join(duplicates, id_column, "left_anti")
        )
    remap_totals = remap_counts.groupBy(id_column).agg(
        F.sum("count").alias("facts_moved")
    )
    return duplicates.join(remap_totals, id_column, "left").select(
        col(id_column).alias("dropped_id"),
        "kept_id",
        dimension.name_column,
        coalesce("facts_moved", lit(0)).alias("facts_moved"),
    )


def backfill_licenses(catalog: Catalog, flat_usages: DataFrame) -> None:
    """Set each fact's license id to the most frequent license in the usages for its manager, library and version.

    Ties go to the first license in code point order, and facts with no declared license get null. New licenses are
    appended to the dimension first to preserve referential integrity. The backfill is idempotent.
    """
    version_col = "versao_biblioteca"
    license_col = LICENSE.usage_column
    join_keys = [MANAGER.id_column, LIBRARY.id_column, version_col]
    natural_keys = [MANAGER.usage_column, LIBRARY.usage_column, version_col]
    facts = catalog.read(FACT_TABLE).drop(LICENSE.id_column)
    license_counts = (
        flat_usages.filter(~is_license_missing(col(license_col)))
        .groupBy(*natural_keys, license_col)
        .count()
    )
    top_licenses = license_counts.groupBy(*natural_keys).agg(
        F.min(struct(-col("count"), license_col))[license_col].alias(license_col)
    )
    for dimension in (MANAGER, LIBRARY):
        members = catalog.read(dimension.table).withColumnRenamed(
            dimension.name_column, dimension.usage_column
        )
        top_licenses = top_licenses.join(members, dimension.usage_column)
    fact_licenses = materialize(
        lookup(
            top_licenses.select(*join_keys, license_col),
            facts.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )
    )
    load_dimension(catalog, LICENSE, fact_licenses)
    licenses = catalog.read(LICENSE.table).groupBy(
        col(LICENSE.name_column).alias(license_col)
    )
    id_lookup = lookup(
        fact_licenses,
        licenses.agg(F.min(LICENSE.id_column).alias(LICENSE.id_column)),
        [license_col],
    )
    enriched_facts = lookup(facts, id_lookup.drop(license_col), join_keys)
    catalog.replace_partitions(
        FACT_TABLE, enriched_facts.hint("rebalance", LOAD_DAY), LOAD_DAY
    )
