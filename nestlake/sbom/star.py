"""The open-source compliance star schema and its incremental load.

Every step is idempotent: only missing names are appended to a dimension, and a day's facts overwrite that day's
partition. A load interrupted at any point can be completed by rerunning it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, current_timestamp, lit
from pyspark.sql.types import LongType, StringType, StructType

from nestlake.functions.text import dedup_key
from nestlake.operators.joins import join_on_check_hash, lookup
from nestlake.operators.ordered import with_row_numbers
from nestlake.operators.relational import select_distinct_values, get_max_id, union_all
from nestlake.scratch import checkpoint, materialize
from nestlake.session import map_concurrently, run_concurrently
from nestlake.sources.catalog import Catalog
from nestlake.sources.literals import create_literal_df


@dataclass(frozen=True)
class Dimension:
    """A dimension table of names with surrogate keys, and its source column in the flattened usages."""

    table: str
    id_column: str
    name_column: str
    usage_column: str

    @property
    def schema(self) -> StructType:
        """The schema used to create the table if it doesn't exist."""
        return (
            StructType()
            .add(self.id_column, LongType())
            .add(self.name_column, StringType())
        )


# Table and column names in the catalog.
REPOSITORY = Dimension(
    "tbl_repositorio", "repositorio_id", "nome_repositorio", "nome_repositorio"
)
MANAGER = Dimension(
    "tbl_gerenciador_biblioteca",
    "gerenciador_id",
    "nome_gerenciador_biblioteca",
    "gerenciador_biblioteca",
)
LIBRARY = Dimension(
    "tbl_biblioteca", "biblioteca_id", "nome_biblioteca", "nome_biblioteca"
)
LICENSE = Dimension("tbl_licenca", "licenca_id", "nome_licenca", "licenca_biblioteca")
FACT_TABLE = "tbl_conformidade_open_source"
LOAD_DAY = "anomesdia"

FACT_DIMENSIONS = (REPOSITORY, MANAGER, LIBRARY)
DIMENSIONS = (*FACT_DIMENSIONS, LICENSE)
PARTITION_KEYS = {
    **{dimension.table: None for dimension in DIMENSIONS},
    FACT_TABLE: LOAD_DAY,
}

RUN_LOG_TABLE = "finished_loads"

# Facts joined to their dimension names, using the views registered by Catalog.sql.
NAMED_FACTS_VIEW = """
SELECT anomesdia, nome_repositorio, nome_gerenciador_biblioteca, nome_biblioteca, versao_biblioteca
FROM vw_tbl_conformidade_open_source
LEFT JOIN vw_tbl_repositorio USING (repositorio_id)
LEFT JOIN vw_tbl_gerenciador_biblioteca USING (gerenciador_id)
LEFT JOIN vw_tbl_biblioteca USING (biblioteca_id)
"""


def preview_dimension_load(catalog: Catalog, flat_usages: DataFrame) -> DataFrame:
    """Dry-run the load: return each dimension's distinct incoming names, their usage counts and an ``is_new`` flag."""
    key_cols = ["table_name", "member_name"]
    names = flat_usages.select(
        *[col(d.usage_column).alias(d.table) for d in DIMENSIONS]
    )
    usage_counts = (
        names.unpivot([], names.columns, *key_cols)
        .groupBy(*key_cols)
        .agg(count("*").alias("usages"))
    )
    existing_members = union_all(
        catalog.read(d.table).select(
            lit(d.table).alias("table_name"), dedup_key(d.name_column).alias("_name")
        )
        for d in DIMENSIONS
    )
    member_lookup = existing_members.distinct().withColumn("is_new", lit(False))
    joined = lookup(
        usage_counts.withColumn("_name", dedup_key("member_name")),
        member_lookup,
        existing_members.columns,
    )
    return joined.drop("_name").fillna({"is_new": True})


def load_dimension(
    catalog: Catalog, dimension: Dimension, flat_usages: DataFrame
) -> int:
    """Append new names to the dimension and return its maximum id before the load.

    New names get sequential ids in code point order, nulls first. Null and empty names are treated as equal.
    """
    catalog.declare(dimension.table, dimension.schema)
    existing_members = catalog.read(dimension.table)
    names = select_distinct_values(flat_usages, dimension.usage_column).toDF(
        dimension.name_column
    )
    new_names = join_on_check_hash(names, existing_members, [dimension.name_column])
    max_id, new_members = run_concurrently(
        catalog.spark,
        lambda: get_max_id(existing_members, dimension.id_column),
        lambda: with_row_numbers(
            new_names, [dimension.name_column], dimension.id_column
        ),
    )
    if not new_members.isEmpty():
        catalog.append(
            dimension.table,
            new_members.withColumn(
                dimension.id_column, col(dimension.id_column) + max_id
            ),
        )
    return max_id


def load_dimensions(
    catalog: Catalog,
    flat_usages: DataFrame,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> dict[Dimension, int]:
    """Run :func:`load_dimension` for several dimensions in a single pass over the usages."""
    columns = [dimension.usage_column for dimension in dimensions]
    names = checkpoint(
        flat_usages.unpivot([], columns, "usage_column", "name").distinct()
    )

    def load(dimension: Dimension) -> int:
        member_names = names.filter(col("usage_column") == dimension.usage_column)
        return load_dimension(
            catalog,
            dimension,
            member_names.select(col("name").alias(dimension.usage_column)),
        )

    return dict(zip(dimensions, map_concurrently(catalog.spark, load, dimensions)))


def backfill_dimension(
    catalog: Catalog, dimension: Dimension, flat_usages: DataFrame, period_col: str
) -> DataFrame:
    """Run one load per value of ``period_col``, oldest first, and return each name with its earliest period.

    The input is read once. Reloading a period is a no-op, so an interrupted backfill can be resumed.
    """
    first_seen = checkpoint(
        flat_usages.groupBy(dimension.usage_column).agg(
            F.min(period_col).alias(period_col)
        )
    )
    for period in sorted(first_seen.agg(collect_set(period_col)).first()[0]):
        load_dimension(catalog, dimension, first_seen.filter(col(period_col) == period))
    return first_seen


def fact_rows(catalog: Catalog, flat_usages: DataFrame) -> DataFrame:
    """Build one fact row per usage, with its version and the lowest matching id from each fact dimension."""
    facts = flat_usages
    for dimension in FACT_DIMENSIONS:
        members_by_name = catalog.read(dimension.table).groupBy(
            dedup_key(dimension.name_column).alias("_name")
        )
        id_lookup = members_by_name.agg(
            F.min(dimension.id_column).alias(dimension.id_column)
        )
        facts = lookup(
            facts.withColumn("_name", dedup_key(dimension.usage_column)),
            id_lookup,
            ["_name"],
        )
    return facts.select(
        *[dimension.id_column for dimension in FACT_DIMENSIONS], "versao_biblioteca"
    )


def load_star(catalog: Catalog, flat_usages: DataFrame, run_day: str) -> None:
    """Load all dimensions, then overwrite the fact partition for ``run_day`` (``yyyyMMdd``) with the usages."""
    if datetime.strptime(run_day, "%Y%m%d").strftime("%Y%m%d") != run_day:
        raise ValueError(f"the run day must be written as yyyyMMdd, not {run_day!r}")
    # Materialize so that dimensions and facts see the same rows. Rereading them is also cheaper than reparsing.
    flat_usages = materialize(flat_usages)
    load_dimensions(catalog, flat_usages)
    facts = fact_rows(catalog, flat_usages).withColumn(LOAD_DAY, lit(run_day))
    catalog.replace_partitions(FACT_TABLE, facts, LOAD_DAY, [run_day])


def load_star_once(catalog: Catalog, flat_usages: DataFrame, run_day: str) -> bool:
    """Run :func:`load_star` unless the day is in the run log, and return whether it ran. The log is written last."""
    if (
        catalog.has(RUN_LOG_TABLE)
        and not catalog.read(RUN_LOG_TABLE).filter(col(LOAD_DAY) == run_day).isEmpty()
    ):
        return False
    load_star(catalog, flat_usages, run_day)
    log_entry = create_literal_df(catalog.spark, [(run_day,)], f"{LOAD_DAY} string")
    catalog.append(
        RUN_LOG_TABLE, log_entry.withColumn("finished_at", current_timestamp())
    )
    return True


def find_unloaded_usages(catalog: Catalog, flat_usages: DataFrame) -> DataFrame:
    """Return the distinct (repository, manager, library, version) combinations whose check hash matches no fact."""
    join_keys = [
        *[dimension.usage_column for dimension in FACT_DIMENSIONS],
        "versao_biblioteca",
    ]
    facts = catalog.read(FACT_TABLE).drop(LOAD_DAY).distinct()
    for dimension in FACT_DIMENSIONS:
        members = catalog.read(dimension.table).withColumnRenamed(
            dimension.name_column, dimension.usage_column
        )
        facts = facts.join(members, dimension.id_column, "left")
    return join_on_check_hash(
        flat_usages.select(*join_keys).distinct(), facts, join_keys
    )
