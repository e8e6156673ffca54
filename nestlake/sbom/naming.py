"""Data quality checks on exported names before they are loaded into dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from nestlake.functions.text import dedup_hash
from nestlake.operators.relational import select_distinct_values
from nestlake.operators.similarity import find_names_within_one_edit
from nestlake.sbom.usages import (
    VERSION,
    flatten_usages,
    extract_library,
    extract_repository,
    usages,
)
from nestlake.scratch import checkpoint


def find_short_name_collisions(documents: DataFrame) -> DataFrame:
    """Find short repository and library names that map to multiple full names."""
    names = usages(documents, fields=()).selectExpr(
        "document_name AS repository", "package_name AS library"
    )
    short_name = when(
        col("kind") == "repository", extract_repository("full_name")
    ).otherwise(extract_library("full_name"))
    return (
        names.unpivot([], names.columns, "kind", "full_name")
        .distinct()
        .groupBy("kind", short_name.alias("short_name"))
        .agg(
            count("*").alias("full_names"),
            F.min("full_name").alias("first_full_name"),
            F.max("full_name").alias("last_full_name"),
        )
        .filter(col("full_names") > 1)
    )


def count_check_hash_collisions(documents: DataFrame) -> DataFrame:
    """Return each distinct (manager, library, version) with its dedup hash and the number of tuples sharing it."""
    columns = ["gerenciador_biblioteca", "nome_biblioteca", "versao_biblioteca"]
    distinct_keys = (
        flatten_usages(documents, fields=[VERSION]).select(*columns).distinct()
    )
    # Only a few combinations of these columns concatenate to the same hash input, so window partitions stay small.
    return distinct_keys.withColumn("id_check", dedup_hash(*columns)).withColumn(
        "sharing", count("*").over(Window.partitionBy("id_check"))
    )


def find_similar_library_names(documents: DataFrame, libraries: DataFrame) -> DataFrame:
    """Match new library names to existing dimension names that differ by one edit or only by case."""

    def select_names(df: DataFrame, alias: str) -> DataFrame:
        return select_distinct_values(df, "nome_biblioteca").toDF(alias)

    known = select_names(libraries, "known_name").filter(col("known_name") != "")
    exported = checkpoint(
        select_names(flatten_usages(documents, fields=()), "new_name")
    ).filter(col("new_name") != "")
    return find_names_within_one_edit(
        exported.join(known.toDF("new_name"), "new_name", "left_anti"), known
    )
