"""Historical reports on the fact table, where each partition is a snapshot of repository dependencies on a load day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    inline,
    row_number,
    sort_array,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    transform,
)

from nestlake.operators.joins import lookup
from nestlake.sbom.star import LOAD_DAY
from nestlake.sources.catalog import partition_value

# A theta sketch of 2^13 entries is exact up to that many repositories, with a standard error of 1.1% beyond.
_SKETCH_LG_K = 13


def rank_top_libraries(
    facts: DataFrame, libraries: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return the ``top_k`` libraries per package manager, ranked by distinct repository count."""
    usage_counts = (
        facts.dropna(subset=["repositorio_id", "gerenciador_id", "biblioteca_id"])
        .groupBy("gerenciador_id", "biblioteca_id")
        .agg(
            count_distinct("repositorio_id").alias("repositories"),
            count_distinct("versao_biblioteca").alias("versions"),
        )
    )
    # Spark applies the rank limit in each task before the shuffle, so large package managers don't cause skew.
    rank_window = Window.partitionBy("gerenciador_id").orderBy(
        desc("repositories"), "biblioteca_id"
    )
    top_libraries = usage_counts.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_k)
    return top_libraries.join(libraries, "biblioteca_id", "left").select(
        "gerenciador_id",
        "place",
        "biblioteca_id",
        "nome_biblioteca",
        "repositories",
        "versions",
    )


def compute_usage_periods(facts: DataFrame) -> DataFrame:
    """Return each repository's intervals of consecutive load days using a library version (gaps and islands).

    Days are collected into arrays whose size is bounded by the number of load days, regardless of row count.
    """
    facts = facts.filter(col("repositorio_id").isNotNull())
    keys = ["repositorio_id", "biblioteca_id", "versao_biblioteca"]
    days = sort_array(collect_set(LOAD_DAY))
    load_days = (
        facts.select("repositorio_id", LOAD_DAY)
        .distinct()
        .groupBy("repositorio_id")
        .agg(days.alias("days"))
    )
    usage_days = (
        facts.filter(col("biblioteca_id").isNotNull())
        .groupBy(*keys)
        .agg(days.alias("seen"))
    )
    day_positions = transform(
        "seen", lambda day: array_position("days", day).cast("int") - 1
    )

    def find_boundaries(offset: int) -> Column:
        return F.filter(
            "places",
            lambda position, i: ~get("places", i + offset).eqNullSafe(
                position + offset
            ),
        )

    intervals = arrays_zip(
        find_boundaries(-1).alias("first"), find_boundaries(1).alias("last")
    )
    return (
        lookup(usage_days, load_days, ["repositorio_id"])
        .withColumn("places", day_positions)
        .select(*keys, "days", inline(intervals))
        .select(
            *keys,
            get("days", col("first")).alias("valid_from"),
            get("days", col("last") + 1).alias("valid_to"),
            (col("last") - col("first") + 1).cast("bigint").alias("loads"),
        )
    )


def compute_adoption_trend(facts: DataFrame) -> DataFrame:
    """Count active repositories, first-time adopters and cumulative adopters per library and month."""
    # In both windows, each partition has at most one row per month.
    first_use_window = Window.partitionBy("biblioteca_id", "repositorio_id").orderBy(
        "anomes"
    )
    cumulative_window = Window.partitionBy("biblioteca_id").orderBy("anomes")
    monthly = (
        _select_monthly_usages(facts)
        .distinct()
        .withColumn("is_first", row_number().over(first_use_window) == 1)
        .groupBy("biblioteca_id", "anomes")
        .agg(count("*").alias("repositories"), count_if("is_first").alias("adopters"))
    )
    return monthly.withColumn(
        "adopters_to_date", F.sum("adopters").over(cumulative_window)
    )


def build_reach_sketches(facts: DataFrame) -> DataFrame:
    """Compute the fact row count and a mergeable theta sketch of repository IDs per library and month."""
    return (
        _select_monthly_usages(facts)
        .groupBy("biblioteca_id", "anomes")
        .agg(
            count("*").alias("fact_rows"),
            theta_sketch_agg("repositorio_id", _SKETCH_LG_K).alias("sketch"),
        )
    )


def estimate_monthly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct repository count per library and month."""
    estimate = theta_sketch_estimate("sketch").alias("repositories")
    return sketches.select(
        "biblioteca_id", partition_value("anomes"), "fact_rows", estimate
    )


def estimate_reach_between(
    sketches: DataFrame, start_month: str | None = None, end_month: str | None = None
) -> DataFrame:
    """Estimate the distinct repository count per library over an inclusive month range (all months by default)."""
    if start_month:
        sketches = sketches.filter(col("anomes") >= start_month)
    if end_month:
        sketches = sketches.filter(col("anomes") <= end_month)
    estimate = theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_LG_K)).alias(
        "repositories"
    )
    return sketches.groupBy("biblioteca_id").agg(
        F.sum("fact_rows").alias("fact_rows"), estimate
    )


def _select_monthly_usages(facts: DataFrame) -> DataFrame:
    usages = facts.dropna(subset=["repositorio_id", "biblioteca_id"])
    return usages.select(
        "repositorio_id", "biblioteca_id", substring(LOAD_DAY, 1, 6).alias("anomes")
    )
