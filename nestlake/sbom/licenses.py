"""License compliance reports over SBOM exports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    lit,
    sort_array,
    split,
    trim,
    when,
)

from nestlake.functions.text import ascii_lower, split_part
from nestlake.sbom.usages import (
    LICENSE,
    VERSION,
    get_current_usages,
    extract_manager,
    usages,
)
from nestlake.sources.literals import create_literal_df

DEFAULT_DENY_LIST = ("Recip-2.0", "Recip-3.0", "NetRecip-3.0")

# SBOM placeholder for an unspecified license.
NO_ASSERTION = "NOASSERTION"


def is_license_missing(license_text: Column | str) -> Column:
    """Check whether a license is null, blank or ``NOASSERTION``."""
    return coalesce(trim(license_text), lit("")).isin("", NO_ASSERTION)


def with_denied_licenses(
    df: DataFrame, expression: Column | str, deny_list: Iterable[str]
) -> DataFrame:
    """Return one row per ``denied_license`` matching a whole token of ``expression``, ignoring ASCII case."""
    denied = create_literal_df(
        df.sparkSession, [(name,) for name in set(deny_list)], "denied_license string"
    )
    tokens = array_distinct(split(ascii_lower(expression), "[ ()]"))
    exploded = df.withColumn("_word", explode(tokens))
    return exploded.join(
        broadcast(denied), col("_word") == ascii_lower("denied_license")
    ).drop("_word")


def find_policy_violations(
    documents: DataFrame, deny_list: Iterable[str] = DEFAULT_DENY_LIST
) -> DataFrame:
    """Find current dependencies whose license expression contains a license on the deny list."""
    violations = with_denied_licenses(
        get_current_usages(documents, [LICENSE]), "licenca_biblioteca", deny_list
    )
    return violations.groupBy("document_name", "package_name", "denied_license").agg(
        count("*").alias("usages")
    )


def compute_coverage_rollup(documents: DataFrame) -> DataFrame:
    """Count current dependencies with missing licenses per org and package manager, per org, and overall."""
    per_document = (
        get_current_usages(documents, [LICENSE])
        .groupBy("document_name", extract_manager("package_name").alias("manager"))
        .agg(
            count("*").alias("usages"),
            count_if(is_license_missing("licenca_biblioteca")).alias("unstated"),
        )
        .withColumn("org", split_part("document_name", "/", 0))
    )
    level = (
        when(grouping("org") == 1, "all")
        .when(grouping("manager") == 1, "org")
        .otherwise("manager")
    )
    totals = per_document.rollup("org", "manager").agg(
        level.alias("level"),
        count_distinct("document_name").alias("documents"),
        F.sum("usages").alias("usages"),
        F.sum("unstated").alias("unstated"),
    )
    missing_rate = (col("unstated") / col("usages")).alias("unstated_share")
    return totals.filter("usages > 0").select(
        "level", "org", "manager", "documents", "usages", "unstated", missing_rate
    )


def find_license_conflicts(documents: DataFrame) -> DataFrame:
    """Find packages reported under multiple licenses and count their versions with conflicting licenses."""
    package = "package_name"
    version = "versao_biblioteca"
    declared = (
        usages(documents, fields=[VERSION, LICENSE])
        .select(
            package, version, ascii_lower(trim("licenca_biblioteca")).alias("license")
        )
        .filter(~col("license").isin("", NO_ASSERTION.lower()))
        .distinct()
    )
    # One row per (package, license), plus one per (package, version) with its license count.
    counts = declared.groupingSets(
        [[package, "license"], [package, version]], package, version, "license"
    ).count()
    return (
        counts.filter(col("license").isNotNull() | (col("count") > 1))
        .groupBy(package)
        .agg(
            count("license").alias("license_count"),
            array_join(sort_array(collect_list("license")), "|").alias("licenses"),
            count(version).alias("disputed_versions"),
        )
        .filter(col("license_count") > 1)
    )
