"""Repository dependency inventory and change tracking from SBOM exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    first,
    get,
    instr,
    lit,
    ltrim,
    regexp_like,
    size,
    split,
    substr,
    transform,
    when,
)

from nestlake.functions.arrays import sorted_distinct
from nestlake.functions.times import format_month
from nestlake.operators.joins import lookup
from nestlake.operators.merge import upsert_latest
from nestlake.operators.ordered import with_previous_order_key
from nestlake.operators.similarity import find_frequent_pairs, find_similar_sets
from nestlake.sbom.usages import (
    ENTRY_COLUMNS,
    EXPORT_ORDER,
    LICENSE,
    VERSION,
    get_current_usages,
    get_latest_exports,
    usages,
    get_usage_entries,
)
from nestlake.scratch import checkpoint
from nestlake.sources.catalog import Catalog

INVENTORY_TABLE = "current_inventory"

_COMPARABLE_VERSION = r"\Av?[0-9]{1,9}(\.[0-9]{1,9}){0,2}\z"
_VERSION_PARTS = ("major", "minor", "patch")


def merge_inventory(catalog: Catalog, exports: DataFrame) -> None:
    """Upsert a batch of exports into the inventory. A document's latest export replaces all its dependencies.

    The table stores one row per document with nested dependencies. An empty export therefore still leaves a row,
    which prevents an older, late-arriving export from restoring removed dependencies.
    """
    batch = exports.filter(col("name").isNotNull()).select(
        "name",
        *EXPORT_ORDER,
        sorted_distinct(get_usage_entries(exports, [VERSION, LICENSE])).alias(
            "packages"
        ),
        format_month("created_at").alias("created_month"),
    )
    upsert_latest(
        catalog, INVENTORY_TABLE, batch, ["name"], EXPORT_ORDER, "created_month"
    )


def read_inventory(catalog: Catalog) -> DataFrame:
    """Read the inventory, flattened to one row per document, package, version and license."""
    inventory = usages(catalog.read(INVENTORY_TABLE), "export_id")
    return inventory.select("document_name", *ENTRY_COLUMNS.values(), "export_id")


def changes(documents: DataFrame) -> DataFrame:
    """Return package additions, removals and version changes between consecutive exports of each document."""
    named_docs = documents.filter(col("name").isNotNull())
    exports = with_previous_order_key(
        named_docs.select("name", *EXPORT_ORDER).distinct(),
        ["name"],
        EXPORT_ORDER,
        "previous",
    )
    pairs = exports.select(
        "export_id",
        col("name").alias("document_name"),
        col("previous.export_id").alias("previous_export_id"),
    )
    pins = transform(get_usage_entries(named_docs, [VERSION]), _encode_pin)
    contents = named_docs.groupBy("export_id").agg(first(pins).alias("now"))
    joined = pairs.join(contents, "export_id").join(
        contents.toDF("previous_export_id", "was"), "previous_export_id"
    )

    changed_packages = _extract_pinned_packages(
        concat(array_except("now", "was"), array_except("was", "now"))
    )
    joined = joined.withColumns(
        {
            "differing": changed_packages,
            "now": _extract_pinned_packages("now"),
            "was": _extract_pinned_packages("was"),
        }
    )
    packages_by_change = create_map(
        *(lit("added"), array_except("differing", "was")),
        *(lit("removed"), array_except("differing", "now")),
        *(lit("version"), array_intersect(array_intersect("differing", "now"), "was")),
    )
    return joined.select(
        *pairs.columns, explode(packages_by_change).alias("change", "packages")
    ).select(
        "export_id",
        explode("packages").alias("package_name"),
        "document_name",
        "previous_export_id",
        "change",
    )


def parse_version(version: Column | str) -> Column:
    """Parse a numeric version such as ``v1.10`` into ``[major, minor, patch]``, or null for any other format."""
    parts = split(concat(ltrim(version, lit("v")), lit(".0.0")), r"\.")
    numbers = F.slice(parts, 1, len(_VERSION_PARTS)).try_cast("array<int>")
    return when(regexp_like(version, lit(_COMPARABLE_VERSION)), numbers)


def find_outdated_dependencies(documents: DataFrame) -> DataFrame:
    """Find current dependencies older than the latest version of the package in use across all documents.

    Only numeric versions with up to three components are compared. Ranges and pre-releases are excluded.
    """
    comparable = checkpoint(
        get_current_usages(documents, [VERSION])
        .filter(col("versao_biblioteca").rlike(_COMPARABLE_VERSION))
        .distinct()
        .withColumn("used", parse_version("versao_biblioteca"))
    )
    latest_versions = comparable.groupBy("package_name").agg(
        F.max("used").alias("newest")
    )
    gap = coalesce(
        *[
            when(get("used", i) != get("newest", i), part)
            for i, part in enumerate(_VERSION_PARTS)
        ]
    )
    return (
        lookup(comparable, latest_versions, ["package_name"], "inner")
        .filter(col("used") < col("newest"))
        .select(
            "document_name",
            "package_name",
            col("versao_biblioteca").alias("used_version"),
            array_join(col("newest").cast("array<string>"), ".").alias(
                "newest_version"
            ),
            gap.alias("gap"),
        )
    )


def find_frequent_package_pairs(
    documents: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find package pairs that co-occur in two or more documents with support of at least ``min_share``."""
    return find_frequent_pairs(_build_package_sets(documents), min_share).toDF(
        "package_a", "package_b", "documents", "lift"
    )


def find_near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find document pairs whose package sets have a Jaccard similarity of at least ``threshold``."""
    return find_similar_sets(_build_package_sets(documents), threshold).toDF(
        "document_a", "document_b", "shared", "similarity"
    )


def _build_package_sets(documents: DataFrame) -> DataFrame:
    latest = get_latest_exports(documents)
    sets = latest.select(
        col("name").alias("id"),
        array_distinct(get_usage_entries(latest)["name"]).alias("items"),
    )
    return sets.filter(size("items") > 0)


def _encode_pin(entry: Column) -> Column:
    """Encode version and package as a string, since Spark array functions hash strings but compare structs pairwise."""
    return concat(coalesce(F.hex(entry[VERSION]), lit("-")), lit(" "), entry["name"])


def _extract_pinned_packages(pins: Column | str) -> Column:
    return transform(pins, lambda pin: substr(pin, instr(pin, " ") + 1))
