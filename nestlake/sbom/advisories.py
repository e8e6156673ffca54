"""Current and historical exposure of SBOM documents to security advisories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, struct, when

from nestlake.operators.joins import lookup
from nestlake.operators.ordered import with_previous_order_key
from nestlake.sbom.dependencies import parse_version
from nestlake.sbom.usages import EXPORT_ORDER, VERSION
from nestlake.scratch import materialize

ADVISORY_SCHEMA = "advisory string, package string, introduced string, fixed string"


def compute_exposure(documents: DataFrame, advisories: DataFrame) -> DataFrame:
    """Return one row per advisory and document with at least one ``affected`` or ``unknown`` export.

    ``advisories`` follows :data:`ADVISORY_SCHEMA` and may have multiple rows per package or advisory. An export is
    ``affected`` if it lists a version of the package in ``[introduced, fixed)``. Otherwise it is ``unknown`` if it
    lists an unparseable version, and ``clear`` if not. ``status`` reflects the latest export. ``first_affected`` is the
    creation time of the first affected export, and ``cleared_at`` is the creation time of the first clear export after
    the last affected one.

    Clear exports are never joined to advisories: an exposure can only be cleared right after a non-clear export.
    """
    keys = ["advisory", "document_name"]
    order_key = struct(*EXPORT_ORDER)
    named_docs = documents.filter(col("name").isNotNull()).withColumnRenamed(
        "name", "document_name"
    )
    entries = named_docs.select(
        "document_name", order_key.alias("export"), explode("packages").alias("entry")
    )
    matched = entries.join(advisories, col("entry.name") == col("package"))
    version = parse_version(col("entry")[VERSION])
    in_range = (version >= parse_version("introduced")) & (
        version < parse_version("fixed")
    )
    is_affected = bool_or(version.isNotNull()).alias("affected")
    flagged = materialize(
        matched.filter(version.isNull() | in_range)
        .groupBy(*keys, "export")
        .agg(is_affected)
    )

    exports = named_docs.select("document_name", *EXPORT_ORDER).distinct()
    history = with_previous_order_key(
        exports, ["document_name"], EXPORT_ORDER, "previous"
    ).withColumn("export", order_key)
    latest_exports = history.groupBy("document_name").agg(
        F.max("export").alias("newest")
    )
    affected_export = when(col("affected"), col("export"))
    exposures = flagged.groupBy(*keys).agg(
        F.min(affected_export).created_at.alias("first_affected"),
        F.max(affected_export).alias("last_affected"),
        F.max(struct("export", "affected")).alias("last"),
    )
    resolutions = (
        flagged.select(*keys, col("export").alias("previous"))
        .join(history, ["document_name", "previous"])
        .join(flagged.select(*keys, "export"), [*keys, "export"], "left_anti")
        .transform(lookup, exposures.select(*keys, "last_affected"), keys, "inner")
        .filter(col("export") > col("last_affected"))
        .groupBy(*keys)
        .agg(F.min("created_at").alias("cleared_at"))
    )
    status = when(col("last.export") < col("newest"), "clear").when(
        col("last.affected"), "affected"
    )
    return (
        lookup(
            exposures.join(resolutions, keys, "left"), latest_exports, ["document_name"]
        )
        .withColumn("status", status.otherwise("unknown"))
        .select(*keys, "status", "first_affected", "cleared_at")
    )
