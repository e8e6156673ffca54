"""Read and validate SBOM files in the staging folder. Each file contains one JSON document or an array of them."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, inline, lit, struct, when

from nestlake.functions.arrays import flat_map, length
from nestlake.functions.text import digest
from nestlake.functions.times import format_month
from nestlake.functions.types import prune_type, to_nullable_schema
from nestlake.operators.joins import lookup
from nestlake.operators.json_read import ConformanceRules, with_json_records
from nestlake.operators.relational import union_distinct
from nestlake.sbom.usages import DETAIL_FIELDS, flatten_usages, split_names, usages
from nestlake.scratch import checkpoint, materialize
from nestlake.sources.catalog import Catalog
from nestlake.sources.files import read_folder

log = logging.getLogger(__name__)

# An explicit schema avoids an inference pass over the folder and gives every file the same columns.
DOCUMENT_SCHEMA = "name string, packages array<struct<name string, versionInfo string, licenseConcluded string>>"

QUARANTINE_TABLE = "sbom_file_quarantine"


def parse_documents(
    files: DataFrame,
    *passthrough_cols: Column | str,
    fields: Sequence[str] = DETAIL_FIELDS,
) -> DataFrame:
    """Parse ``file_text`` into one row per document, skipping files that are malformed or contain no JSON object.

    Only the name and ``fields`` of each package entry are read.
    """
    return _with_documents(files, fields).select(*passthrough_cols, inline("documents"))


def read_stage(
    spark: SparkSession, stage_folder: str, fields: Sequence[str] = DETAIL_FIELDS
) -> DataFrame:
    """Recursively read the documents from all files in the staging folder, regardless of file name."""
    return parse_documents(read_folder(spark, stage_folder), fields=fields)


def flatten_stage(
    spark: SparkSession, stage_folder: str, run_month: str | None = None
) -> DataFrame:
    """Return the flattened usages of all staged files, with ``anomes`` set to ``run_month`` or the current month."""
    month_col = format_month() if run_month is None else lit(run_month)
    return flatten_usages(read_stage(spark, stage_folder)).withColumn(
        "anomes", month_col
    )


def inventory(sources: Iterable[DataFrame]) -> DataFrame:
    """Union the flattened usages of several document DataFrames, deduplicated by full names, version and license.

    The inventory is materialized eagerly and its row count is logged.
    """
    distinct_usages = materialize(
        union_distinct(usages(documents) for documents in sources)
    )
    log.info("the inventory has %d rows", distinct_usages.count())
    return split_names(distinct_usages)


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's validation ``status`` and its counts of ``documents``, package ``entries`` and ``usages``.

    The status is the first match among blank, malformed, no_name, no_packages and ok.
    """
    documents = col("documents")
    entry_count = length(flat_map(documents, lambda document: document.packages))
    usage_entries = flat_map(
        documents,
        lambda doc: F.filter(doc.packages, lambda entry: entry["name"] != doc["name"]),
    )
    status = (
        when(~col("file_text").rlike(r"[^ \t\r\n]"), "blank")
        .when(documents.isNull(), "malformed")
        .when(
            ~exists(documents, lambda document: document["name"].isNotNull()), "no_name"
        )
        .when(entry_count == 0, "no_packages")
        .otherwise("ok")
    )
    counts = {
        "documents": length(documents),
        "entries": entry_count,
        "usages": length(usage_entries),
    }
    return _with_documents(files).select(
        *files.columns,
        status.alias("status"),
        *[count.cast("bigint").alias(name) for name, count in counts.items()],
    )


def validate_stage(catalog: Catalog, stage_folder: str) -> DataFrame:
    """Report on all staged files, including empty ones, and overwrite the quarantine table with the invalid files."""
    is_invalid = col("status") != "ok"
    validated_files = validate_files(
        read_folder(catalog.spark, stage_folder).drop("landed_at")
    )
    report = materialize(
        validated_files.withColumn("file_text", when(is_invalid, col("file_text")))
    )
    catalog.replace(
        QUARANTINE_TABLE,
        report.filter(is_invalid).select("file_path", "status", "file_text"),
    )
    return report.drop("file_text")


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file, ``first_path``. Loading them would double-count their usages.

    ``copies`` counts all files with the same content. Only the content hash is shuffled, not the text.
    """
    file_hashes = checkpoint(
        files.select("file_path", "landed_at", digest("file_text").alias("digest"))
    )
    first_path = F.min(struct("landed_at", "file_path")).file_path
    hash_groups = file_hashes.groupBy("digest").agg(
        first_path.alias("first_path"), F.count("*").alias("copies")
    )
    duplicates = lookup(
        file_hashes, hash_groups.filter(col("copies") > 1), ["digest"], "inner"
    )
    return duplicates.filter(col("file_path") != col("first_path")).drop("digest")


def _with_documents(files: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    schema = prune_type(
        to_nullable_schema(DOCUMENT_SCHEMA),
        ["name", *[f"packages.{field}" for field in ("name", *fields)]],
    )
    return with_json_records(
        files, "file_text", schema, "documents", ConformanceRules.LENIENT
    )
