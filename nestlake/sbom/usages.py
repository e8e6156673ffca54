"""Flatten SBOM documents into usage rows.

A document has a ``name`` (``<org>/<repository>``) and ``packages``, whose entries have a ``name``
(``<manager>:<library>``), a ``versionInfo`` and a ``licenseConcluded``. A document lists itself among its packages.
A *usage* is any other entry: its name and the document name are both non-null and differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, coalesce, col, inline

from nestlake.functions.text import split_part
from nestlake.operators.relational import conform_columns, latest

VERSION = "versionInfo"
LICENSE = "licenseConcluded"
DETAIL_FIELDS = (VERSION, LICENSE)

# Maps package entry fields to their flattened column names.
ENTRY_COLUMNS = {
    "name": "package_name",
    VERSION: "versao_biblioteca",
    LICENSE: "licenca_biblioteca",
}

# The document fields required to extract usages.
USAGE_FIELDS = ("name", *[f"packages.{field}" for field in ENTRY_COLUMNS])

# Sort keys that order a document's exports from oldest to newest.
EXPORT_ORDER = ("created_at", "export_id")


def extract_repository(document_name: Column | str) -> Column:
    """Extract the repository from ``<org>/<repository>``."""
    return split_part(document_name, "/", 1)


def extract_manager(package_name: Column | str) -> Column:
    """Extract the package manager from ``<manager>:<library>``."""
    return split_part(package_name, ":", 0)


def extract_library(package_name: Column | str) -> Column:
    """Extract the library from ``<manager>:<library>``."""
    return split_part(package_name, ":", 1)


def explode_package_entries(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per package entry, with all its fields and the document name as ``new_name``."""
    return documents.select(
        *passthrough_cols, col("name").alias("new_name"), inline("packages")
    )


def usages(
    documents: DataFrame,
    *passthrough_cols: Column | str,
    fields: Sequence[str] = DETAIL_FIELDS,
) -> DataFrame:
    """Return one row per usage: ``passthrough_cols``, ``document_name``, ``package_name`` and the entry's ``fields``.

    Fields missing from the input schema become null string columns. Unrequested fields are not read.
    """
    entries = documents.select(
        *passthrough_cols,
        col("name").alias("document_name"),
        inline(_entries(documents, fields)),
    )
    conformed = conform_columns(
        entries, {field: ENTRY_COLUMNS[field] for field in ("name", *fields)}
    )
    return conformed.filter(col("document_name") != col("package_name"))


def split_names(usages_df: DataFrame) -> DataFrame:
    """Replace the full names from :func:`usages` with repository, manager and library columns."""
    return usages_df.withColumns(
        {
            "nome_repositorio": extract_repository("document_name"),
            "gerenciador_biblioteca": extract_manager("package_name"),
            "nome_biblioteca": extract_library("package_name"),
        }
    ).drop("document_name", "package_name")


def flatten_usages(
    documents: DataFrame,
    *passthrough_cols: Column | str,
    fields: Sequence[str] = DETAIL_FIELDS,
) -> DataFrame:
    """Build the star schema input: one row per usage with version, license, repository, manager and library."""
    return split_names(usages(documents, *passthrough_cols, fields=fields))


def get_usage_entries(documents: DataFrame, fields: Sequence[str] = ()) -> Column:
    """Return a document's usages as an array of structs with ``name`` and ``fields``; empty if there are none."""
    return coalesce(
        F.filter(
            _entries(documents, fields), lambda entry: entry["name"] != col("name")
        ),
        array(),
    )


def get_latest_exports(documents: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return the latest export for each document name, with entries pruned to their name and ``fields``."""
    pruned_documents = documents.select(
        "name", *EXPORT_ORDER, _entries(documents, fields).alias("packages")
    )
    return latest(
        pruned_documents.filter(col("name").isNotNull()), ["name"], EXPORT_ORDER
    )


def get_current_usages(documents: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return the :func:`usages` from the latest export for each document name."""
    return usages(get_latest_exports(documents, fields), fields=fields)


def _entries(documents: DataFrame, fields: Sequence[str]) -> Column:
    """Project entries to their name and ``fields``. Zipping single fields lets Spark prune the rest from the scan."""
    available_fields = documents.schema["packages"].dataType.elementType.names
    selected_fields = [
        field for field in ("name", *fields) if field in available_fields
    ] or available_fields[:1]
    return arrays_zip(
        *[col("packages")[field].alias(field) for field in selected_fields]
    )
