"""Streaming jobs over SBOM files and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, lit, nullif, size, struct
from pyspark.sql.streaming import StreamingQuery

from nestlake.functions.times import format_month
from nestlake.operators.merge import read_current_state
from nestlake.sbom.stage import parse_documents
from nestlake.sbom.star import LIBRARY, load_dimension
from nestlake.sbom.usages import EXPORT_ORDER, flatten_usages, get_usage_entries
from nestlake.session import overridden
from nestlake.sources.catalog import Catalog
from nestlake.sources.files import SMALL_FILE_SETTINGS
from nestlake.streaming.sinks import (
    append_rows,
    first_copies,
    for_each_batch,
    upsert_rows,
)

USAGE_TABLE = "sbom_usage"
STATE_TABLE = "repository_state"


def load_libraries(
    catalog: Catalog, files: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Load the library dimension as files arrive. Existing names are skipped, so batch replays are idempotent."""

    def load_batch(batch_df: DataFrame, _: int) -> None:
        load_dimension(catalog, LIBRARY, batch_df)

    # Normalize empty names to null so the result doesn't depend on which of the two arrives first.
    library_col = nullif(LIBRARY.usage_column, lit("")).alias(LIBRARY.usage_column)
    libraries_df = flatten_usages(parse_documents(files, fields=())).select(library_col)
    with overridden(catalog.spark, SMALL_FILE_SETTINGS):
        return for_each_batch(
            catalog, LIBRARY.table, libraries_df, load_batch, interval
        )


def store_usages(
    catalog: Catalog, files: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each file's flattened usages to a table partitioned by the month of the file's ``landed_at``."""
    documents_df = parse_documents(
        files, "file_path", format_month("landed_at").alias("anomes")
    )
    return append_rows(
        catalog,
        USAGE_TABLE,
        flatten_usages(documents_df, "file_path", "anomes"),
        "anomes",
        interval,
    )


def track_repositories(
    catalog: Catalog, exports: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each document's export count and the ID, timestamp and package count of its latest export."""
    package_count = size(array_distinct(get_usage_entries(exports)["name"])).cast(
        "bigint"
    )
    states_df = (
        exports.filter(col("name").isNotNull())
        .select(
            col("name").alias("document_name"),
            *EXPORT_ORDER,
            package_count.alias("packages"),
        )
        .transform(first_copies, ["export_id"])
        .groupBy("document_name")
        .agg(
            count("*").alias("exports"),
            F.max(struct(*EXPORT_ORDER, "packages")).alias("newest"),
        )
        .select(
            "document_name",
            "exports",
            "newest.export_id",
            "newest.created_at",
            "newest.packages",
        )
    )
    return upsert_rows(catalog, STATE_TABLE, states_df, ["document_name"], interval)


def read_repository_states(catalog: Catalog) -> DataFrame:
    """Read the current output of :func:`track_repositories`, one row per document."""
    return read_current_state(catalog, STATE_TABLE, ["document_name"])
