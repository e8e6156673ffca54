"""Read snapshots: directories that contain one ``<table>.parquet`` per table.

Snapshots are immutable. Jobs that operate on files or write to a catalog get an isolated copy of the data they need,
with the same rows, in the cluster's shared scratch directory.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from nestlake.functions.types import prune_type
from nestlake.scratch import new_scratch_path
from nestlake.session import map_concurrently
from nestlake.sources import storage
from nestlake.sources.catalog import Catalog
from nestlake.sources.files import write_files

# Path patterns that Spark's file scans would skip or reject, mapped to their percent-encoded form in storage.
_PATH_ESCAPES = {"%": "%25", ":": "%3A", r"(?<![^/])\.": "%2E", "(?<![^/.])_": "%5F"}


def read_table(
    spark: SparkSession, snapshot: str, table: str, *fields: str
) -> DataFrame:
    """Read a table from a snapshot.

    Dotted ``fields`` such as ``participants.sessions.metrics`` prune the scan to those Parquet columns. Spark
    prunes top-level columns automatically, but not fields nested under multiple arrays.
    """
    path = _table_path(snapshot, table)
    full_df = spark.read.parquet(path)
    return (
        spark.read.schema(prune_type(full_df.schema, fields)).parquet(path)
        if fields
        else full_df
    )


def has_table(spark: SparkSession, snapshot: str, table: str) -> bool:
    """Return whether the table exists in the snapshot."""
    return storage.exists(spark, _table_path(snapshot, table))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores, since each file may be a single row group.

    Large scans are returned unchanged to avoid a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        df.rdd.getNumPartitions() <= parallelism
        and 2 * len(df.inputFiles()) <= parallelism
    )
    return df.repartition(parallelism) if is_small else df


def empty_catalog(spark: SparkSession) -> Catalog:
    """Create an empty database in the scratch directory."""
    return Catalog.open(
        spark, f"nestlake_{uuid4().hex}", new_scratch_path(spark, "catalog")
    )


def create_linked_catalog(
    spark: SparkSession, snapshot: str, tables: Iterable[str]
) -> Catalog:
    """Create a database of external tables backed by the snapshot's files, for read-only jobs."""
    catalog = empty_catalog(spark)
    map_concurrently(
        spark,
        lambda table: catalog.register(table, _table_path(snapshot, table)),
        tables,
    )
    return catalog


def create_copied_catalog(
    spark: SparkSession, snapshot: str, tables: Mapping[str, str | None]
) -> Catalog:
    """Copy snapshot tables into a new database. ``tables`` maps each name to its partition column or ``None``."""
    catalog = empty_catalog(spark)

    def copy_table(table: str) -> None:
        df = read_table(spark, snapshot, table)
        partition_col = tables[table]
        catalog.append(
            table,
            df.hint("rebalance", partition_col) if partition_col else df,
            partition_col,
        )

    map_concurrently(spark, copy_table, tables)
    return catalog


def unpack_files(files_df: DataFrame, *, for_spark_scans: bool = False) -> str:
    """Write each ``file_path`` and ``file_text`` row as a file, and return the output directory.

    With ``for_spark_scans``, names that Spark's built-in file sources would skip or reject are escaped.
    """
    output_dir = new_scratch_path(files_df.sparkSession, "files")
    path = col("file_path")
    for pattern, replacement in _PATH_ESCAPES.items() if for_spark_scans else ():
        path = regexp_replace(path, pattern, replacement)
    write_files(spread(files_df).withColumn("file_path", path), output_dir)
    return output_dir


def unpack_lines(log_df: DataFrame, *order_by: str) -> str:
    """Write the ``line_text`` column as JSON Lines files, and return the output directory.

    If ``order_by`` columns are given, reading the files in name order yields the lines sorted by those columns.
    """
    output_dir = new_scratch_path(log_df.sparkSession, "lines")
    (log_df.orderBy(*order_by) if order_by else spread(log_df)).select(
        "line_text"
    ).write.text(output_dir)
    return output_dir


def round_trip_json_lines(df: DataFrame) -> DataFrame:
    """Write a DataFrame as JSON Lines, one object with all columns per row, and read it back."""
    spark = df.sparkSession
    timestamp_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    output_dir = new_scratch_path(spark, "lines")
    spread(df).write.options(**timestamp_options).json(output_dir)
    return spark.read.options(mode="FAILFAST", **timestamp_options).json(
        output_dir, df.schema
    )


def _table_path(snapshot: str, table: str) -> str:
    return f"{str(snapshot).rstrip('/')}/{table}.parquet"
