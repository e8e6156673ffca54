"""Schema evolution for catalog tables: each new scalar field in the appended JSON adds a string column."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    get,
    is_variant_null,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    posexplode,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from nestlake.functions.arrays import with_sorted
from nestlake.functions.names import quote_identifier
from nestlake.functions.text import ascii_lower
from nestlake.operators.json_read import with_json_object
from nestlake.operators.relational import collect_bounded
from nestlake.schemas.inference import MAX_SCHEMA_PATHS
from nestlake.scratch import write_partitions
from nestlake.session import map_concurrently, run_concurrently
from nestlake.sources.catalog import Catalog
from nestlake.sources.literals import create_literal_df

# Metadata columns: the source line id and the partition key.
SOURCE_LINE_COLUMN = "_line_id"
BATCH_COLUMN = "_batch"

_ADDED_ON_PREFIX = "added on "
_ESCAPE_PREFIX = "%%"


def extract_scalar_fields(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per object in a line's ``data`` array, with its non-null scalars in the string map ``fields``.

    Keys are lowercased (ASCII only). If keys collide as a result, the smallest value is kept.
    """
    objects = (
        with_json_object(
            lines, "line_text", "data array<map<string, variant>>", "reply"
        )
        .select(
            col("line_id").alias(SOURCE_LINE_COLUMN),
            *passthrough_cols,
            explode("reply.data").alias("fields"),
        )
        .filter(col("fields").isNotNull())
    )
    scalars = map_filter("fields", lambda _, value: _is_scalar(value))
    entries = transform(
        map_entries(scalars),
        lambda entry: struct(
            ascii_lower(entry.key).alias("key"), entry.value.cast("string")
        ),
    )
    deduplicated_entries = with_sorted(
        entries,
        lambda sorted_entries: F.filter(
            sorted_entries,
            lambda entry, i: ~entry.key.eqNullSafe(get(sorted_entries, i - 1).key),
        ),
    )
    return objects.withColumn("fields", map_from_entries(deduplicated_entries))


def append_daily_batches(
    catalog: Catalog, table: str, df: DataFrame, date_col: str
) -> None:
    """Append the output of :func:`extract_scalar_fields` as one batch, and one partition, per value of ``date_col``.

    A batch's files contain only its populated columns and are never rewritten; columns added later read as null.
    Batches can therefore be written concurrently and then published to the catalog, oldest first.
    Each partition is named by its date and content hash, so reloading a batch is idempotent, while a different batch
    for the same date is appended.
    """
    batch_paths = write_partitions(df.hint("rebalance", date_col), col(date_col))

    def read_batches(*paths: str) -> DataFrame:
        return catalog.spark.read.schema(df.schema).parquet(*paths)

    staged_df = read_batches(*batch_paths.values())
    keys_by_date, batch_ids = run_concurrently(
        catalog.spark,
        lambda: _collect_populated_keys(staged_df, date_col),
        lambda: _compute_batch_ids(staged_df, date_col),
    )

    def write_batch(batch_date: str) -> str:
        columns = [
            col("fields")[key].alias(_encode_column_name(key))
            for key in keys_by_date[batch_date]
        ]
        return catalog.write_version(
            table,
            read_batches(batch_paths[batch_date]).select(SOURCE_LINE_COLUMN, *columns),
        )

    catalog.declare(
        table,
        StructType()
        .add(SOURCE_LINE_COLUMN, LongType())
        .add(BATCH_COLUMN, StringType()),
        BATCH_COLUMN,
    )
    for batch_date, output_path in zip(
        batch_paths, map_concurrently(catalog.spark, write_batch, batch_paths)
    ):
        metadata = {"comment": _ADDED_ON_PREFIX + batch_date}
        fields = [
            StructField(_encode_column_name(key), StringType(), True, metadata)
            for key in keys_by_date[batch_date]
        ]
        catalog.declare(table, StructType(fields))
        catalog.publish_partitions(
            table, BATCH_COLUMN, {batch_ids[batch_date]: output_path}
        )


def get_column_history(catalog: Catalog, table: str) -> DataFrame:
    """Return each data column with the date it was added and its non-null and null row counts."""
    df = catalog.read(table).drop(SOURCE_LINE_COLUMN, BATCH_COLUMN)
    column_metadata = [
        (
            position,
            _decode_column_name(field.name),
            date.fromisoformat(
                field.metadata["comment"].removeprefix(_ADDED_ON_PREFIX)
            ),
        )
        for position, field in enumerate(df.schema)
    ]
    non_null_counts = array(
        *[count(quote_identifier(column)) for column in df.columns]
    ).cast("array<bigint>")
    counts = df.agg(count("*").alias("rows"), non_null_counts.alias("filled"))
    return (
        create_literal_df(
            catalog.spark,
            column_metadata,
            "place int, column_name string, added_on date",
        )
        .join(
            counts.select("rows", posexplode("filled").alias("place", "filled_rows")),
            "place",
        )
        .select(
            "column_name",
            "added_on",
            "filled_rows",
            (col("rows") - col("filled_rows")).alias("null_rows"),
        )
    )


def _collect_populated_keys(df: DataFrame, date_col: str) -> dict[str, list[str]]:
    """Map each ISO date to the sorted field keys populated on that date."""
    populated_keys = df.select(
        explode(map_keys("fields")).alias("key"), date_col
    ).distinct()
    dates_by_key = populated_keys.groupBy("key").agg(
        collect_list(col(date_col).cast("string"))
    )
    keys_by_date = defaultdict(list)
    for key, batch_dates in sorted(
        collect_bounded(dates_by_key, MAX_SCHEMA_PATHS, "fields for one table")
    ):
        for batch_date in batch_dates:
            keys_by_date[batch_date].append(key)
    return keys_by_date


def _compute_batch_ids(df: DataFrame, date_col: str) -> dict[str, str]:
    """Map each ISO date to a batch id built from the date and an order-independent hash of its rows."""
    hash_sum = F.sum(
        xxhash64(SOURCE_LINE_COLUMN, map_entries("fields")).cast("decimal(20)")
    )
    checksums = df.groupBy(col(date_col).cast("string")).agg(hash_sum).collect()
    return {
        batch_date: f"{batch_date}-{int(checksum) % 2**64:016x}"
        for batch_date, checksum in checksums
    }


def _is_scalar(value: Column) -> Column:
    """Check if a variant is a string, number or boolean. Unlike ``schema_of_variant``, this skips nested values."""
    as_object, as_array = (
        value.try_cast(container)
        for container in (StructType(), ArrayType(StructType()))
    )
    return ~is_variant_null(value) & as_object.isNull() & as_array.isNull()


def _encode_column_name(key: str) -> str:
    """Return the key as a column name, percent-encoded if the catalog would reject it or it could collide."""
    is_safe = (
        key == key.lower() and "${" not in key and not key.startswith(_ESCAPE_PREFIX)
    )
    if is_safe and key not in ("", SOURCE_LINE_COLUMN, BATCH_COLUMN):
        return key
    return _ESCAPE_PREFIX + "".join(f"%{byte:02x}" for byte in key.encode())


def _decode_column_name(column_name: str) -> str:
    return (
        unquote(column_name.removeprefix(_ESCAPE_PREFIX))
        if column_name.startswith(_ESCAPE_PREFIX)
        else column_name
    )
