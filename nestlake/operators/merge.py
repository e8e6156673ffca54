"""Merge batches of rows into a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit, struct, xxhash64

from nestlake.operators.relational import latest
from nestlake.scratch import write_partitions
from nestlake.session import run_concurrently
from nestlake.sources.catalog import Catalog

INDEX_SUFFIX = "_keys"
BATCH_ID = "batch_id"

# Tiered compaction: this many change batches are compacted into one, then this many of those, and so on.
_COMPACTION_INTERVAL = 8


def split_batches(backlog_df: DataFrame, period: Column) -> dict[str, DataFrame]:
    """Split a backlog into batches by a non-null day or month, oldest first.

    The backlog is read once and written by period, without a shuffle. Each batch then reads only its own files.
    """
    reader = backlog_df.sparkSession.read.schema(backlog_df.schema)
    return {
        value: reader.parquet(path)
        for value, path in write_partitions(backlog_df, period).items()
    }


def upsert_latest(
    catalog: Catalog,
    table: str,
    batch_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    partition_by: str | None = None,
) -> None:
    """Upsert a batch, keeping the entire stored or incoming row with the highest ``version_cols`` for each key.

    The upsert is idempotent, and batches can be applied in any order.

    With ``partition_by``, only the partitions that share a key with the batch are read, and only those that gain or
    lose a row are rewritten. They are looked up in ``<table>_keys``, an index of key hashes, so all writes must use
    this function. ``partition_by`` names a non-null string column that never decreases as the version increases, such
    as its date. If a merge is interrupted between partitions, a key may have two rows until the batch is replayed,
    but is never lost.
    """
    catalog.declare(table, batch_df.schema, partition_by)
    target_df = catalog.read(table)
    if partition_by is None:
        catalog.replace(
            table, latest(target_df.unionByName(batch_df), keys, version_cols)
        )
        return
    ranking_cols = dict.fromkeys([*keys, *version_cols, partition_by])

    def build_index_entries(df: DataFrame) -> DataFrame:
        latest_df = latest(df.select(*ranking_cols), keys, version_cols)
        return latest_df.select(
            xxhash64(*keys), struct(*version_cols), partition_by
        ).toDF("key", "version", "part")

    index_table = table + INDEX_SUFFIX
    batch_index_df = build_index_entries(batch_df)
    partition_col = col(partition_by)
    if not catalog.has(index_table):
        catalog.create(index_table, build_index_entries(target_df))
    affected_partitions = _find_affected_partitions(
        catalog.read(index_table), batch_index_df
    )
    partitions_to_rewrite = [
        value for value in affected_partitions if affected_partitions[value]
    ]
    candidates_df = target_df.filter(
        partition_col.isin(partitions_to_rewrite)
    ).unionByName(batch_df)
    if unchanged_partitions := affected_partitions.keys() - partitions_to_rewrite:
        # These rows only serve to eliminate stale incoming rows, so their keys and versions are enough.
        existing_versions_df = target_df.filter(
            partition_col.isin(unchanged_partitions)
        ).select(*ranking_cols)
        candidates_df = candidates_df.unionByName(
            existing_versions_df, allowMissingColumns=True
        )
    merged_df = (
        latest(candidates_df, keys, version_cols)
        .filter(partition_col.isin(partitions_to_rewrite))
        .select(*target_df.columns)
    )
    # Update the index before publishing the rows. A premature or stale entry only costs an extra partition scan.
    staged_paths, _ = run_concurrently(
        catalog.spark,
        lambda: catalog.write_partitions(
            table, merged_df, partition_by, partitions_to_rewrite
        ),
        lambda: catalog.append(index_table, batch_index_df),
    )
    catalog.publish_partitions(table, partition_by, staged_paths)


def append_changes(
    catalog: Catalog,
    table: str,
    changes_df: DataFrame,
    keys: Sequence[str],
    batch_id: int,
) -> None:
    """Write a batch's changed rows to their own partition, which is overwritten if the batch is replayed.

    Batch IDs start at 0. Every eighth batch is compacted with the previous seven, every 64th with the previous 63,
    and so on. This keeps write amplification logarithmic, and :func:`read_current_state` scans few partitions.
    """
    compaction_span = 1
    while (batch_id + 1) % (compaction_span * _COMPACTION_INTERVAL) == 0:
        compaction_span *= _COMPACTION_INTERVAL
    batch_partition = str(batch_id)
    output_df = changes_df.withColumn(BATCH_ID, lit(batch_partition))
    partitions_to_compact = (
        [
            value
            for value in catalog.partitions(table)
            if int(value) > batch_id - compaction_span
        ]
        if compaction_span > 1
        else []
    )
    if partitions_to_compact:
        combined_df = (
            catalog.read(table)
            .filter(col(BATCH_ID).isin(partitions_to_compact))
            .unionByName(output_df)
        )
        output_df = _get_latest_changes(combined_df, keys).withColumn(
            BATCH_ID, lit(batch_partition)
        )
    catalog.replace_partitions(table, output_df, BATCH_ID)
    catalog.drop_partitions(
        table, BATCH_ID, set(partitions_to_compact) - {batch_partition}
    )


def read_current_state(catalog: Catalog, table: str, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key in a table written by :func:`append_changes`."""
    return _get_latest_changes(catalog.read(table), keys)


def _get_latest_changes(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return latest(
        changes_df.withColumn(BATCH_ID, col(BATCH_ID).cast("bigint")), keys, [BATCH_ID]
    ).drop(BATCH_ID)


def _find_affected_partitions(
    index_df: DataFrame, batch_index_df: DataFrame
) -> dict[str, bool]:
    """Map each partition that a batch targets or shares a key with to whether it may gain or lose a row."""
    matched_df = index_df.join(
        batch_index_df.select("key", col("version").alias("incoming")), "key"
    )
    affected_df = batch_index_df.select("part", lit(True).alias("changes"))
    affected_df = affected_df.union(
        matched_df.select("part", col("version") < col("incoming"))
    )
    return dict(affected_df.groupBy("part").agg(bool_or("changes")).collect())
