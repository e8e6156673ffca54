"""Write streams to catalog tables with exactly-once semantics across failures and restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nestlake.operators.merge import BATCH_ID, append_changes
from nestlake.session import overridden
from nestlake.sources.catalog import Catalog

# Without a watermark, state is unbounded. RocksDB keeps it on disk instead of the heap and checkpoints incrementally.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted filesystem, Hadoop already provides checksums and atomic renames. Spark's defaults would duplicate both
# and spawn several shell processes per file to do so.
_MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def first_copies(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, keeping the first row no matter how late its duplicates arrive.

    Spark doesn't deduplicate a stream before shuffling it to the state store, so a hot key would overload one task.
    Deduplicating each Arrow batch before the shuffle limits that skew.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_place", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_place", "min")]
            )["_place_min"]
            yield batch.take(first_indices.combine_chunks())

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates(keys)


def append_rows(
    catalog: Catalog,
    table: str,
    rows: DataFrame,
    partition_by: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a stream to a table. Readers see only the files committed to the file sink's metadata log.

    With an ``interval`` such as ``"1 minute"`` the query keeps running. Otherwise it stops once it has caught up.
    """
    catalog.declare(table, rows.schema, partition_by)
    writer = _build_stream_writer(catalog, table, rows, interval).format("parquet")
    with overridden(catalog.spark, _get_stream_settings(catalog)):
        return writer.toTable(catalog.qualified(table), partitionBy=partition_by)


def upsert_rows(
    catalog: Catalog,
    table: str,
    aggregated_df: DataFrame,
    keys: Sequence[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregate, to be read with :func:`~nestlake.operators.merge.read_current_state`.

    Each batch writes new aggregates only for the keys it changed, without rewriting other keys' files.
    """

    def write_batch(changes_df: DataFrame, batch_id: int) -> None:
        append_changes(catalog, table, changes_df, keys, batch_id)

    catalog.declare(table, aggregated_df.withColumn(BATCH_ID, lit("")).schema, BATCH_ID)
    return for_each_batch(catalog, table, aggregated_df, write_batch, interval)


def for_each_batch(
    catalog: Catalog,
    table: str,
    rows: DataFrame,
    func: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``func(batch_df, batch_id)`` per micro-batch. A restart may replay the last batch with the same ID."""
    with overridden(catalog.spark, _get_stream_settings(catalog)):
        return (
            _build_stream_writer(catalog, table, rows, interval)
            .outputMode("update")
            .foreachBatch(func)
            .start()
        )


def _get_stream_settings(catalog: Catalog) -> dict[str, str]:
    return _STATE_SETTINGS | (
        _MOUNTED_FOLDER_SETTINGS if catalog.folder.startswith("file:") else {}
    )


def _build_stream_writer(
    catalog: Catalog, table: str, rows: DataFrame, interval: str | None
) -> DataStreamWriter:
    writer = rows.writeStream.option(
        "checkpointLocation", f"{catalog.folder}/{table}.progress"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
