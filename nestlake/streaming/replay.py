"""Replay a stored table through a streaming job to backfill the job's tables.

Rows are split into a few deliveries by arrival time. After each delivery the job starts, processes the available data
and stops, as it would under a scheduler, so every run after the first resumes from the job's checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    floor,
    lit,
    lpad,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from nestlake.scratch import new_scratch_path, write_partitions
from nestlake.session import overridden, get_shuffle_partitions
from nestlake.sources import storage
from nestlake.sources.files import stream_files
from nestlake.sources.snapshot import unpack_files

StreamingJob = Callable[[DataFrame], StreamingQuery]

# Large deliveries are split into micro-batches, which limits how much data a skewed key sends to one task at a time.
_BATCH_BYTES_PER_CORE = 128 << 20


def replay_rows(
    df: DataFrame, arrival_col: str, job: StreamingJob, deliveries: int = 3
) -> None:
    """Run ``job`` over a stream of all rows, split into deliveries by the timestamp in ``arrival_col``."""
    spark = df.sparkSession
    delivery_dirs = write_partitions(
        df, _assign_delivery_batch(df, arrival_col, deliveries)
    ).values()
    batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    reader = spark.readStream.schema(df.schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
    _deliver_batches(
        spark, delivery_dirs, lambda landing_dir: job(reader.parquet(landing_dir))
    )


def replay_files(
    files_df: DataFrame, arrival_col: str, job: StreamingJob, deliveries: int = 3
) -> None:
    """Run ``job`` over a stream of files materialized from a table of ``file_path`` and ``file_text``."""
    spark = files_df.sparkSession
    path = concat_ws(
        "/", _assign_delivery_batch(files_df, arrival_col, deliveries), "file_path"
    )
    staging_dir = unpack_files(files_df.withColumn("file_path", path))
    delivery_dirs = [
        f"{staging_dir}/{name}" for name in storage.subfolders(spark, staging_dir)
    ]
    _deliver_batches(
        spark, delivery_dirs, lambda landing_dir: job(stream_files(spark, landing_dir))
    )


def _assign_delivery_batch(df: DataFrame, arrival_col: str, deliveries: int) -> Column:
    """Split the arrival date range into equal-width buckets and return each row's zero-padded bucket index."""
    day = unix_date(to_date(arrival_col))
    min_day, max_day = df.agg(F.min(day), F.max(day)).fillna(0).first()
    bucket = floor(
        (coalesce(day, lit(max_day)) - min_day) * deliveries / (max_day - min_day + 1)
    )
    return lpad(bucket.cast("string"), len(str(deliveries)), "0")


def _deliver_batches(
    spark: SparkSession,
    dirs: Collection[str],
    start_query: Callable[[str], StreamingQuery],
) -> None:
    landing_dir = storage.make_folder(spark, new_scratch_path(spark, "inbox"))
    # By default, Spark would launch a separate listing task for every file in a batch.
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_shuffle_partitions(spark)
        )
    }
    with overridden(spark, settings):
        for index, delivery_dir in enumerate(dirs):
            storage.move(spark, delivery_dir, f"{landing_dir}/{index}")
            start_query(landing_dir).awaitTermination()
        if not dirs:
            # Run the job even on empty input so that it creates its tables.
            start_query(landing_dir).awaitTermination()
