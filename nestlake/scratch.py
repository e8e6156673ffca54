"""Persist intermediate results to shared cluster storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from nestlake.session import UNSORTED_WRITE_SETTINGS, overridden
from nestlake.sources import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_PART = "scratch_part"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="nestlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/nestlake/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it is computed only once.

    This costs slightly more than :func:`checkpoint`, but later reads get column pruning, and Spark plans joins
    from the actual file sizes: it broadcasts small inputs and shuffles otherwise.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_partitions(df: DataFrame, partition_col: Column) -> dict[str, str]:
    """Write ``df`` partitioned by ``partition_col`` (e.g. a date) and return the paths by value, in ascending order."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "parts")
    with overridden(spark, UNSORTED_WRITE_SETTINGS):
        df.withColumn(_PART, partition_col).write.parquet(path, partitionBy=_PART)
    return {
        name.partition("=")[2]: f"{path}/{name}"
        for name in storage.subfolders(spark, path)
    }
