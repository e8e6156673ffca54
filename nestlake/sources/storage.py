"""Filesystem operations that Spark's readers and writers don't provide. None of them deletes data."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and authority, as Spark's file scans report it."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString().rstrip("/")


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a URI that ``pyarrow.fs`` can resolve inside a task."""
    filesystem, hadoop_path = _resolve(spark, path)
    return re.sub(
        r"\As3[an]:",
        "s3:",
        filesystem.makeQualified(hadoop_path).toUri().toASCIIString(),
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and its parents if they don't exist, and return its path."""
    filesystem, hadoop_path = _resolve(spark, path)
    if not filesystem.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")
    return path


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the immediate subdirectories, in ascending order."""
    filesystem, hadoop_path = _resolve(spark, path)
    return sorted(
        status.getPath().getName()
        for status in filesystem.listStatus(hadoop_path)
        if status.isDirectory()
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not already exist."""
    filesystem, hadoop_path = _resolve(spark, source)
    if exists(spark, target) or not filesystem.rename(
        hadoop_path, _resolve(spark, target)[1]
    ):
        raise OSError(f"could not move {source} to {target}")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
