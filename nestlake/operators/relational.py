"""Relational helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    max_by,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from nestlake.functions.names import quote_identifier
from nestlake.session import get_shuffle_partitions


def conform_columns(frame: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, adding missing ones as null strings so that every input has all the mapped columns."""
    missing_cols = {
        new: lit(None).cast("string")
        for old, new in column_mapping.items()
        if old not in frame.columns
    }
    renames = {old: new for old, new in column_mapping.items() if old in frame.columns}
    return frame.withColumnsRenamed(renames).withColumns(missing_cols)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    frames = list(frames)
    if not frames:
        raise ValueError("a union needs at least one DataFrame")
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def union_distinct(frames: Iterable[DataFrame]) -> DataFrame:
    """Apply :func:`union_all` and deduplicate, using one shuffle regardless of the number of DataFrames."""
    return union_all(frames).distinct()


def select_distinct_values(frame: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return frame.select(column).distinct()


def get_max_id(frame: DataFrame, column: str) -> int:
    """Return the maximum of an ID column, or 0 if the table is empty or the column doesn't exist yet."""
    if column not in frame.columns:
        return 0
    return frame.agg(coalesce(F.max(column), lit(0))).first()[0]


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a metadata DataFrame to the driver. Raise an error instead of truncating if it exceeds ``max_rows``."""
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"found more than {max_rows} {description}")
    return rows


def latest(
    frame: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_cols``.

    This uses an aggregate rather than a window, so each task reduces a hot key, or any number of duplicates, to a
    single row before the shuffle. Select the needed columns first, because every input column is shuffled.
    """
    payload = struct(
        *[quote_identifier(name) for name in frame.columns if name not in keys]
    )
    latest_df = frame.groupBy(*keys).agg(
        max_by(payload, struct(*version_cols)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*")


def repeat_rows(
    frame: DataFrame, times: Column, name: str, block_rows: int = 256
) -> DataFrame:
    """Repeat each row a positive number of ``times``, adding a zero-based index in column ``name``.

    The copies are distributed across tasks in blocks, so a row with a high repeat count doesn't cause skew.
    """
    blocks_df = frame.withColumn(
        name, explode(sequence(lit(0), times - 1, lit(block_rows)))
    )
    repartitioned_df = blocks_df.repartition(
        get_shuffle_partitions(frame.sparkSession), *blocks_df.columns
    )
    return repartitioned_df.withColumn(
        name, explode(sequence(name, least(col(name) + block_rows, times) - 1))
    )


def sample_rows(
    frame: DataFrame, fraction: float = 0.1, seed: int = 0, key: str | None = None
) -> DataFrame:
    """Sample each row independently with probability ``fraction``.

    The sample is deterministic for the same seed and input files. With a unique ``key`` column, it is also independent
    of row order and partitioning.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"the sample fraction must lie between 0 and 1, not {fraction}"
        )
    if key is None:
        return frame.sample(withReplacement=False, fraction=float(fraction), seed=seed)
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), key), 11) / 2**53
    return frame.filter(normalized_hash < fraction)


def preview(frame: DataFrame, rows: int = 5) -> DataFrame:
    """Return up to ``rows`` arbitrary rows, each with the DataFrame's full row count as ``total_rows``."""
    return frame.limit(rows).withColumn("total_rows", lit(frame.count()).cast("bigint"))
