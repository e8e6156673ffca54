"""Skew-resistant row numbers, running totals and lagged values.

A window function sorts each group in a single task. Here the rows are range-partitioned by group *and* sort key
into evenly sized slices, so a hot key spans many slices. Each slice is scanned independently and then adjusted by
a single value carried over from the preceding slices. Range bounds are sampled, so the slices are checkpointed to
shared storage first: both readers, and any retried task, then see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lead,
    lit,
    monotonically_increasing_id,
    reverse,
    size,
    spark_partition_id,
    struct,
)

from nestlake.functions.arrays import array_literal
from nestlake.operators.joins import lookup
from nestlake.scratch import checkpoint

# monotonically_increasing_id() stores the row offset within a partition in its low 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, offset: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``offset + 1``, sorted by ``order_by`` ascending with nulls first.

    Tied rows go to the same slice. If many rows may tie, end ``order_by`` with a tiebreaker column to avoid skew.
    """
    row_offset = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    partitioned_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_slice": spark_partition_id(), output_col: row_offset}
        )
    )
    slice_sizes = dict(partitioned_df.groupBy("_slice").count().collect())
    start_numbers = accumulate(
        (slice_sizes.get(i, 0) for i in range(max(slice_sizes, default=0))),
        initial=offset + 1,
    )
    start_number = array_literal(start_numbers, "bigint")[col("_slice")]
    return partitioned_df.withColumn(output_col, start_number + col(output_col)).drop(
        "_slice"
    )


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add a running total of ``value_col`` per key, excluding the current row (0 for the first row)."""
    zero = lit(0)
    scanned_df = _scan(df, keys, order_by, col(value_col), F.sum)
    total = coalesce("_in_slice", zero) + coalesce("_carried", zero)
    return scanned_df.select(*df.columns, total.alias(output_col))


def with_previous_order_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct of the ``order_by`` columns from the previous row with the same key (null for the first row)."""
    scanned_df = _scan(df, keys, order_by, struct(*order_by), F.max)
    return scanned_df.select(
        *df.columns, coalesce("_in_slice", "_carried").alias(output_col)
    )


def with_previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    lookback: int,
    output_col: str,
) -> DataFrame:
    """Add an array of the non-null ``value`` from up to ``lookback`` previous rows with the same key, oldest first."""
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    preceding_slices = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(-lookback, -1)
    )
    scanned_df = _range_partition(df, keys, order_by).withColumn(
        output_col, collect_list(value).over(slice_window.rowsBetween(-lookback, -1))
    )
    last_rows_df = scanned_df.withColumn(
        "_has_next", lead(lit(True)).over(slice_window)
    ).filter(col("_has_next").isNull())
    trailing_values = collect_list(array_append(output_col, value)).over(
        preceding_slices
    )
    carryover_df = last_rows_df.select(
        *keys, "_slice", flatten(trailing_values).alias("_carried")
    ).filter(size("_carried") > 0)
    previous_values = coalesce(concat("_carried", output_col), output_col)
    # Safe to broadcast: only a slice's first key can continue from an earlier slice, so there is at most one row each.
    joined_df = lookup(scanned_df, broadcast(carryover_df), [*keys, "_slice"])
    return joined_df.select(
        *df.columns,
        reverse(F.slice(reverse(previous_values), 1, lookback)).alias(output_col),
    )


def exact_median(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    output_col: str,
) -> DataFrame:
    """Compute the exact median per key from a histogram with one count per key and distinct non-null value.

    Unlike Spark's built-in ``median``, this doesn't hold all of a key's distinct values in one task's memory.
    """
    totals_df = histogram_df.groupBy(*keys).agg(F.sum(count_col).alias("_size"))
    ranked_df = lookup(
        with_preceding_sum(histogram_df, keys, [value_col], count_col, "_below"),
        totals_df,
        keys,
    )
    contains_midpoint = col("_size").between(
        2 * col("_below"), 2 * (col("_below") + col(count_col))
    )
    return (
        ranked_df.filter(contains_midpoint)
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    agg_func: Callable[[Column | str], Column],
) -> DataFrame:
    """Aggregate a key's preceding rows within the current slice (``_in_slice``) and earlier slices (``_carried``)."""
    partitioned_df = _range_partition(df, keys, order_by)
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(agg_func(value).alias("_carried"))
        .withColumn("_carried", agg_func("_carried").over(preceding_slices))
        .filter(col("_carried").isNotNull())
    )
    scanned_df = partitioned_df.withColumn(
        "_in_slice", agg_func(value).over(preceding_rows)
    )
    # Safe to broadcast: only a slice's first key can continue from an earlier slice, so there is at most one row each.
    return lookup(scanned_df, broadcast(carryover_df), [*keys, "_slice"])


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
