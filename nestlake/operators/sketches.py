"""Approximate aggregations using fixed-size, mergeable sketches."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    pmod,
    spark_partition_id,
)

# A frequent-items sketch that tracks k items has a maximum error of 3.5 / k times the input row count.
_ERROR_FACTOR = 3.5

# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return every non-null value found in at least ``min_share`` of the rows, with an ``estimate`` of its count.

    The error is at most a quarter of that share, and values with less than half of it are never returned. Each task
    shuffles one sketch, regardless of the column's cardinality.
    """
    tolerance = min_share / 4
    max_items_tracked = ceil(_ERROR_FACTOR / tolerance)
    grouped_df = df.select(
        col(column).alias("value"),
        pmod(spark_partition_id(), _MERGE_GROUPS).alias("group"),
    )
    partial_sketches_df = (
        grouped_df.dropna()
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    # Spark can't combine zero sketches. Group by a constant key so that empty tasks skip the aggregation.
    return (
        partial_sketches_df.groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("rows").alias("rows"),
        )
        .select(
            "rows", inline(expr(f"approx_top_k_estimate(sketch, {max_items_tracked})"))
        )
        .filter(col("count") >= col("rows") * (min_share - tolerance))
        .select(col("item").alias(column), col("count").alias("estimate"))
    )
