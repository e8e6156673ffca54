"""Joins that handle dirty and heavily skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from nestlake.functions.text import dedup_key, parse_bigint
from nestlake.session import get_shuffle_partitions

_FILTERING_JOINS = {"semi", "leftsemi", "anti", "leftanti"}
_FULL_JOINS = {"full", "outer", "fullouter"}


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle. A
    table just aggregated by ``keys`` would retain its partitioning and silently disable that optimization. Null-safe
    equality hashes the keys differently, which forces a new shuffle and lets AQE split hot keys.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_on_check_hash(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_keys: Sequence[str] | None = None,
    how: str = "left_anti",
) -> DataFrame:
    """Join rows whose key columns have the same check hash. Defaults to a left anti join.

    ``how`` is any Spark join type, and ``right_keys`` defaults to ``keys``. The join compares the hash input
    directly, which gives the same matches at lower cost and avoids MD5 collisions.
    """
    left = left.withColumn("_check", dedup_key(*keys))
    right = right.withColumn("_check", dedup_key(*(right_keys or keys)))
    join_type = how.lower().replace("_", "")
    if join_type in _FILTERING_JOINS:
        joined = left.join(right.select("_check").distinct(), "_check", how)
    elif join_type in _FULL_JOINS:
        # AQE can split skewed partitions in left and anti joins, but not in a full outer join.
        left_joined = left.join(right, "_check", "left")
        unmatched = right.join(left.select("_check"), "_check", "left_anti")
        joined = left_joined.union(left.limit(0).join(unmatched, "_check", "right"))
    else:
        joined = left.join(right, "_check", how)
    return joined.drop("_check")


def anti_join_on_numeric_key(
    rows: DataFrame, text_key: str, table: DataFrame, numeric_key: str
) -> DataFrame:
    """Return rows whose ``text_key``, parsed as an integer, has no match in ``table``. Unparseable keys never match."""
    existing_keys = table.select(col(numeric_key).alias("_known"))
    return rows.join(
        existing_keys, parse_bigint(text_key) == col("_known"), "left_anti"
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = 1000
) -> DataFrame:
    """Run a salted inner join for keys that may be skewed on both sides, where small inputs produce a huge output.

    AQE detects skew from input sizes only, so each key's matches are split into tiles of about ``tile_rows``
    rows per side and distributed across tasks. Keys with fewer rows fit in one tile and are not replicated.
    Both sides are read twice; materialize them if they are expensive to compute.
    """

    def count_salt_buckets(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(key).agg(ceil(count("*") / tile_rows).alias(output_col))

    bucket_counts = count_salt_buckets(left, "_rows").join(
        count_salt_buckets(right, "_columns"), key
    )
    num_partitions = get_shuffle_partitions(left.sparkSession)

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            lookup(df, bucket_counts, [key], "inner")
            .withColumn(salt_col, pmod(xxhash64(*df.columns), col(salt_col)))
            .withColumn(replica_col, explode(sequence(lit(0), col(replica_col) - 1)))
            .repartition(num_partitions, key, "_rows", "_columns")
        )

    joined = add_salt(left, "_rows", "_columns").join(
        add_salt(right, "_columns", "_rows"), [key, "_rows", "_columns"]
    )
    return joined.drop("_rows", "_columns")
