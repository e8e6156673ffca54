"""Similarity joins and frequent pair mining without a cross join. All results are exact."""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    get,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    posexplode,
    sort_array,
    struct,
    substr,
    xxhash64,
)

from nestlake.functions.text import ascii_lower, fingerprint
from nestlake.operators.joins import lookup, tiled_join
from nestlake.operators.relational import repeat_rows
from nestlake.scratch import checkpoint, materialize
from nestlake.session import run_concurrently


def find_names_within_one_edit(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the pairs of names whose edit ``distance``, ignoring ASCII case, is 0 or 1.

    Each input is a single column of distinct names. Matching names become equal when at most one character is deleted
    from each, so an equi-join on these deletion variants finds every pair that needs to be compared.
    """
    (left_col,), (right_col,) = left_df.columns, right_df.columns
    variant_dfs = run_concurrently(
        left_df.sparkSession,
        *[
            partial(_hash_deletion_variants, names_df)
            for names_df in (left_df, right_df)
        ],
    )
    # Replicate and shuffle only the hashes. Join the names back after deduplicating the candidates.
    candidates_df = tiled_join(
        variant_dfs[0].toDF("_left", "_form"),
        variant_dfs[1].toDF("_right", "_form"),
        "_form",
    )
    candidates_df = candidates_df.select("_left", "_right").distinct()
    for names_df, join_key in ((left_df, "_left"), (right_df, "_right")):
        candidates_df = candidates_df.join(
            names_df.withColumn(join_key, xxhash64(*names_df.columns)), join_key
        )
    distance = levenshtein(ascii_lower(left_col), ascii_lower(right_col), threshold=1)
    pairs_df = candidates_df.select(left_col, right_col, distance.alias("distance"))
    return pairs_df.filter(col("distance") >= 0).distinct()


def find_similar_sets(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Return pairs ``id_a`` < ``id_b`` with Jaccard ``similarity`` >= ``threshold``, and their ``shared`` item count.

    ``sets_df`` has a unique ``id`` and a non-empty array of distinct ``items``. Identical sets are deduplicated
    before comparison.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    fingerprinted_df = materialize(
        sets_df.select("id", "items", fingerprint(sort_array("items")).alias("set"))
    )
    distinct_df = _sort_items_by_frequency(
        fingerprinted_df.groupBy("set").agg(first("items").alias("items"))
    )
    self_matches_df = distinct_df.select(
        col("set").alias("set_a"), col("set").alias("set_b"), F.size("items"), lit(1.0)
    )
    matches_df = _find_similar_pairs(distinct_df, Fraction(str(threshold))).union(
        self_matches_df
    )

    def select_ids(side: str) -> DataFrame:
        return fingerprinted_df.select(
            col("set").alias(f"set_{side}"), col("id").alias(f"id_{side}")
        )

    pairs_df = tiled_join(
        checkpoint(matches_df.join(select_ids("a"), "set_a")), select_ids("b"), "set_b"
    )
    return pairs_df.filter(
        (col("set_a") != col("set_b")) | (col("id_a") < col("id_b"))
    ).select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        col("shared").cast("bigint"),
        "similarity",
    )


def find_frequent_pairs(
    sets_df: DataFrame, min_support: float, min_count: int = 2
) -> DataFrame:
    """Return frequent pairs ``item_a`` < ``item_b`` with their co-occurrence count (``together``) and ``lift``.

    ``sets_df`` has a unique ``id`` and an array of distinct ``items``. Only frequent items can form a frequent pair,
    and there are at most (mean set size / ``min_support``) of them at any scale. So infrequent items are pruned first
    and identical baskets are merged. Pairs are then counted map-side, with large baskets split across tasks,
    and only the counts are shuffled.
    """
    sets_df = checkpoint(sets_df)
    total_sets = sets_df.count()
    required_count = max(min_count, ceil(Fraction(str(min_support)) * total_sets))
    exploded_df = sets_df.select("id", explode("items").alias("item"))
    frequent_items_df = materialize(
        exploded_df.groupBy("item").count().filter(col("count") >= required_count)
    )
    baskets_df = (
        lookup(exploded_df, frequent_items_df, ["item"], "left_semi")
        .groupBy("id")
        .agg(sort_array(collect_list("item")).alias("items"))
        .groupBy("items")
        .agg(count("*").alias("copies"))
    )
    later_items = F.slice("items", col("place") + 2, F.size("items"))
    pairs_df = (
        repeat_rows(baskets_df, F.size("items"), "place")
        .select(
            get("items", col("place")).alias("item_a"),
            explode(later_items).alias("item_b"),
            "copies",
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("copies").alias("together"))
        .filter(col("together") >= required_count)
    )
    for side in "ab":
        pairs_df = pairs_df.join(
            frequent_items_df.toDF(f"item_{side}", f"count_{side}"), f"item_{side}"
        )
    lift = (
        col("together").cast("double")
        * total_sets
        / (col("count_a").cast("double") * col("count_b"))
    )
    return pairs_df.select("item_a", "item_b", "together", lift.alias("lift"))


def _hash_deletion_variants(names: DataFrame) -> DataFrame:
    """Pair each name's hash with the hash of each of its lowercase variants with at most one character deleted."""
    lowercase_name = col("_folded")
    position = col("_place")
    # Deleting any character in a run of identical characters gives the same variant, so only delete the last one.
    is_run_end = substr(lowercase_name, position + 1, lit(1)) != substr(
        lowercase_name, position + 2, lit(1)
    )
    return materialize(
        names.select(
            xxhash64(*names.columns).alias("_name"),
            ascii_lower(*names.columns).alias("_folded"),
        )
        .transform(repeat_rows, length(lowercase_name) + 1, "_place")
        .filter(is_run_end | (position == length(lowercase_name)))
        .select(
            "_name",
            xxhash64(
                concat(
                    left(lowercase_name, position), substr(lowercase_name, position + 2)
                )
            ).alias("_form"),
        )
    )


def _sort_items_by_frequency(sets_df: DataFrame) -> DataFrame:
    """Sort each set's items by the number of sets that contain them, rarest first."""
    exploded_df = sets_df.select("set", explode("items").alias("item"))
    counted_df = lookup(exploded_df, exploded_df.groupBy("item").count(), ["item"])
    sorted_items = sort_array(collect_list(struct("count", "item"))).item
    return checkpoint(counted_df.groupBy("set").agg(sorted_items.alias("items")))


def _find_similar_pairs(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Find similar pairs of distinct sets using prefix and positional filtering (Xiao et al., 2008).

    Similar sets must share an item in their prefixes, which hold their rarest items. Frequent items therefore
    generate no candidates, and the remaining candidates are verified against the full sets.
    """
    overlap_ratio = threshold / (1 + threshold)

    def compute_min_overlap(ratio: Fraction, size: Column) -> Column:
        return F.ceil(size.cast("bigint") * ratio.numerator / ratio.denominator).cast(
            "int"
        )

    def explode_prefix(side: str, ratio: Fraction) -> DataFrame:
        size = F.size("items")
        prefix_items = posexplode(
            F.slice("items", 1, size - compute_min_overlap(ratio, size) + 1)
        ).alias("place", "item")
        return sets_df.select("set", size.alias("size"), prefix_items).selectExpr(
            "item",
            f"set AS set_{side}",
            f"size AS size_{side}",
            f"size - place AS rest_{side}",
        )

    min_overlap = compute_min_overlap(overlap_ratio, col("size_a") + col("size_b"))
    candidates_df = (
        tiled_join(
            explode_prefix("a", 2 * overlap_ratio),
            explode_prefix("b", threshold),
            "item",
        )
        .filter(struct("size_a", "set_a") < struct("size_b", "set_b"))
        .filter(least("rest_a", "rest_b") >= min_overlap)
        .select("set_a", "set_b", "size_a", "size_b")
        .distinct()
    )
    for side in "ab":
        candidates_df = lookup(
            candidates_df,
            sets_df.toDF(f"set_{side}", f"items_{side}"),
            [f"set_{side}"],
            "inner",
        )
    overlaps_df = candidates_df.withColumn(
        "shared", F.size(array_intersect("items_a", "items_b"))
    )
    similarity = col("shared") / (col("size_a") + col("size_b") - col("shared"))
    return overlaps_df.filter(col("shared") >= min_overlap).select(
        "set_a", "set_b", "shared", similarity.alias("similarity")
    )
