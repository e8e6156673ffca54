"""Cluster repositories by package manager usage."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from nestlake.functions.arrays import array_literal
from nestlake.scratch import checkpoint
from nestlake.sources.literals import create_literal_df

# Maps each cluster ID to the mean share of each package manager.
Centroids = dict[int, dict[str, float]]


@dataclass(frozen=True)
class StackClusters:
    """Cluster assignments per repository (``members``) and mean package manager shares per cluster (``profiles``)."""

    members: DataFrame
    profiles: DataFrame


def cluster_stacks(
    facts: DataFrame, clusters: int = 8, max_iter: int = 20, tolerance: float = 0.01
) -> StackClusters:
    """Cluster repositories with k-means, using each package manager's share of their libraries as features.

    Initialization groups repositories by their dominant manager among the most used ones. No iteration increases the
    sum of squared errors (SSE), so the result is at least as good as that grouping, and no random seed is needed.
    Stops early when the relative decrease in SSE is no greater than ``tolerance``.
    """
    profiles = checkpoint(_build_profiles(facts))
    totals = (
        profiles.select(inline("profile"))
        .groupBy("gerenciador_id")
        .agg(F.sum("count").alias("total"))
    )
    top_managers = sorted(
        r.gerenciador_id
        for r in totals.orderBy(desc("total"), "gerenciador_id").take(clusters)
    )
    centroids = {
        cluster: {str(manager): 1.0} for cluster, manager in enumerate(top_managers)
    }
    previous_sse = float("inf")
    for _ in range(max(max_iter, 1)):
        assignments = profiles.withColumn("cluster", _find_nearest_cluster(centroids))
        centroids, sse = _compute_centroids(assignments)
        if sse >= previous_sse * (1 - tolerance):
            break
        previous_sse = sse
    rows = [
        (cluster, int(manager), share)
        for cluster, means in centroids.items()
        for manager, share in means.items()
    ]
    return StackClusters(
        assignments.select("repositorio_id", "libraries", "cluster"),
        create_literal_df(
            facts.sparkSession,
            rows,
            "cluster int, gerenciador_id bigint, mean_share double",
        ),
    )


def _build_profiles(facts: DataFrame) -> DataFrame:
    """Compute each repository's total library count, with the count and share for each package manager it uses."""
    usages = (
        facts.select("repositorio_id", "gerenciador_id", "biblioteca_id")
        .dropna()
        .distinct()
    )
    profile = sort_array(collect_list(struct("gerenciador_id", "count")))
    return (
        usages.groupBy("repositorio_id", "gerenciador_id")
        .count()
        .groupBy("repositorio_id")
        .agg(F.sum("count").alias("libraries"), profile.alias("profile"))
        .withColumn(
            "profile",
            transform(
                "profile", lambda m: m.withField("share", m["count"] / col("libraries"))
            ),
        )
    )


def _find_nearest_cluster(centroids: Centroids) -> Column:
    """Return the cluster nearest to ``profile``. The profile's norm is constant across clusters, so it is omitted."""
    centroid_records = [
        {
            "cluster": cluster,
            "means": centroid,
            "squared_length": sum(share**2 for share in centroid.values()),
        }
        for cluster, centroid in centroids.items()
    ]
    model = array_literal(
        centroid_records,
        "struct<cluster int, means map<string, double>, squared_length double>",
    )

    def compute_distance(centroid: Column) -> Column:
        def accumulate(acc: Column, manager: Column) -> Column:
            mean = try_element_at(centroid.means, manager.gerenciador_id.cast("string"))
            return acc - 2 * manager.share * coalesce(mean, lit(0.0))

        return struct(
            aggregate("profile", centroid.squared_length, accumulate),
            centroid.cluster.alias("cluster"),
        )

    return array_min(transform(model, compute_distance)).cluster


def _compute_centroids(assignments: DataFrame) -> tuple[Centroids, float]:
    """Compute the centroids and sum of squared errors, collecting one row per cluster and package manager."""
    sums = (
        assignments.select("cluster", posexplode("profile"))
        .groupBy("cluster", "col.gerenciador_id")
        .agg(
            F.sum("col.share"), F.sum(col("col.share") ** 2), count_if(col("pos") == 0)
        )
        .collect()
    )
    cluster_sizes = Counter()
    centroids = defaultdict(dict)
    sse = 0.0
    for cluster, *_, repository_count in sums:
        cluster_sizes[cluster] += repository_count
    for cluster, manager, share_sum, sum_of_squares, _ in sums:
        centroids[cluster][str(manager)] = share_sum / cluster_sizes[cluster]
        sse += max(sum_of_squares - share_sum**2 / cluster_sizes[cluster], 0.0)
    return dict(centroids), sse
