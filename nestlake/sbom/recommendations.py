"""Predict which libraries a repository will adopt next, so they can be approved in advance.

Uses a mixture model: a repository selects a package manager in proportion to its existing usage, then selects one of
that manager's libraries in proportion to its popularity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from nestlake.operators.joins import lookup
from nestlake.operators.ordered import with_preceding_sum
from nestlake.operators.relational import repeat_rows
from nestlake.scratch import materialize

_PAIR_COLUMNS = ["repositorio_id", "biblioteca_id"]

# Fallback pool of all libraries, for when a repository's package managers yield too few candidates.
_GLOBAL_POOL = "*"
_GLOBAL_POOL_WEIGHT = 1e-3


def recommend(facts: DataFrame, places: int = 10) -> tuple[DataFrame, DataFrame]:
    """Return the top libraries each repository has not used, ranked by the model and by a popularity baseline.

    Both results have ``repositorio_id``, ``place``, ``biblioteca_id`` and ``score``. If a repository uses *n*
    libraries from a pool, its best candidates are among the pool's top *n* + ``places``. Pruning to those gives
    the same result as scoring every library, at a cost linear in the number of fact rows.
    """
    usages = materialize(
        facts.dropna(subset=_PAIR_COLUMNS)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.min("gerenciador_id").alias("manager"))
    )
    pools = array_compact(array(col("manager").cast("string"), lit(_GLOBAL_POOL)))
    pool_usages = usages.select(*_PAIR_COLUMNS, explode(pools).alias("pool"))
    # Without the hint, Spark may broadcast the other side based on its size before it is exploded by rank.
    ranking = _rank_libraries(pool_usages).hint("merge")

    counts = pool_usages.groupBy("repositorio_id", "pool").agg(count("*").alias("held"))
    share = col("held") / F.max("held").over(Window.partitionBy("repositorio_id"))
    weighted = counts.withColumn(
        "weight",
        when(col("pool") == _GLOBAL_POOL, _GLOBAL_POOL_WEIGHT).otherwise(share),
    )
    candidates = materialize(
        lookup(
            repeat_rows(weighted, col("held") + places, "rank"),
            ranking,
            ["pool", "rank"],
            "inner",
        )
        .join(usages, _PAIR_COLUMNS, "left_anti")
        .select(
            *_PAIR_COLUMNS, "pool", (col("weight") * col("popularity")).alias("score")
        )
    )
    model_scores = candidates.groupBy(*_PAIR_COLUMNS).agg(F.max("score").alias("score"))
    return _select_top_k(model_scores, places), _select_top_k(
        candidates.filter(col("pool") == _GLOBAL_POOL), places
    )


def count_hits(recommendations: DataFrame, holdout_facts: DataFrame) -> int:
    """Count the recommended (repository, library) pairs that appear in facts from a later period."""
    return recommendations.join(
        holdout_facts.select(*_PAIR_COLUMNS).distinct(), _PAIR_COLUMNS, "left_semi"
    ).count()


def _rank_libraries(pool_usages: DataFrame) -> DataFrame:
    """Compute each library's usage share and zero-based popularity rank per pool, breaking ties by ID."""
    counts = pool_usages.groupBy("pool", "biblioteca_id").agg(
        (-count("*")).alias("minus_uses"), lit(1).alias("one")
    )
    ranked = with_preceding_sum(
        counts, ["pool"], ["minus_uses", "biblioteca_id"], "one", "rank"
    )
    joined = lookup(ranked, pool_usages.groupBy("pool").count(), ["pool"])
    return joined.select(
        "pool",
        "rank",
        "biblioteca_id",
        (-col("minus_uses") / col("count")).alias("popularity"),
    )


def _select_top_k(scored: DataFrame, places: int) -> DataFrame:
    rank_window = Window.partitionBy("repositorio_id").orderBy(
        desc("score"), "biblioteca_id"
    )
    top_libraries = scored.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= places
    )
    return top_libraries.select("repositorio_id", "place", "biblioteca_id", "score")
