"""Graph algorithms on ``nodes`` (``node``) and distinct ``edges`` (``source``, ``target``) without self-loops.

Node IDs are non-null strings; :func:`connected_components` also accepts numeric IDs. Paths may have any length: the
algorithms use path doubling instead of traversing chains one edge at a time.

Intermediate results are materialized to shared storage, so losing an executor recomputes at most a few steps. They are
written as tables because a checkpoint retains Spark's size estimate, which every join squares until the number grows
large enough to stall query planning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from nestlake.operators.joins import lookup, tiled_join
from nestlake.operators.relational import union_all
from nestlake.scratch import materialize
from nestlake.sources.literals import create_literal_df

Aggregate = Callable[[Column | str], Column]

# Hop counts double indefinitely on a cycle. This cap exceeds any real path length, so it does not affect results.
_ENDLESS = 1 << 60

_ITERATIONS_PER_SAVE = 5


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every reachable ``target`` other than itself.

    Uses path doubling: once all paths of up to *k* hops are known, any longer path of up to 2 *k* hops is a path of
    exactly *k* hops followed by a known path. A tiled join distributes paths through high-degree nodes across tasks.
    """
    paths = edges.select("source", "target", lit(1).alias("hops"))
    stride = 1
    while not (frontier := paths.filter(F.col("hops") == stride)).isEmpty():
        suffixes = paths.select(
            F.col("source").alias("via"),
            "target",
            (F.col("hops") + stride).alias("hops"),
        )
        extended = tiled_join(
            frontier.select("source", F.col("target").alias("via")), suffixes, "via"
        ).drop("via")
        candidates = paths.unionByName(
            extended.filter(F.col("source") != F.col("target"))
        )
        paths = materialize(
            candidates.groupBy("source", "target").agg(F.min("hops").alias("hops"))
        )
        stride *= 2
    return paths


def nearest_goal(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the nearest ``goal`` and ``hops`` per ``node`` that is or reaches a goal. Ties go to the smallest ID."""
    labels = goals.select(
        F.col("node").alias("source"), _build_label(0, F.col("node").alias("goal"))
    )
    best_paths = _propagate_until_converged(
        edges, labels, F.min, goes_on="improved"
    ).filter(F.col("target").isNull())
    return best_paths.select(
        F.col("source").alias("node"), F.col("label.hops").cast("int"), "label.goal"
    )


def longest_paths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``hops`` of its longest outgoing path, or null if it is on or reaches a cycle.

    Once an iteration closes no edges, every remaining open edge leads to a cycle.
    """
    state = _propagate_until_converged(
        edges,
        nodes.select(F.col("node").alias("source"), _build_label(0)),
        F.max,
        goes_on="closed",
    )
    hops = when(count("target") == 0, F.max("label.hops")).cast("int")
    return state.groupBy(F.col("source").alias("node")).agg(hops.alias("hops"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (smallest node ID) and ``component_size``, ignoring edge direction.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node follows the minimum-hash neighbour mapping
    twice and merges into the resulting node. This shrinks any graph by a constant factor per iteration.
    """
    mappings = []
    while not edges.isEmpty():
        min_neighbours = _find_min_hash_neighbours(edges, seed=len(mappings))
        mapping = materialize(_relabel_nodes(min_neighbours, "into", min_neighbours))
        mappings.append(mapping)
        merged = _relabel_nodes(
            _relabel_nodes(edges, "source", mapping), "target", mapping
        ).filter("source != target")
        undirected = merged.select(
            least("source", "target"), greatest("source", "target")
        )
        edges = materialize(undirected.toDF("source", "target").distinct())
    assignments = nodes.select("node", F.col("node").alias("into"))
    if mappings:
        final_mapping = mappings.pop()
        for mapping in reversed(mappings):
            final_mapping = _relabel_nodes(mapping, "into", final_mapping)
        assignments = materialize(_relabel_nodes(assignments, "into", final_mapping))
    components = assignments.groupBy("into").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return lookup(assignments, components, ["into"]).drop("into")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score``. Dangling nodes distribute their score across all nodes.

    Each score is the sum of incoming edge contributions plus a uniform base score. The base is stored under a null
    sentinel node, which represents all nodes at either end of an edge. Each iteration therefore needs one join and one
    aggregation, with no separate pass for a global total.
    """
    node_count = max(nodes.count(), 1)
    edge_degrees = lookup(
        edges, edges.groupBy("source").count(), ["source"]
    ).withColumnRenamed("source", "node")
    weights = materialize(
        edge_degrees.cube("node", "target").agg(
            F.sum(damping / F.col("count")).alias("weight")
        )
    )
    ranks = create_literal_df(
        nodes.sparkSession, [(None, 1 / node_count)], "node string, value double"
    )
    contribution_sum = F.sum(F.col("weight") * F.col("value"))
    # Scores sum to 1, so the base is the rank left after edge contributions, divided evenly among the nodes.
    new_rank = when(
        F.col("target").isNull(), (1 - contribution_sum) / node_count
    ).otherwise(contribution_sum)
    for iteration in range(1, iterations + 1):
        ranks = (
            lookup(weights, ranks, ["node"], "inner")
            .groupBy("target")
            .agg(new_rank)
            .toDF("node", "value")
        )
        if iteration % _ITERATIONS_PER_SAVE == 0 or iteration == iterations:
            ranks = materialize(ranks)
    base = coalesce(
        ranks.filter(F.col("node").isNull()).select("value").scalar(),
        lit(1 / node_count),
    )
    return lookup(nodes, ranks, ["node"]).select(
        "node", (base + coalesce("value", lit(0.0))).alias("score")
    )


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the node with the minimum hash among itself and its neighbours, as ``into``."""
    hashed = [
        struct(xxhash64(lit(str(seed)), col), F.col(col).alias("into"))
        for col in ("source", "target")
    ]
    endpoints = edges.select(
        explode(array("source", "target")).alias("node"), least(*hashed).alias("lowest")
    )
    return endpoints.groupBy("node").agg(F.min("lowest").into.alias("into"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` using ``mapping``, leaving unmapped IDs unchanged."""
    joined = lookup(df, mapping.toDF(column, "_into"), [column])
    return joined.withColumn(column, coalesce("_into", column)).drop("_into")


def _build_label(hops: int, *extra_fields: Column) -> Column:
    return struct(lit(hops).cast("bigint").alias("hops"), *extra_fields).alias("label")


def _propagate_until_converged(
    edges: DataFrame, labels: DataFrame, agg_func: Aggregate, goes_on: str
) -> DataFrame:
    """Repeat :func:`_propagate_labels` until no row has the flag column named by ``goes_on`` set.

    A state row with a ``target`` is an open (unresolved) edge spanning ``label.hops`` hops. A row with a null target
    holds the best known path from its ``source``. A node with no incident open edges is settled: its row stays in the
    table where it was last materialized and is excluded from later iterations.
    """
    state = edges.select("source", "target", _build_label(1)).unionByName(
        labels, allowMissingColumns=True
    )
    settled_dfs = []
    while True:
        next_state = materialize(_propagate_labels(state, agg_func))
        if next_state.filter(goes_on).isEmpty():
            return union_all([*settled_dfs, next_state]).select(*state.columns)
        settled_dfs.append(next_state.filter("settled"))
        state = next_state.filter("NOT settled").select(*state.columns)


def _propagate_labels(state: DataFrame, agg_func: Aggregate) -> DataFrame:
    """Propagate labels backward along open edges and compress paths. Set ``improved``, ``closed`` and ``settled``.

    An edge closes when its target has no outgoing open edges, and bypasses a target that has exactly one (pointer
    jumping). Chain lengths therefore halve in each iteration, and the edge count never grows.
    """
    is_open = F.col("target").isNotNull()
    out_degree = F.col("exits")
    targets = state.groupBy("source").agg(
        count("target").alias("exits"),
        F.max("target").alias("exit"),
        F.max(when(is_open, F.col("label"))).alias("exit_label"),
        agg_func(when(~is_open, F.col("label"))).alias("target_label"),
    )

    def extend_label(label_col: str) -> Column:
        hops = least(F.col("label.hops") + F.col(f"{label_col}.hops"), lit(_ENDLESS))
        return F.col(label_col).withField("hops", hops).alias("label")

    shortcut = struct(F.col("exit").alias("target"), extend_label("exit_label"))
    open_edge = when(out_degree > 1, struct("target", "label")).when(
        out_degree == 1, shortcut
    )
    propagated_label = struct(lit(None).alias("target"), extend_label("target_label"))
    edges = lookup(
        state.filter(is_open), targets.withColumnRenamed("source", "target"), ["target"]
    )
    messages = edges.select(
        "source",
        inline(array(open_edge, propagated_label)),
        (out_degree == 0).alias("closed"),
    )
    previous = state.filter(~is_open).withColumn("known_label", F.col("label"))
    active = state.filter(is_open).select(
        explode(array("source", "target")).alias("source")
    )
    rows = union_all(
        [
            messages.filter(F.col("label").isNotNull()),
            previous,
            active.withColumn("in_use", lit(True)),
        ]
    )
    merged = rows.groupBy("source", "target").agg(
        agg_func("label").alias("label"),
        (~is_open & ~agg_func("label").eqNullSafe(agg_func("known_label"))).alias(
            "improved"
        ),
        bool_or("closed").alias("closed"),
        (~is_open & (count("in_use") == 0)).alias("settled"),
    )
    return merged.filter(F.col("label").isNotNull())
