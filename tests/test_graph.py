"""Test the graph algorithms against brute force on a single graph composed of edge-case subgraphs."""

import random
from functools import cache

import pytest
from pyspark.sql.functions import spark_partition_id

from nestlake.operators import graph
from tests.brute_force import shortest_distances
from tests.helpers import row_multiset, make_df


def make_test_edges():
    rng = random.Random(0)
    random_edges = [
        (f"t{rng.randrange(30)}", f"t{rng.randrange(30)}") for _ in range(40)
    ]
    dag = [
        tuple(f"d{node:02}" for node in sorted(rng.sample(range(30), 2)))
        for _ in range(70)
    ]
    chain = [(f"c{i}", f"c{i + 1}") for i in range(70)]
    cycle = [(f"r{i}", f"r{(i + 1) % 6}") for i in range(6)] + [
        ("into ring", "r0"),
        ("r3", "out of ring"),
    ]
    star = [(f"s{i}", "hub") for i in range(60)] + [("hub", "")]
    return sorted(
        {
            edge
            for edge in random_edges + dag + chain + cycle + star
            if edge[0] != edge[1]
        }
    )


EDGES = make_test_edges()
NODES = sorted(
    {node for edge in EDGES for node in edge} | {"alone", *[f"t{i}" for i in range(30)]}
)
SUCCESSORS = {
    node: [target for source, target in EDGES if source == node] for node in NODES
}
DISTANCES = {node: shortest_distances(EDGES, node) for node in NODES}


@pytest.fixture
def nodes(spark):
    return make_df(spark, "node string", NODES)


@pytest.fixture
def edges(spark):
    return make_df(spark, "source string, target string", EDGES)


def spy_on_helper(monkeypatch, name, **kwargs):
    """Patch a graph helper to run with ``kwargs`` and return a list that records each call's result."""
    helper, results = getattr(graph, name), []

    def spy(*args):
        results.append(helper(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(graph, name, spy)
    return results


def test_shortest_paths(edges):
    expected = [
        (source, target, hops)
        for source in NODES
        for target, hops in DISTANCES[source].items()
        if hops
    ]
    assert row_multiset(graph.shortest_paths(edges)) == row_multiset(expected)


def test_nearest_goal(spark, edges):
    goals = ["c70", "c5", "d28", "d29", "d20", "t3", "t7", "out of ring", "alone"]
    reachable_goals = {
        node: [
            (DISTANCES[node][goal], goal) for goal in goals if goal in DISTANCES[node]
        ]
        for node in NODES
    }
    expected = [
        (node, *min(candidates))
        for node, candidates in reachable_goals.items()
        if candidates
    ]
    assert row_multiset(
        graph.nearest_goal(edges, make_df(spark, "node string", goals))
    ) == row_multiset(expected)


def test_longest_paths(nodes, edges):
    cycle_nodes = {source for source, target in EDGES if source in DISTANCES[target]}

    @cache
    def get_longest_path_length(node):
        return max(
            [1 + get_longest_path_length(target) for target in SUCCESSORS[node]],
            default=0,
        )

    expected = [
        (
            node,
            (
                None
                if cycle_nodes & DISTANCES[node].keys()
                else get_longest_path_length(node)
            ),
        )
        for node in NODES
    ]
    assert row_multiset(graph.longest_paths(nodes, edges)) == row_multiset(expected)


def test_longest_paths_prunes_resolved_nodes_in_deep_graph_without_linear_chains(
    spark, monkeypatch
):
    num_layers = 32
    layered_edges = [
        (f"{a}{i}", f"{b}{i - 1}")
        for i in range(1, num_layers)
        for a in "lr"
        for b in "lr"
    ]
    expected = [(f"{side}{i}", i) for i in range(num_layers) for side in "lr"]
    nodes_df = make_df(spark, "node string", [node for node, _ in expected])
    materialized_dfs = spy_on_helper(monkeypatch, "materialize")

    assert row_multiset(
        graph.longest_paths(
            nodes_df, make_df(spark, "source string, target string", layered_edges)
        )
    ) == row_multiset(expected)
    assert (
        materialized_dfs[4].filter("source = 'l0'").isEmpty()
        and materialized_dfs[-1].count() < 10
    )


@pytest.mark.usefixtures("as_if_large")
def test_shortest_paths_avoids_partition_skew_on_hub_node(spark, monkeypatch):
    star = [(f"in{i}", "hub") for i in range(100)] + [
        ("hub", f"out{i}") for i in range(100)
    ]
    joined_dfs = spy_on_helper(monkeypatch, "tiled_join", tile_rows=10)

    assert (
        graph.shortest_paths(
            make_df(spark, "source string, target string", star)
        ).count()
        == 100 * 100 + 200
    )
    assert (
        max(
            row["count"]
            for row in joined_dfs[0].groupBy(spark_partition_id()).count().collect()
        )
        < 0.3 * 100 * 100
    )


def test_connected_components(nodes, edges):
    undirected_edges = EDGES + [edge[::-1] for edge in EDGES]
    components = {node: shortest_distances(undirected_edges, node) for node in NODES}
    expected = [
        (node, min(component), len(component)) for node, component in components.items()
    ]
    assert row_multiset(graph.connected_components(nodes, edges)) == row_multiset(
        expected
    )


@pytest.mark.parametrize("iterations", [0, 1, 6])
def test_page_rank(nodes, edges, iterations):
    scores = dict.fromkeys(NODES, 1 / len(NODES))
    for _ in range(iterations):
        previous_scores = scores
        scores = dict.fromkeys(NODES, 0.15 / len(NODES))
        for node, score in previous_scores.items():
            for target in SUCCESSORS[node] or NODES:
                scores[target] += 0.85 * score / len(SUCCESSORS[node] or NODES)
    assert dict(graph.page_rank(nodes, edges, iterations).collect()) == pytest.approx(
        scores, rel=1e-10
    )
