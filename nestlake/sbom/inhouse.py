"""Dependency graph of repositories linked by in-house packages."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    lit,
    substr,
    transform,
)

from nestlake.operators import graph
from nestlake.operators.joins import lookup
from nestlake.operators.relational import latest
from nestlake.sbom.licenses import DEFAULT_DENY_LIST, with_denied_licenses
from nestlake.sbom.usages import EXPORT_ORDER, LICENSE, extract_repository
from nestlake.scratch import materialize

# A package named inhouse:<repository> is built by that repository.
INHOUSE_PREFIX = "inhouse:"


@dataclass(frozen=True)
class RepositoryGraph:
    """Directed graph with edges from each repository to the other known repositories it depends on."""

    exports: DataFrame
    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def from_documents(
        cls, documents: DataFrame, *extra_columns: Column
    ) -> RepositoryGraph:
        """Build the graph from each document's latest export, combining documents from the same repository.

        ``extra_columns`` are retained in ``exports`` alongside each export's ``node``.
        """
        inhouse_packages = F.filter(
            "packages.name", lambda name: name.startswith(INHOUSE_PREFIX)
        )
        summaries = documents.filter(col("name").contains("/")).select(
            "name",
            *EXPORT_ORDER,
            transform(
                inhouse_packages,
                lambda name: substr(name, lit(len(INHOUSE_PREFIX) + 1)),
            ).alias("uses"),
            *extra_columns,
        )
        latest_exports = latest(summaries, ["name"], EXPORT_ORDER)
        exports = materialize(
            latest_exports.withColumn("node", extract_repository("name")).drop(
                "name", *EXPORT_ORDER
            )
        )
        nodes = exports.select("node").distinct()
        candidate_edges = exports.select(
            col("node").alias("source"), explode("uses").alias("target")
        )
        edges = lookup(
            candidate_edges.filter("source != target"),
            nodes.toDF("target"),
            ["target"],
            "left_semi",
        )
        return cls(exports, nodes, materialize(edges.distinct()))

    def closure(self) -> DataFrame:
        """Return each repository's direct and transitive dependencies with their shortest path lengths."""
        return graph.shortest_paths(self.edges).toDF("repository", "depends_on", "hops")

    def components(self) -> DataFrame:
        """Return the label and size of each repository's connected component."""
        return graph.connected_components(self.nodes, self.edges).withColumnRenamed(
            "node", "repository"
        )

    def upgrade_order(self) -> DataFrame:
        """Assign upgrade waves in topological order, dependencies first. Nodes that reach a cycle are blocked."""
        waves = graph.longest_paths(self.nodes, self.edges).toDF("repository", "wave")
        return waves.withColumn("blocked", col("wave").isNull())

    def criticality(self, iterations: int = 20) -> DataFrame:
        """Return each repository's number of direct dependents and PageRank score."""
        dependents = self.edges.groupBy(col("target").alias("node")).agg(
            count("*").alias("dependents")
        )
        scored = graph.page_rank(self.nodes, self.edges, iterations).join(
            dependents, "node", "left"
        )
        return scored.select(
            col("node").alias("repository"), "dependents", "score"
        ).fillna({"dependents": 0})


def find_inherited_risk(
    documents: DataFrame, deny_list: Iterable[str] = DEFAULT_DENY_LIST
) -> DataFrame:
    """Find repositories with a direct or transitive denied license, and the nearest repository that lists one."""
    distinct_licenses = array_distinct(col("packages")[LICENSE]).alias("licenses")
    repository_graph = RepositoryGraph.from_documents(documents, distinct_licenses)
    licenses = repository_graph.exports.select(
        "node", explode("licenses").alias("license")
    )
    risk_sources = (
        with_denied_licenses(licenses, "license", deny_list).select("node").distinct()
    )
    return graph.nearest_goal(repository_graph.edges, risk_sources).toDF(
        "repository", "hops", "nearest_source"
    )
