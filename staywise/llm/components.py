"""Distributed connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.sources.scratch import StagingWorkspace


def find_component_roots(edges: DataFrame, workspace: StagingWorkspace) -> DataFrame:
    """Map each node to the minimum node of its component, given edges from a ``node`` to a smaller ``root``.

    Component roots have no output row. A chain of n nodes takes about log n iterations. Minimum neighbours are
    computed by partial aggregation and staged, so that AQE can split joins skewed by high-degree nodes.
    """
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("root", "node"))
        min_neighbours = workspace.stage(
            symmetric_edges.groupBy("root").agg(
                F.least(F.min("node"), "root").alias("least")
            )
        )
        edges = workspace.stage(
            edges.join(min_neighbours, "root")
            .selectExpr("node", "least AS root")
            .distinct()
        )

        min_neighbours = workspace.stage(
            edges.groupBy("node").agg(F.min("root").alias("least"))
        )
        relinked_edges = (
            edges.join(min_neighbours, "node")
            .filter("root != least")
            .select("root", "least")
        )
        edges = workspace.stage(
            min_neighbours.union(relinked_edges).toDF("node", "root").distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr("node", "true AS has_root").union(
        edges.selectExpr("root", "false")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("degree")
    )
    return degrees.filter("has_root AND degree > 1").isEmpty()
