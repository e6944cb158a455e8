"""Connected components of a graph stored as an edge list.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Neither step adds edges, paths shrink
geometrically, and a node's neighbours are only aggregated, never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.operators.joins import lookup
from tallyhall.operators.sizes import reusable
from tallyhall.sources.scratch import materialize


def component_roots(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component."""
    oriented_edges = edges.filter(f"{src_col} != {dst_col}").select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    graph = materialize(oriented_edges.distinct())
    while not _is_star_forest(graph):
        graph = materialize(_small_star(reusable(_large_star(graph))))
    return graph.toDF("node", "root")


def _get_min_neighbours(graph: DataFrame, node_col: str) -> DataFrame:
    return graph.groupBy("high").agg(F.min("low")).toDF(node_col, "least")


def _large_star(graph: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    joined_df = lookup(
        graph, _get_min_neighbours(graph, "low"), ["low"], spread_by=["high"]
    )
    return joined_df.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    joined_df = lookup(
        graph, _get_min_neighbours(graph, "high"), ["high"], spread_by=["low"]
    )
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(graph: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has exactly one edge."""
    endpoints = graph.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1").alias("open")
    )
    return nodes.filter("open").isEmpty()
