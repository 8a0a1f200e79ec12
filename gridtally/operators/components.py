"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the
number of edges never grows. Neighbourhoods are only aggregated, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least

from gridtally.operators.joins import lookup_join
from gridtally.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node of its component. Roots are omitted.

    ``edges`` must have two columns of the same orderable type. Edge direction is ignored.
    """
    src, dst = edges.columns
    current_edges = materialize(
        edges.select(greatest(src, dst).alias("node"), least(src, dst).alias("root"))
        .filter("node <> root")
        .distinct(),
        "components",
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(_large_star(current_edges)), "components"
        )
    return current_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return lookup_join(edges, min_neighbours, "root").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    return (
        lookup_join(edges, min_neighbours, "node", "inner")
        .selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), expr("bool_or(neighbour < node) AS is_leaf"))
        .filter("is_leaf AND degree > 1")
        .isEmpty()
    )
