"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.functions.sql import exprs
from wattledger.operators.keyed import match
from wattledger.session import checkpoint


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Given edges (node, other), return each `node` with its component's minimum node as `other`.

    The minimum node itself has no row. Each step is an aggregation and a join, so no task collects
    a node's adjacency list, and the number of steps is logarithmic in the component size.
    """
    edges_df = checkpoint(
        input_edges_df.filter("node != other")
        .selectExpr("greatest(node, other) AS node", "least(node, other) AS other")
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_small_star(_large_star(edges_df)))
    return edges_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(*exprs("min(other) AS least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "other")
    joined_df = match(edges_df, min_neighbours_df, ["other"], "left")
    return joined_df.selectExpr("node", "coalesce(least, other) AS other")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    return (
        match(edges_df, _min_neighbours(edges_df), ["node"])
        .selectExpr("IF(other = least, node, other) AS node", "least AS other")
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbours."""
    return (
        edges_df.selectExpr("stack(2, node, true, other, false) AS (node, is_upper)")
        .groupBy("node")
        .agg(*exprs("bool_or(is_upper) AND count(*) > 1 AS is_unsettled"))
        .filter("is_unsettled")
        .count()
        == 0
    )
