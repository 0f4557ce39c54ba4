"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step aggregates a minimum per node and joins it back, so no task has to hold an adjacency list
or a whole component in memory. Every iteration is materialized to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.relational import join_aggregate
from cohortflow.storage import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph given as a two-column edge list.

    The result maps each `node` to its `root`, the smallest node in its component. Roots themselves
    have no row.
    """
    edges = materialize(_canonicalize_edges(edge_list.toDF("a", "b")))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _canonicalize_edges(pairs: DataFrame) -> DataFrame:
    ordered = pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    return ordered.where("high != low").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, as `node` and `other`."""
    both_directions = "inline(array(struct(high AS node, low AS other), struct(low AS node, high AS other)))"
    return edges.selectExpr(both_directions)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        _symmetrize_edges(edges)
        .groupBy(F.col("node").alias("low"))
        .agg(F.min("other").alias("target"))
    )
    return join_aggregate(edges, min_neighbours, ["low"]).selectExpr(
        "high", "least(low, target) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("b"))
    joined = join_aggregate(edges, min_neighbours, ["high"])
    return _canonicalize_edges(joined.selectExpr("IF(low = b, high, low) AS a", "b"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbour."""
    not_converged = F.expr("count(*) > 1 AND min(other) < node").alias("unsettled")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(not_converged)
        .where("unsettled")
        .isEmpty()
    )
