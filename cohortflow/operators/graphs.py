"""Traverse graph paths of any length by pointer jumping.

Each pass advances a node's pointer by several jumps, so the number of passes is logarithmic in the
length of the longest path. Each pass is materialized to shared storage, and no task ever holds a
whole path or component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.relational import join_aggregate, union_all
from cohortflow.storage import materialize

_POINTER_JUMPS_PER_PASS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve each node to its root by following parent pointers.

    `edges` has one row per `node`, with a `parent` struct whose `node` field identifies the parent;
    any other fields are attributes of that parent. The result has `node`, `root` (the last such
    struct on the path) and `hops`. Nodes whose path leads into a cycle are omitted.
    """
    unresolved = materialize(
        edges.selectExpr("node", "parent AS root", "1 AS hops", "false AS settled")
    )
    resolved = []
    while True:
        pointers = union_all([unresolved, *resolved]).selectExpr(
            "node AS via", "struct(*) AS ahead"
        )
        for _ in range(_POINTER_JUMPS_PER_PASS):
            # A resolved node joins on its own key so that a shared root doesn't become a hot key.
            unresolved = (
                unresolved.withColumn("via", F.expr("IF(settled, node, root.node)"))
                .join(pointers, "via", "left")
                .selectExpr(
                    "node",
                    "IF(settled OR ahead IS NULL, root, ahead.root) AS root",
                    "IF(settled OR ahead IS NULL, hops, hops + ahead.hops) AS hops",
                    "settled OR ahead IS NULL OR ahead.settled AS settled",
                )
            )
        updated = materialize(unresolved)
        resolved.append(updated.where("settled"))
        unresolved = updated.where("NOT settled")
        # While any path still leads to a root, every pass resolves the nodes nearest to that root.
        if not updated.selectExpr("any(settled) AND any(NOT settled)").first()[0]:
            return union_all(resolved).drop("settled")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Find the weakly connected components of a graph that may contain cycles.

    `edges` has one row per `node` that links to a `target`. The result has every node and target
    once, as `node`, with the smallest member of its component as `group`.
    """
    # Add self-loops to sink nodes so that every path ends in its component's only cycle.
    targets = edges.selectExpr("target AS node")
    paths = materialize(
        union_all([edges, targets])
        .groupBy("node")
        .agg(F.expr("coalesce(max(target), node) AS target"))
        .withColumn("lowest", F.col("node"))
    )
    while True:
        pointers = paths.selectExpr(
            "node AS target", "target AS beyond", "lowest AS stretch_lowest"
        )
        updated = paths.selectExpr("node", "target", "lowest", "lowest AS label")
        for _ in range(_POINTER_JUMPS_PER_PASS):
            updated = updated.join(pointers, "target").selectExpr(
                "node",
                "beyond AS target",
                "least(lowest, stretch_lowest) AS lowest",
                "stretch_lowest AS label",
                "stretch_lowest = label AS steady",
            )
        paths = materialize(updated)
        # Once consecutive segments of every path share a minimum node, it is the cycle's minimum.
        if paths.where("NOT steady").isEmpty():
            break
    components = paths.groupBy("label").agg(F.min("node").alias("group"))
    return join_aggregate(paths, components, ["label"]).select("node", "group")
