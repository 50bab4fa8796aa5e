"""Connected components by alternating large-star and small-star steps.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond" (2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from adloom.operators.keys import join_skewed
from adloom.sinks.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each node to the smallest node in its component, given edges (node, root) with node > root.

    The smallest node has no row of its own. Each step is a min aggregation and a join, so adjacency lists
    are never collected. The number of iterations grows with the logarithm of the component size.
    """
    edges = scratch.stage(edges.distinct())
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("root", "node"))
        large_star = join_skewed(
            edges,
            _find_min_neighbours(symmetric_edges).withColumnRenamed("node", "root"),
            ["root"],
        )
        large_star = large_star.selectExpr("node", "least AS root")
        small_star = join_skewed(large_star, _find_min_neighbours(large_star), ["node"])
        edges = scratch.stage(
            small_star.selectExpr(
                "if(root = least, node, root) AS node", "least AS root"
            ).distinct()
        )
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(least("node", F.min("root")).alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg(expr("bool_or(points) AND count(*) > 1 AS open"))
        .filter("open")
        .count()
        == 0
    )
