"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and a path converges in a number of iterations logarithmic in its length. Neighbours
are only aggregated, never collected, so there is no limit on node degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.joins import adaptive_join
from fundlake.storage.scratch import Scratch


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to its ``root``, the smallest node in its connected component.

    ``edges`` has the columns ``node`` and ``other``. Root nodes get no row of their own.
    """
    scratch = Scratch(edges.sparkSession)
    edges = edges.where("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    while True:
        # Invariant: every edge points from the larger node to the smaller one.
        edges = scratch.materialize(edges.distinct())
        if _is_star_forest(edges):
            return edges.withColumnRenamed("other", "root")
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, points_down)"
    )
    node_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(points_down) AND count(*) > 1 AS tangled")
    )
    return node_flags.where("tangled").isEmpty()


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``: the minimum of the node in ``endpoint_col`` and that node's neighbours."""
    min_neighbours = edges.groupBy(F.expr(f"node AS {endpoint_col}")).agg(
        F.expr("min(other) AS lowest")
    )
    return adaptive_join(edges, min_neighbours, [endpoint_col], "left").selectExpr(
        "node", "other", f"coalesce(lowest, {endpoint_col}) AS lowest"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "other").selectExpr("node", "lowest AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    return _with_min_neighbour(edges, "node").selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    )
