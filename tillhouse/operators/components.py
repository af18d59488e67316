"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and paths shrink by a constant factor per iteration. Adjacency lists are never
collected: each step is a ``min`` aggregate and a lookup, so high-degree nodes are split across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from tillhouse.operators.joins import lookup
from tillhouse.session import materialize, replace_materialized


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted."""
    oriented_edges = input_edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize(oriented_edges.filter("high <> low").distinct())
    while not _is_star_forest(edges):
        edges = replace_materialized(edges, _large_star(edges))
        edges = replace_materialized(edges, _small_star(edges))
    return edges.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        lookup(edges, _min_neighbours(edges), ["high"])
        .selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    violation_flags = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS tangled")
    )
    return violation_flags.filter("tangled").isEmpty()
