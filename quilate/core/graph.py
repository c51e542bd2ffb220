"""Connected components over an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from quilate.core.scratch import materialize_counting, materialize_if_large
from quilate.core.skew import skew_safe_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` rows for the edges ``(node, smaller)``.

    A component's id is its smallest node, which has no output row of its own. Large-star and
    small-star steps alternate, as in Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014): the edge count never grows, and a chain converges in a logarithmic number of iterations.
    """
    while True:
        next_edges = _small_star(materialize_if_large(_large_star(edges), "links"))
        edges, changed_count = materialize_counting(next_edges, "moved")
        if not changed_count:
            return edges.selectExpr("node", "smaller AS component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("smaller").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if lower."""
    neighbours = _min_neighbours(edges).withColumnRenamed("node", "smaller")
    return skew_safe_join(
        edges, neighbours, ["smaller"], "left", spread_by=["node"]
    ).selectExpr(
        "node",
        "coalesce(smallest, smaller) AS smaller",
        "smallest IS NOT NULL AS moved",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = skew_safe_join(
        edges, _min_neighbours(edges), ["node"], "inner", ["smaller"]
    )
    return joined.groupBy(
        expr("if(smaller = smallest, node, smaller) AS node"),
        col("smallest").alias("smaller"),
    ).agg(expr("bool_or(moved OR smaller <> smallest) AS moved"))
