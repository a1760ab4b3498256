"""Connected components by alternating large-star and small-star steps.

Based on Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce
and Beyond" (SoCC 2014). Each iteration roughly halves path lengths and never increases the edge
count. Both steps are a min aggregation followed by a join, so no single task has to hold an entire
component or all edges of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgeline.operators.joins import enrich_left, skew_join
from pledgeline.scratch import materialize_narrow


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return enrich_left(edges, min_neighbours, ["low"]).select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        skew_join(edges, _min_neighbours(edges), ["high"])
        .select(high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points_down").alias("leaf"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("leaf") == 1) & (F.col("n") > 1)).isEmpty()


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    The smallest node of each component is omitted from the result. Edges are undirected, and
    edges with a null endpoint are ignored.
    """
    edges = (
        df.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    edges = materialize_narrow(edges, "edges")
    while not _is_star_forest(edges):
        edges = materialize_narrow(_small_star(_large_star(edges)), "edges")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
