"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so a high-degree node is partially aggregated before the shuffle
and split by skew handling in the join. The number of steps grows only logarithmically with component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxbeat.operators.combine import explode_records, join_null_safe
from rxbeat.sources.scratch import stage


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add a ``lowest`` column with the minimum of the smaller neighbours of each edge's ``endpoint_col``.

    A plain join would reuse the aggregation's partitioning, and Spark splits a skewed key only when both
    sides are shuffled for the join. The keys of the null-safe join force that shuffle.
    """
    min_neighbours = edges.groupBy(F.col("node").alias(endpoint_col)).agg(
        F.min("root").alias("lowest")
    )
    return join_null_safe(edges, min_neighbours, [endpoint_col], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if it has a smaller one."""
    return _with_min_neighbour(edges, "root").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    edges_with_min = _with_min_neighbour(edges, "node")
    larger_endpoint = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges_with_min.select(
        larger_endpoint.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = explode_records(
        edges,
        [
            {"end": F.col("node"), "is_higher": True},
            {"end": F.col("root"), "is_higher": False},
        ],
    )
    return (
        endpoints.groupBy("end")
        .agg((F.bool_or("is_higher") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between ``node`` and ``root``, return each ``node`` with its smallest reachable node as ``root``.

    The smallest node of a component has no output row. Self-loops and edges with a null endpoint are ignored.
    """
    oriented_edges = edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges = stage(oriented_edges.filter("node > root").distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges
