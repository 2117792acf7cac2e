"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and paths of any length shrink geometrically. Each step is a per-node
minimum followed by a join, so a node's adjacency list is never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_aggregate
from tillbook.workspace import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots and nodes with only self-loops are omitted.
    """
    src, dst = map(F.col, edges.columns)
    canonical_edges = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    checkpointer = IterationCheckpointer()
    edges = checkpointer.stage(canonical_edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.stage(_small_star(checkpointer.stage(_large_star(edges))))
    return edges.toDF("node", "root")


def _find_min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_column)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = join_aggregate(edges, _find_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    joined = join_aggregate(edges, _find_min_neighbours(edges, "high"), "high")
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(node.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"),
        F.bool_or(F.col("end") == "high").alias("has_smaller"),
    )
    return degrees.filter(F.col("has_smaller") & (F.col("links") > 1)).isEmpty()
