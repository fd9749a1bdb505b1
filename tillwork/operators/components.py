"""Connected components of a graph represented as an edge list.

Implements the alternating star algorithm (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014): a chain converges in a number of iterations logarithmic in its length, the edge count
never grows, and no node's neighbours are collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.operators.joins import lookup_join
from tillwork.session import staged


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the ``root``, or lowest node, of its component.

    Root nodes have no row of their own.
    """
    endpoint_columns = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_columns).alias("high"),
        F.least(*endpoint_columns).alias("low"),
    )
    edges = staged(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = staged(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _get_min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_column, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to its minimum neighbour."""
    with_min_neighbour = lookup_join(edges, _get_min_neighbours(edges, "low"), "low")
    return with_min_neighbour.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    with_min_neighbour = lookup_join(edges, _get_min_neighbours(edges, "high"), "high")
    return with_min_neighbour.select(
        source_node.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.select(
        F.stack(F.lit(2), "high", F.lit(True), "low", F.lit(False)).alias(
            "node", "points_down"
        )
    )
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("points_down") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
