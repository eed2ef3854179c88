"""Connected components using alternating large-star and small-star operations.

See Kiveris et al., Connected Components in MapReduce and Beyond (2014). The edge count never grows, a path
of n nodes converges in about log n iterations, and a node's neighbours are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from playgauge.operators.rows import skew_join
from playgauge.sources.folders import Materializer


def connected_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Map ``(node, other)`` edges to ``(node, root)`` rows, where the root is the component's smallest node.

    Roots have no row of their own. Each iteration is written with ``materializer`` to truncate its lineage.
    """
    oriented_edges = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    high_to_low_edges = materializer(
        oriented_edges.filter(col("node") != col("other")).distinct()
    )
    while not _is_star_forest(high_to_low_edges):
        high_to_low_edges = materializer(_small_star(_large_star(high_to_low_edges)))
    return high_to_low_edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), count("*").alias("degree"))
    )
    return nodes.filter((col("lowest") < col("node")) & (col("degree") > 1)).isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _large_star(high_to_low_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    reversed_edges = high_to_low_edges.select(
        col("other").alias("node"), col("node").alias("higher")
    )
    joined = skew_join(
        reversed_edges, _min_neighbours(high_to_low_edges), ["node"], "left"
    )
    return joined.select(
        col("higher").alias("node"), least("lowest", joined["node"]).alias("other")
    )


def _small_star(high_to_low_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(
        high_to_low_edges, _min_neighbours(high_to_low_edges), ["node"], "inner"
    )
    source_node = when(col("other") == col("lowest"), col("node")).otherwise(
        col("other")
    )
    return joined.select(
        source_node.alias("node"), col("lowest").alias("other")
    ).distinct()
