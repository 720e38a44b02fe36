"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from riskloom.operators.joins import LookupTable
from riskloom.runtime import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its component, omitting nodes that are their own label.

    Each input edge connects a ``node`` to a smaller ``label``. The edge count never grows, and the number of
    iterations is roughly logarithmic in the length of the longest path.
    """
    edges = stage(edges.distinct())
    while not _is_star_forest(edges):
        large_star = (
            _with_min_neighbor(_symmetrize_edges(edges))
            .where("label > node")
            .selectExpr("label AS node", "smallest AS label")
        )
        small_star = _with_min_neighbor(large_star).selectExpr(
            "IF(label = smallest, node, label) AS node", "smallest AS label"
        )
        edges = stage(small_star.distinct())
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, label, label, node) AS (node, label)")


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    """Add a ``smallest`` column with the minimum of each node and its neighbors."""
    min_neighbors = edges.groupBy("node").agg(
        least("node", F.min("label")).alias("smallest")
    )
    return LookupTable.of(min_neighbors).attach(edges, ["node"], "inner")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("label").alias("smallest"), count("*").alias("degree"))
    )
    return node_stats.where("smallest < node AND degree > 1").isEmpty()
