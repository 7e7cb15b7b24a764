"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Both steps need only each node's minimum neighbour, which supports partial aggregation. No task
ever collects a node's adjacency list, whatever its degree, and the edges of high-degree nodes
are salted in the join with that minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.operators.skew import scan_hot_key_hashes, join_salted
from staywatch.workspace import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the minimum id in its component.

    Roots get no row of their own. Duplicate edges count once; self-loops and edges with a null endpoint are ignored.
    """
    pairs = edge_list.toDF("a", "b").filter("a != b")
    edges = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = stage(edges.distinct(), "stars")
    while not _is_star_forest(edges):
        hot_key_hashes = scan_hot_key_hashes(_explode_endpoints(edges), ["id"])
        edges = stage(
            _small_star(_large_star(edges, hot_key_hashes), hot_key_hashes), "stars"
        )
    return edges


def _join_min_neighbour(
    edges: DataFrame, join_key: str, hot_key_hashes: list[int], how: str = "inner"
) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("smallest")
    )
    return join_salted(edges, min_neighbours, [join_key], hot_key_hashes, how)


def _large_star(edges: DataFrame, hot_key_hashes: list[int]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _join_min_neighbour(edges, "root", hot_key_hashes, "left")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame, hot_key_hashes: list[int]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = _join_min_neighbour(edges, "node", hot_key_hashes)
    return joined.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(F.posexplode(F.array("root", "node")).alias("is_larger", "id"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has exactly one edge."""
    violates_star = (F.max("is_larger") == 1) & (F.count("*") > 1)
    return (
        _explode_endpoints(edges)
        .groupBy("id")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
