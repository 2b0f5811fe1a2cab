"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

Both steps are a per-node minimum and a join, so adjacency lists are never collected, and a node
with a third of all edges is salted like any hot key. Each step is materialized to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialbook.operators.joins import skew_safe_join
from dialbook.scratch import materialize


def star_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node id, omitting the roots.

    ``input_edges`` has two columns of node ids and is treated as undirected.
    """
    pairs = input_edges.toDF("a", "b").filter("a <> b")
    edges = pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_safe_join(edges, min_neighbours, ["low"])
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = skew_safe_join(edges, _min_neighbours(edges), ["high"], "inner")
    new_edges = joined.select(F.explode(F.array("high", "low")), "least").toDF(
        "high", "low"
    )
    return new_edges.filter("high <> low").distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.filter("is_high = 1 AND edges > 1").isEmpty()
