"""Connected components of a graph given as a table of links.

Alternates two star contractions: every node points its larger neighbours at
the smallest node it knows, then its smaller ones. Each pass is one grouped
minimum and one join, so no neighbourhood is gathered in a task, and the number
of passes grows with the logarithm of the graph's depth. It ends as soon as every
node has one link, to the smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """`(node, component)` for every node of `links`; a component is named by its smallest node.

    Links with a null end and links of a node to itself are ignored. Node ids
    can have any ordered type. Needs a checkpoint directory.
    """
    ends = links.select(F.col(left).alias("x"), F.col(right).alias("y"))
    edges = _oriented(ends).distinct().checkpoint()
    while not _settled(edges):
        edges = _small_star(_large_star(edges)).checkpoint()
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _oriented(ends: DataFrame) -> DataFrame:
    return ends.where(F.col("x") != F.col("y")).select(
        F.greatest("x", "y").alias("high"), F.least("x", "y").alias("low"))


def _both_ways(edges: DataFrame) -> DataFrame:
    """`(node, other)`: each link as seen from both of its ends."""
    seen = [F.struct(F.col(a).alias("node"), F.col(b).alias("other")) for a, b in (("high", "low"), ("low", "high"))]
    return edges.select(F.inline(F.array(*seen)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it. Links may repeat, but are no more than before."""
    least = _both_ways(edges).groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
    return edges.join(least.withColumnRenamed("node", "low"), "low").select("high", F.col("m").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("m"))
    moved = edges.join(least, "high").select(F.explode(F.array("high", "low")).alias("x"), F.col("m").alias("y"))
    return _oriented(moved).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether each node that has a smaller neighbour has no other neighbour. `edges` must be distinct."""
    nodes = _both_ways(edges).groupBy("node").agg(F.min("other").alias("least"), F.count(F.lit(1)).alias("links"))
    return nodes.where("least < node and links > 1").agg(F.count(F.lit(1))).first()[0] == 0
