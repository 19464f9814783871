"""Connected components of a link table, by repeated contraction.

Each round every node points to the neighbour (or itself) with the smallest
hash for that round; links are rewritten to the nodes pointed to, and links
inside one node disappear. Random order shrinks long chains as fast as dense
groups, so the number of rounds grows with the logarithm of the node count.
A node with very many links costs no more than a combined aggregate: its
neighbours are never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscore.operators.positions import materialize


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node that appears in ``links``.

    ``component`` is one member of the node's group, the same for all members.
    Links are undirected; repeated links, self links and both directions are
    allowed. Rows with a null end are ignored.
    """
    a, b = F.col(left), F.col(right)
    edges = links.where(a.isNotNull() & b.isNotNull()).select(a.alias("a"), b.alias("b"))
    edges = materialize(edges.distinct())
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    edges = edges.where("a != b")
    salt = 0
    while not edges.isEmpty():
        salt += 1
        both = edges.union(edges.select("b", "a"))
        nearest = F.min(F.struct(F.xxhash64("b", F.lit(salt)).alias("order"), F.col("b").alias("to")))
        ends = both.select("a", F.explode(F.array("a", "b")).alias("b"))
        to = ends.groupBy("a").agg(nearest.alias("m"))
        to = materialize(to.select(F.col("a").alias("from"), F.col("m.to").alias("to")))
        labels = materialize(
            labels.join(to, labels["component"] == to["from"], "left").select(
                "node", F.coalesce("to", "component").alias("component")
            )
        )
        to_b = to.select(F.col("from").alias("from_b"), F.col("to").alias("to_b"))
        edges = edges.join(to, edges["a"] == to["from"]).join(to_b, F.col("b") == F.col("from_b"))
        edges = edges.select(F.least("to", "to_b").alias("a"), F.greatest("to", "to_b").alias("b"))
        edges = materialize(edges.where("a != b").distinct())
    return labels
