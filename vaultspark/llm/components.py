"""Connected components by repeated contraction of the links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultspark.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; ``component`` is some node of the component.

    Each round, every node points at the neighbour (or itself) that comes
    first in an order, and links are rewritten between the nodes pointed at;
    links inside a contracted node vanish.  The first order is that of the
    nodes, which takes in stars around their smallest node at once; later
    ones are random and shrink chains by a constant share each round, so
    rounds grow with the logarithm of the largest component.  Joins are
    never broadcast, whatever their size: the rounds would fill the driver.  Rounds are cut with checkpoints in
    the shared folder.  Nodes must not be null.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    pointers = []
    while not links.isEmpty():
        rank = (lambda c: F.xxhash64(F.col(c), F.lit(len(pointers)))) if pointers else F.col
        order = lambda c: F.struct(rank(c).alias("rank"), F.col(c).alias("to"))
        ends = links.select(F.col("a").alias("node"), F.least(order("a"), order("b")).alias("first"))
        ends = ends.unionByName(links.select(F.col("b").alias("node"), F.least(order("a"), order("b")).alias("first")))
        to = ends.groupBy("node").agg(F.min("first").alias("first")).select("node", "first.to").checkpoint()
        pointers.append(to)
        links = (
            links.join(to.select(F.col("node").alias("a"), F.col("to").alias("to_a")).hint("merge"), "a")
            .join(to.select(F.col("node").alias("b"), F.col("to").alias("to_b")).hint("merge"), "b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
    if not pointers:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component"))
    found = pointers[0].select("node", F.col("to").alias("component"))
    for to in pointers[1:]:
        found = found.join(to.select(F.col("node").alias("component"), "to").hint("merge"), "component", "left").select(
            "node", F.coalesce("to", "component").alias("component")
        )
    return found
