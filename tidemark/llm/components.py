"""Connected components of a graph given by its links, in rounds of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import keep


def _toward_minimum(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them.

    ``larger`` moves the neighbours above the node, otherwise the node itself and those
    below it. Minima are combined before the shuffle, and a node with very many links
    only widens a join that Spark can split.
    """
    if larger:
        sides = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).toDF("a", "b")
    else:
        sides = links
    lowest = sides.groupBy("a").agg(F.min("b").alias("low"))
    lowest = lowest.select("a", F.least("a", "low").alias("low"))
    moved = sides.join(lowest, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = (moved.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has two columns of node ids; their order, repeats, self-links and NULL do not
    matter. Returns ``node`` and ``root``; nodes without a link to another are absent.
    Alternates moving large and small neighbours to their minimum until the links form
    stars; the number of rounds grows with the logarithm of the longest chain.
    """
    one, two = (F.col(f"`{c}`") for c in links.columns[:2])
    current = keep(links.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b"))
                   .where(one.isNotNull() & two.isNotNull() & (one != two)).distinct())
    state = None
    while True:
        digest = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if digest[0] == 0 or digest == state:
            roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        state = digest
        current = keep(_toward_minimum(_toward_minimum(current, larger=True), larger=False))
