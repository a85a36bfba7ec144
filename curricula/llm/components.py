"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curricula.llm.tables import apart
from curricula.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node of ``links`` (columns ``a``, ``b``, 64-bit ids).

    ``component`` is the smallest node reachable. Each round links every node's larger
    neighbours, then its smaller ones, to its smallest neighbour, until all links are
    stars; the number of rounds grows with the logarithm of a chain's length. Links
    stay distributed, and each round is checkpointed to the shared folder.
    """
    shared_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            break
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.join(apart(least, "a"), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(apart(least, "a"), "a")
        links = (small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
                 .select("l.*").where("a <> b").distinct().checkpoint())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
