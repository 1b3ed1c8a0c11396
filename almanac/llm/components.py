"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (``a``, ``b``).

    Each round points every node's larger neighbours, then its smaller ones, at the smallest neighbour.
    Rounds repeat until every component is a star around its smallest node, which takes a number of rounds
    that grows with the logarithm of the graph. Rows with a null end or two equal ends are ignored.
    """
    def oriented(a: str, b: str) -> list:
        return [F.greatest(a, b).alias("u"), F.least(a, b).alias("v")]

    edges = stored(links.where("a != b").select(*oriented("a", "b")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v"))).first()
        if now == state or now[0] == 0:
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
        state = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .distinct())
        larger = stored(larger, "larger")
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        moved = larger.join(smallest, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                              F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = stored(moved.select("e.u", "e.v").where("u != v").distinct(), "links")
