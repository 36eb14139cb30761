"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.llm.storage import dropped, stored


def _to_smallest(pairs: DataFrame, keep) -> DataFrame:
    """Join each node's smallest neighbour (or itself) to its rows of ``pairs`` (node, other)."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(least.select("node", F.least("node", "least").alias("least")), "node").where(keep)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges (a, b)``; component is its smallest node.

    Alternating large-star and small-star steps (Kiveris et al., 2014): each step hangs
    nodes onto their smallest known neighbour until only stars are left, in a logarithmic
    number of rounds even for long chains. A node of very high degree is the key of a join
    that adaptive execution can split; nothing but two sums reaches the driver. Edges with
    a null end are ignored; a self-loop gives a component of one node.
    """
    edges = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).dropna()
    loops = edges.where("node = other")
    links = stored(edges.where("node != other").distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_to_smallest(both, F.col("other") > F.col("node"))
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        down = large.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        shorter = stored(_to_smallest(down, F.lit(True))
                       .select(F.explode(F.array(F.struct("node", F.col("least").alias("other")),
                                                 F.struct(F.col("other").alias("node"),
                                                          F.col("least").alias("other")))).alias("e"))
                       .select("e.*").where("node != other").distinct())
        dropped(links)
        links = shorter
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("other").alias("node"), "other").distinct()
    alone = loops.select("node", "other").distinct().join(links.unionByName(roots), "node", "left_anti")
    return links.unionByName(roots).unionByName(alone).withColumnRenamed("other", "component")
