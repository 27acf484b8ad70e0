"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``, of one type, not null).

    Each round moves every node's links to its smallest neighbour, first those
    to larger nodes, then those to smaller ones.  The number of links never
    grows, and after a few rounds each node links to its component's smallest.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    links = stored(links.where("a <> b").select(high.alias("a"), low.alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("to"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("to"))
        down = up.join(least, "a").select(F.explode(F.array(F.struct("a", "to"), F.struct(F.col("b").alias("a"), "to"))).alias("x"))
        links = stored(down.select("x.a", F.col("x.to").alias("b")).where("a <> b").distinct(), "links")
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
