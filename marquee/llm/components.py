"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored


def _digest(links: DataFrame) -> tuple:
    """A few numbers that tell two sets of links apart."""
    hashed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(hashed), F.sum(F.shiftright(hashed, 20))).first())


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id on an edge ``(a, b)``: the smallest id that links reach.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then the smaller ones too.  Chains halve
    each time, and a node with many neighbours becomes the centre of a star,
    so a hub is pre-aggregated to one minimum before its links are joined.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a != b").distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.filter("b > a").join(nearest, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").distinct())
        large = stored(large)
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(nearest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b").filter("a != b").distinct())
        small = stored(small)
        if _digest(small) == _digest(links):
            ids = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
            return ids.unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        links = small
