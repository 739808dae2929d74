"""Pairs of 64-bit fingerprints that differ in at most a few bits, found by shared blocks.

The 64 bits are cut into blocks.  Two fingerprints that differ in at most
``distance`` bits agree on all but ``distance`` of the blocks, so one table for
each choice of the agreeing blocks finds every close pair by equality, and the
distance is checked afterwards.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored

_CROWD = 256  # fingerprints under one key; beyond it, flipping bits costs less than comparing all pairs


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def block_masks(distance: int, blocks: int) -> list[int]:
    """Bit masks of every choice of ``blocks - distance`` blocks, as signed 64-bit numbers."""
    cuts = [round(i * 64 / blocks) for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    return [_signed(sum(kept)) for kept in combinations(parts, blocks - distance)]


def _flips(fingerprint: Column, most: int) -> Column:
    """The fingerprint with every choice of up to ``most`` bits flipped."""
    masks = [_signed(sum(1 << b for b in bits)) for n in range(most + 1) for bits in combinations(range(64), n)]
    return F.transform(F.lit(masks), lambda m: fingerprint.bitwiseXOR(m))


def _crowded_links(crowd: DataFrame, distance: int) -> DataFrame:
    """Links that join all fingerprints of a crowd within ``distance`` of each other, without comparing pairs.

    Two fingerprints are that close if and only if flipping few bits of one and
    few of the other meet in the same value.  All that meet with the same split
    of flips are linked to the smallest of the other side.
    """
    near = crowd.select("fp", F.explode(_flips(F.col("fp"), distance // 2)).alias("key"))
    far = crowd.select("fp", F.explode(_flips(F.col("fp"), distance - distance // 2)).alias("key"))
    near_first, far_first = (side.groupBy("key").agg(F.min("fp").alias("b")) for side in (near, far))
    return (near.join(far_first, "key").select(F.col("fp").alias("a"), "b")
            .unionByName(far.join(near_first, "key").select(F.col("fp").alias("a"), "b")))


def near_links(fingerprints: DataFrame, distance: int = 3, blocks: int = 6, crowd: int = _CROWD) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints (column ``fp``, unique) within ``distance`` bits.

    Every pair that close is linked directly, or, inside a crowd of more than
    ``crowd`` fingerprints that share a block key, through others that are.
    """
    keyed = (fingerprints.select("fp", F.posexplode(F.lit(block_masks(distance, blocks))).alias("table", "mask"))
             .select("fp", "table", F.col("fp").bitwiseAND(F.col("mask")).alias("key")))
    shared = stored(keyed.groupBy("table", "key").agg(F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b"))
                    .filter("n > 1"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    links = shared.filter("n = 2").filter(close).select("a", "b")
    members = stored(keyed.join(shared.filter("n > 2").select("table", "key", "n"), ["table", "key"]))
    left = members.filter(F.col("n") <= crowd).select("table", "key", F.col("fp").alias("a"))
    right = left.withColumnRenamed("a", "b")
    links = links.unionByName(left.join(right, ["table", "key"]).filter("a < b").filter(close).select("a", "b"))
    crowded = members.filter(F.col("n") > crowd).select("fp").distinct()
    return links.unionByName(_crowded_links(stored(crowded), distance)).filter("a != b").distinct()
