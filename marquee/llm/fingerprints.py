"""Document fingerprints whose distance tells how much text two documents share.

SimHash with more bits than a deduplication key: every run of words votes for
or against each bit of its hash, with a weight that grows with its letters, so
short filler words count little.  The share of bits in which two fingerprints
differ then estimates the angle between the documents.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marquee.llm.hashing import batches, mix, split_words
from marquee.llm.votes import bit_totals

BITS = 256
SHINGLE = 3  # words
_PART = 1 << 16  # terms that vote at a time, which bounds the scratch arrays


def _terms(hashes: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and weights of all runs of three words; fewer words are one run."""
    runs = min(SHINGLE, len(hashes))
    count = len(hashes) - runs + 1
    total, weight = np.zeros(count, np.uint64), np.zeros(count)
    for k in range(runs):
        total = mix(total + hashes[k: k + count])
        weight += letters[k: k + count]
    return total, weight


def _fingerprint(hashes: np.ndarray, letters: np.ndarray) -> bytes:
    if not len(hashes):
        return bytes(BITS // 8)
    terms, weights = _terms(hashes, letters)
    votes = np.zeros(BITS)
    salts = np.arange(1, BITS // 64 + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
    for at in range(0, len(terms), _PART):
        votes += bit_totals(mix(terms[at: at + _PART, None] + salts), weights[at: at + _PART])
    return np.packbits(votes * 2 > weights.sum(), bitorder="little").tobytes()


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint of each text as lowercase hexadecimal digits; equal texts have equal ones.

    Words are separated by white space and A-Z counts as a-z.  A text without
    words, or a null text, has the fingerprint zero.
    """
    found = []
    for part in batches(pa.array(texts, pa.large_string())):
        words = split_words(part)
        letters = np.minimum(words.stops - words.starts, 32).astype(float)
        found += [_fingerprint(words.hashes[a:b], letters[a:b]).hex() for a, b in pairwise(words.offsets.tolist())]
    return pd.Series(found, dtype=object)


def differing_bits(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints of 256 bits differ."""
    def word(fp: Column, k: int) -> Column:
        # Half a word at a time: 8 hexadecimal digits fit a signed long.
        return F.conv(F.substring(fp, 8 * k + 1, 8), 16, 10).cast("long")

    return sum((F.bit_count(word(a, k).bitwiseXOR(word(b, k))) for k in range(BITS // 32)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine between two documents: 1 for equal fingerprints, 0 for unrelated ones."""
    return F.greatest(F.lit(0.0), F.cos(F.lit(np.pi / BITS) * differing_bits(a, b)))


def _blocks(fp: Column, radius: int) -> Column:
    """The hexadecimal digits of a fingerprint in ``radius + 1`` blocks, one of which near fingerprints share."""
    digits = BITS // 4
    cuts = [round(i * digits / (radius + 1)) for i in range(radius + 2)]
    return F.array(*(F.substring(fp, a + 1, b - a) for a, b in pairwise(cuts)))


def within_radius(queries: DataFrame, index: DataFrame, radius: int = 7) -> DataFrame:
    """``(query, match, bits)``: all distinct fingerprints of ``index`` within ``radius`` bits of each query.

    Both tables have a column ``fingerprint``.  Each permuted block table puts
    another block first, so fingerprints that agree on it meet; the distance is
    then counted on all bits.  Nulls match nothing, and documents with equal
    fingerprints are one match.
    """
    def tables(df: DataFrame, name: str) -> DataFrame:
        return (df.select(F.col("fingerprint").alias(name)).dropna().distinct()
                .select(name, F.posexplode(_blocks(F.col(name), radius)).alias("table", "block")))

    bits = differing_bits(F.col("query"), F.col("match"))
    return (tables(queries, "query").join(tables(index, "match"), ["table", "block"])
            .select("query", "match", bits.alias("bits")).filter(F.col("bits") <= radius).distinct())
