"""Near-duplicate documents by SimHash: 64-bit fingerprints of word shingles, linked within a few bits."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import smallest_reachable
from marquee.llm.near_fingerprints import near_links
from marquee.llm.tables import read, stored
from marquee.llm.votes import bit_totals

SHINGLE = 3  # words
DISTANCE = 3  # differing bits
_SEED = 42
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def text_fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of one text: a bit is set if more than half of its shingles' hashes have it.

    Words are separated by ASCII white space and A-Z is lower-cased.  A text
    with fewer words than a shingle is one shingle; without words it is zero.
    """
    words = text.encode().translate(_LOWER).split() if text else []
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts, joined = [0, *ends], b" ".join(words)
    last = min(shingle, len(words)) - 1
    hashes = [xxhash.xxh64_intdigest(joined[a:b - 1], _SEED) for a, b in zip(starts, ends[last:])]
    votes = bit_totals(np.array(hashes, np.uint64)[:, None])
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle: int = SHINGLE) -> DataFrame:
    """``(doc_id, fp)`` for every document; ``fp`` holds the 64 bits as a signed long."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), fingerprint(F.col(text_column)).alias("fp"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = SHINGLE,
                    distance: int = DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: documents with one component id are copies or near copies.

    ``component_id`` is the smallest id that links reach.  Equal fingerprints
    are linked as one class before any pair is looked for, so thousands of
    exact copies cost one row.  Texts without words share the fingerprint zero
    and are linked like any others.  Rows without an id count as documents, but
    name no component unless nothing else is in it.
    """
    found = stored(fingerprints(docs, id_column, text_column, shingle))
    classes = stored(found.groupBy("fp").agg(F.min("doc_id").alias("first")))
    reached = smallest_reachable(near_links(classes.select("fp"), distance))
    # Components are labelled with a fingerprint; each takes the smallest document id in it.
    labelled = classes.join(reached.withColumnRenamed("id", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    members = labelled.select("fp", "component").join(smallest, "component").select("fp", "component_id")
    return found.join(members, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The document with the smallest id of each group of near duplicates, all columns kept.

    Repeated rows with one id are reduced to one.  Rows without an id cannot be
    told apart and all stay.
    """
    kept = (near_duplicates(docs, id_column, text_column).filter("component_id is not null")
            .select(F.col("component_id").cast(docs.schema[id_column].dataType).alias(id_column)).distinct())
    chosen = docs.join(kept, id_column, "left_semi").dropDuplicates([id_column])
    return chosen.unionByName(docs.filter(F.col(id_column).isNull()))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of a corpus folder."""
    return near_duplicates(read(spark, folder, "documents"))
