"""Quality filter by importance resampling: keep the documents that look drawn from a target text.

Two generative models of hashed n-grams are counted, one over documents known
to be good and one over the whole corpus.  A document's importance weight is
its log-likelihood ratio between them, and Gumbel noise turns the k largest
weights into a sample without replacement.

The n-grams run over the form of the words rather than the words themselves:
letter case, digits, the punctuation as written, and whether a word repeats one
just before it.  Such n-grams are shared by documents in any language, also by
those whose words are rare.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.hashing import batches, mix, split_words
from marquee.llm.labelled import labelled_sample
from marquee.llm.tables import read, stored

BUCKETS = 1 << 14  # hashed n-grams
ORDER = 3  # longest n-gram
TARGET_ROWS = 20_000  # most labelled documents that the target model is counted on
FLOOR = -1.0  # mean log ratio under which a document is rather not from the target
SHARPNESS = 50.0  # n-grams that a document's mean log ratio is weighed as
_SEED = 9


def _forms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for the form of each word or punctuation run, and the texts' offsets."""
    words = split_words(texts, split_marks=True)
    data = np.append(words.data, 0)
    capital, digit = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
    mark = (data > 32) & (data < 127) & ~capital & ~digit & ~((data >= 97) & (data <= 122))
    many, some = (np.concatenate([[0], np.cumsum(k)]) for k in (capital, digit))
    capitals, digits = (total[words.stops] - total[words.starts] for total in (many, some))
    form = np.select([digits > 0, capitals > 1, (capitals == 1) & capital[words.starts], capitals == 1], [1, 2, 3, 4], 5).astype(np.uint64)
    form = np.where(mark[words.starts], words.hashes, form)
    text = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    again = np.zeros(len(form), bool)
    for back in (1, 2):  # with and without a punctuation mark between the two
        again[back:] |= (words.hashes[back:] == words.hashes[:-back]) & (text[back:] == text[:-back])
    return mix(form * np.uint64(2) + again), text


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of forms, and the text it is in."""
    forms, text = _forms(texts)
    gram, buckets, owners = forms, [forms], [text]
    for n in range(1, ORDER):
        gram = mix(gram[:-1] * np.uint64(3) + forms[n:])
        inside = text[n:] == text[: len(text) - n]
        buckets.append(gram[inside])
        owners.append(text[n:][inside])
    return (np.concatenate(buckets) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)


def gram_counts(docs: DataFrame) -> DataFrame:
    """``(bucket, raw, target)``: n-gram counts over all of ``docs`` (text, is_target) and over the target ones."""
    def count(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for table in tables:
            chosen, row = np.asarray(table.column(1)), 0
            for texts in batches(table.column(0)):
                buckets, owners = _grams(texts)
                total[0] += np.bincount(buckets, minlength=BUCKETS)
                total[1] += np.bincount(buckets[chosen[row + owners]], minlength=BUCKETS)
                row += len(texts)
        found = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(t[found]) for t in total)], ["bucket", "raw", "target"])

    return (docs.select("text", "is_target").mapInArrow(count, "bucket long, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")))


class QualityModel(NamedTuple):
    """Log ratio of the target and the raw model for each bucket, and the key that the sample's last member has."""

    ratios: np.ndarray
    threshold: float

    def weight(self, text: Column) -> Column:
        """Mean log ratio over a text's n-grams; 0 for a text without words."""
        ratios = self.ratios

        @F.pandas_udf("double")
        def mean_ratio(texts: pd.Series) -> pd.Series:
            means = []
            for part in batches(pa.array(texts, pa.large_string())):
                buckets, owners = _grams(part)
                total, n = np.bincount(owners, ratios[buckets], len(part)), np.bincount(owners, minlength=len(part))
                means.append(total / np.maximum(n, 1))
            return pd.Series(np.concatenate(means) if means else [], dtype=float)

        return mean_ratio(text)


def sampling_key(weight: Column, id_column: Column) -> Column:
    """Log weight plus Gumbel noise drawn from the document's id, so a rerun draws the same sample."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(_SEED), id_column.cast("string")), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.lit(SHARPNESS) * weight - F.log(-F.log(uniform))


def kth_largest(keys: DataFrame, k: int) -> float:
    """The k-th largest value of column ``key``, found by counting ever narrower ranges."""
    if k <= 0:
        return float("inf")
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while low < high:
        width = (high - low) / 4096
        part = F.least(F.floor((F.col("key") - low) / width), F.lit(4095))
        inside = keys.filter(F.col("key").between(low, high)) if width else None
        counts = sorted(inside.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
                        .collect(), reverse=True)
        for row in counts:
            if k <= row.n:
                break
            k -= row.n
        if (row.low, row.high) == (low, high):
            break
        low, high = row.low, row.high
    return low


def fit(docs: DataFrame, labels: DataFrame, share: float | None = None) -> tuple[QualityModel, DataFrame]:
    """Fit on all of ``docs`` and a bounded sample of good labelled ones; also returns every document's weight and key.

    ``share`` is the part of the documents to sample.  By default it is the
    part whose mean log ratio is not under the floor.  Without labels of good
    documents nothing tells documents apart and all are kept.
    """
    good = F.broadcast(labelled_sample(labels.filter("quality = 1"), F.lit(True), TARGET_ROWS))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    flagged = rows.join(good, "doc_id", "left").select("text", F.coalesce("value", F.lit(False)).alias("is_target"))
    counts = gram_counts(flagged).collect()  # at most one row for each bucket
    found, raw, target = (np.array([r[i] for r in counts], np.int64) for i in range(3))
    totals = np.ones((2, BUCKETS))
    totals[:, found] += raw, target
    ratios = np.zeros(BUCKETS)
    if target.sum():
        logs = np.log(totals / totals.sum(axis=1, keepdims=True))
        ratios = logs[1] - logs[0]
    model = QualityModel(ratios, float("-inf"))
    scored = rows.select("doc_id", model.weight(F.col("text")).alias("weight"))
    scored = stored(scored.withColumn("key", sampling_key(F.col("weight"), F.col("doc_id"))))
    total, likely = scored.agg(F.count("*"), F.count_if(F.col("weight") >= FLOOR)).first()
    k = likely if share is None else round(share * total)
    return model._replace(threshold=kth_largest(scored, k)), scored


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None) -> DataFrame:
    """``(doc_id, weight, key, selected)`` for every document: its importance weight and whether the sample has it.

    Null and empty texts weigh 0, like average text.  Repeated rows are drawn
    together.  Labels of unknown documents are ignored.
    """
    model, scored = fit(docs, labels, share)
    return scored.withColumn("selected", F.col("key") >= F.lit(model.threshold))


def keep_sampled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents in the sample, all columns kept."""
    model, _ = fit(docs, labels)
    key = sampling_key(model.weight(F.col("text")), F.col("doc_id").cast("long"))
    return docs.filter(key >= F.lit(model.threshold))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weights of all documents of a corpus folder and the sample drawn by them."""
    return resample(read(spark, folder, "documents"), read(spark, folder, "labels"))
