"""Toxicity classifier learned from confirmed toxic documents and unlabelled text.

Text without a toxic label is not known to be clean, so it is not used as
such.  The classifier minimises the non-negative positive-unlabelled risk: the
loss of calling unlabelled text toxic, less the part of it that the class prior
says is due to toxic documents hidden in there, and never less than nothing.

Features are the hashed words of a document and the first letters of each word,
so inflected forms count as their stem.  Only features that the prior makes
likelier than not to mean a toxic document are weighed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.hashing import batches, split_words
from marquee.llm.labelled import labelled_sample
from marquee.llm.tables import read, stored

BUCKETS = 1 << 20  # hashed features
STEMS = (4, 5, 6)  # first bytes of a word that count as its stem
SAMPLE_ROWS = 20_000  # most documents that the model is fitted on
SUPPORT = 5  # toxic documents in which a feature must be seen
SHARE = 0.6  # least share of toxic ones among the documents with a feature
THRESHOLD = 0.3
_STEPS = 800


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a batch and the text each is in; a text may repeat a feature."""
    words = split_words(texts, split_marks=True, prefixes=STEMS)
    owners = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    hashed = np.concatenate([words.hashes, *words.prefixes]) % np.uint64(BUCKETS)
    return hashed.astype(np.int64), np.tile(owners, 1 + len(STEMS))


def document_features(docs: DataFrame) -> DataFrame:
    """``(toxic, features)``: the distinct features of each of ``docs`` (toxic, text)."""
    def extract(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            row = 0
            for texts in batches(table.column(1)):
                hashed, owners = _features(texts)
                pairs = np.unique(owners * BUCKETS + hashed)
                ends = np.searchsorted(pairs, np.arange(len(texts) + 1) * BUCKETS)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pairs % BUCKETS, pa.int64()))
                yield pa.RecordBatch.from_arrays([table.column(0).slice(row, len(texts)), lists], ["toxic", "features"])
                row += len(texts)

    return docs.select("toxic", "text").mapInArrow(extract, "toxic boolean, features array<long>")


class ToxicityModel(NamedTuple):
    """Weights by feature and the score's bias."""

    features: np.ndarray  # in rising order
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Probability, from 0 to 1, that a text is toxic.  Null and empty texts get the bias alone."""
        model = self

        @F.pandas_udf("double")
        def probability(texts: pd.Series) -> pd.Series:
            table = np.full(BUCKETS, -1)
            table[model.features] = np.arange(len(model.features))
            totals = []
            for part in batches(pa.array(texts, pa.large_string())):
                hashed, owners = _features(part)
                found = table[hashed]
                pairs = np.unique(owners[found >= 0] * BUCKETS + found[found >= 0])  # each feature once a text
                totals.append(np.bincount(pairs // BUCKETS, model.weights[pairs % BUCKETS], len(part)) + model.bias)
            return pd.Series(_sigmoid(np.concatenate(totals)) if totals else [], dtype=float)

        return probability(text)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train(owners: np.ndarray, features: np.ndarray, toxic: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled risk.

    ``owners[i]`` is the document that has ``features[i]``.  All documents count
    as unlabelled text; those in ``toxic`` are also confirmed examples.
    """
    size = int(features.max()) + 1 if len(features) else 0
    weights, bias = np.zeros(size), float(np.log(prior / (1 - prior)))
    positive = toxic / toxic.sum()
    unlabelled = np.full(len(toxic), 1 / len(toxic))
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, _STEPS + 1):
        margin = np.bincount(owners, weights[features], len(toxic)) + bias
        toxic_loss = np.logaddexp(0, margin)  # of calling a document clean that the model holds for toxic
        clean_risk = unlabelled @ toxic_loss - prior * (positive @ toxic_loss)
        p = _sigmoid(margin)
        slope = (unlabelled - prior * positive) * p
        # A negative clean risk is overfitting: take that part back before fitting on.
        slope = prior * positive * (p - 1) + slope if clean_risk >= 0 else -slope
        gradient = np.append(np.bincount(features, slope[owners], size) + 1e-6 * weights, slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        change = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        weights, bias = weights - change[:-1], bias - change[-1]
    return weights, float(bias)


def fit(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> ToxicityModel:
    """Fit on at most ``SAMPLE_ROWS`` of the documents that ``labels`` (doc_id, toxic) names.

    ``prior`` is the share of toxic documents in unlabelled text; by default
    that among the labelled ones.  Without a toxic document every text scores 0.
    """
    chosen = F.broadcast(labelled_sample(labels, F.col("toxic") == 1, SAMPLE_ROWS)
                         .select(F.col("doc_id").alias("_id"), F.col("value").alias("_toxic")))
    sample = docs.select(F.col("doc_id").cast("long").alias("_id"), "text").join(chosen, "_id")
    found = stored(document_features(sample.select(F.col("_toxic").alias("toxic"), "text")))
    total, known = found.agg(F.count("*"), F.count_if("toxic")).first()
    nothing = ToxicityModel(np.empty(0, np.int64), np.empty(0), -40.0)
    if not known:
        return nothing
    prior = min(known / total if prior is None else prior, 0.99)
    seen = found.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count("*").alias("n"), F.count_if("toxic").alias("toxic"))
    share = F.lit(prior / known * total) * F.col("toxic") / F.col("n")
    telling = np.sort(np.array([r.feature for r in seen.filter((F.col("toxic") >= SUPPORT) & (share >= SHARE))
                               .select("feature").collect()], np.int64))
    kept = F.lit(telling.tolist()) if len(telling) else F.array().cast("array<long>")
    rows = found.select("toxic", F.array_intersect("features", kept).alias("features")).toPandas()
    lists = [np.asarray(x, np.int64) for x in rows["features"]]
    owners = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    features = np.searchsorted(telling, np.concatenate(lists))
    weights, bias = train(owners, features, rows["toxic"].to_numpy(bool), prior)
    return ToxicityModel(telling, np.pad(weights, (0, len(telling) - len(weights))), bias)


def held_out(id_column: Column) -> Column:
    """Documents whose labels are never learned from: a quarter, by a checksum of the id."""
    return F.crc32(id_column.cast("string").cast("binary")) % 4 == 2


def learned_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model fitted without the labels of held-out documents."""
    return fit(docs, labels.filter(~held_out(F.col("doc_id"))))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``; a null id is not held out."""
    score = learned_model(docs, labels).score(F.col("text"))
    scored = docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score under the threshold, all columns kept."""
    return docs.filter(learned_model(docs, labels).score(F.col("text")) < THRESHOLD)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents of a corpus folder."""
    return score_documents(read(spark, folder, "documents"), read(spark, folder, "labels"))
