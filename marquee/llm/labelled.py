"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, value: Column, rows: int, id_column: str = "doc_id") -> DataFrame:
    """``(doc_id, value)`` of at most ``rows`` labelled documents, always the same ones.

    Rows with a null id or value are left out and a repeated id counts once.
    The sample is small by its bound, so it may be broadcast.
    """
    found = (labels.select(F.col(id_column).cast("long").alias("doc_id"), value.alias("value")).dropna()
             .groupBy("doc_id").agg(F.max("value").alias("value")))
    return found.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
