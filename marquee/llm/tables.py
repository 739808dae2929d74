"""Reading and cutting lineage, shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee.session import checkpoint_root


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder, stored as a Parquet file or folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, where lost executors do no harm."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
