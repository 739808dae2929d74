"""Writers.  Every job writes to a folder of its own run; nothing is overwritten."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


#: Prices are mostly runs of rising ids, which take next to no room as differences.
_RISING_IDS = {"parquet.writer.version": "v2", "parquet.enable.dictionary#id": "false", "parquet.enable.dictionary#table_id": "false"}
WRITE_OPTIONS = {"table_prices": _RISING_IDS}


def write_parquet(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as ``folder/name.parquet`` (fails if it already exists)."""
    path = os.path.join(folder, f"{name}.parquet")
    df.write.mode("errorifexists").options(**WRITE_OPTIONS.get(name, {})).parquet(path)
    return path


def write_and_read(spark: SparkSession, df: DataFrame, folder: str, name: str) -> DataFrame:
    """Persist ``df`` and return it read back, which also cuts its lineage."""
    path = write_parquet(df, folder, name)
    return spark.read.parquet(path)


def write_json_lines(df: DataFrame, folder: str, name: str, line_col: str) -> str:
    """Write one pre-rendered JSON document per row as a JSON-lines folder."""
    path = os.path.join(folder, name)
    df.select(line_col).write.mode("errorifexists").text(path)
    return path


def write_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each table as ``folder/<name>.parquet``; names starting with '_' are skipped."""
    return {name: write_parquet(df, folder, name) for name, df in tables.items() if not name.startswith("_")}
