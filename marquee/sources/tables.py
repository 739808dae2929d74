"""Fixed-schema access to the database export (one Parquet folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas


class SchemaMismatch(ValueError):
    """A stored table does not have the declared column names and types."""


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def _check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: stored columns {got} differ from declared {want}")


def read_table(spark: SparkSession, folder: str, name: str, check: bool = True) -> DataFrame:
    """Read one table with its declared schema.

    ``check`` compares the file footer with the declaration first (a metadata
    read, no data scan) so a file with other columns or types fails loudly
    instead of being coerced.
    """
    declared = schemas.TABLES[name]
    path = table_path(folder, name)
    if check:
        _check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


class Tables:
    """Lazily opened set of domain tables from one folder."""

    def __init__(self, spark: SparkSession, folder: str, check: bool = True):
        self.spark = spark
        self.folder = folder
        self.check = check
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name, self.check)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        return self[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy in which some tables are replaced by new versions."""
        other = Tables(self.spark, self.folder, self.check)
        other._cache = dict(self._cache)
        other._cache.update(frames)
        return other


def code_list(spark: SparkSession, name: str) -> DataFrame:
    """A code list as ``(id, name)``; ids are counted from 1."""
    values = schemas.CODE_LISTS[name]
    return spark.createDataFrame(list(enumerate(values, start=1)), "id long, name string")


def code_name(col, names: list[str]):
    """Map a code column to its name (null for unknown codes) without a join."""
    mapping = F.create_map(*[x for i, n in enumerate(names, start=1) for x in (F.lit(i).cast("long"), F.lit(n))])
    return F.try_element_at(mapping, col.cast("long"))


def code_of(col, names: list[str]):
    """Map an exact name to its code (null when the name is not in the list)."""
    mapping = F.create_map(*[x for i, n in enumerate(names, start=1) for x in (F.lit(n), F.lit(i).cast("long"))])
    return F.try_element_at(mapping, col)


def load_tables(spark: SparkSession, folder: str, check: bool = True) -> Tables:
    """All domain tables of ``folder`` with their declared schemas, opened lazily."""
    return Tables(spark, folder, check)
