"""Integrity jobs over the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import quality
from marquee.session import run_folder
from marquee.sources.tables import Tables
from marquee.sources.writers import write_and_read, write_parquet

# The clock the checks use: rows created after it are "in the future".
AS_OF = dt.datetime(2025, 1, 1)


def check_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row-level rule violations at the fixed clock."""
    return quality.check_rows(Tables(spark, folder), AS_OF)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking a primary or unique key."""
    return quality.check_unique(Tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with references to no parent row or code."""
    return quality.check_foreign_keys(Tables(spark, folder))


def double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Tables held by two or more live reservations."""
    return quality.double_bookings(Tables(spark, folder))


def data_quality_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All violations, written with per-table counts; returns the written violations."""
    out = out or run_folder(spark, "data_quality_report")
    violations = write_and_read(spark, quality.data_quality_report(Tables(spark, folder), AS_OF),
                                out, "violations")
    counts = violations.groupBy("table_name", "rule").agg(F.count("*").alias("violations"))
    write_parquet(counts, out, "violation_counts")
    return violations
