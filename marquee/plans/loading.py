"""Load the source tables into a typed, checked copy."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.session import run_folder
from marquee.sources.tables import read_table

SOURCE_TABLES = ["users", "venue_events", "dico_tables", "type_tickets", "table_prices",
                 "venue_orders", "reservations", "tickets", "order_details", "payments",
                 "webhook_hits", "tool_calls"]


def _first_null(required: list[str]):
    """Name of the first required column that is null, or null."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])


def load_table(spark: SparkSession, folder: str, name: str, out: str) -> tuple[str, str]:
    """Write ``name`` split into loaded rows and quarantined rows; returns both paths.

    The source is read with its declared schema (a different stored schema
    fails).  Rows with a null in a required column go to quarantine with the
    name of that column; all other rows load unchanged.  The quarantine pass
    filters on ``IS NULL`` of the required columns, which Parquet row-group
    statistics answer without reading clean row groups.
    """
    df = read_table(spark, folder, name)
    required = schemas.required_columns(name)
    bad = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    loaded_path = os.path.join(out, "tables", f"{name}.parquet")
    quarantine_path = os.path.join(out, "quarantine", f"{name}.parquet")
    df.filter(~bad).write.mode("errorifexists").parquet(loaded_path)
    (df.filter(bad).withColumn("failing_column", _first_null(required))
     .write.mode("errorifexists").parquet(quarantine_path))
    return loaded_path, quarantine_path


def load_venue_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load all twelve tables; one row of counts per table.

    Typed tables land in ``out/tables``, quarantined rows in
    ``out/quarantine``.  Counts come from the written files, so they always
    describe what was stored.
    """
    out = out or run_folder(spark, "load_venue_tables")
    rows = []
    for name in SOURCE_TABLES:
        loaded_path, quarantine_path = load_table(spark, folder, name, out)
        loaded = spark.read.parquet(loaded_path).count()
        quarantined = spark.read.parquet(quarantine_path).count()
        rows.append((name, loaded + quarantined, loaded, quarantined))
    summary = spark.createDataFrame(
        rows, "table_name string, rows_read long, rows_loaded long, rows_quarantined long")
    summary.coalesce(1).write.mode("errorifexists").parquet(os.path.join(out, "load_summary.parquet"))
    return spark.read.parquet(os.path.join(out, "load_summary.parquet"))
