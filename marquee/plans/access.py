"""Admin pairing jobs and the open-events JSON export."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import json_object
from marquee.operators import access as A
from marquee.operators import reports
from marquee.plans.lifecycle import persist
from marquee.session import run_folder
from marquee.sources.tables import Tables
from marquee.sources.writers import write_and_read, write_json_lines


def register_pairing_codes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Issued admin pairing codes with their five-minute expiry; writes the code table."""
    out = out or run_folder(spark, "register_pairing_codes")
    result = write_and_read(spark, A.register_pairing_codes(Tables(spark, folder)), out, "code_requests")
    codes = result.filter(F.col("status") == "accepted").select(
        F.col("request_id").alias("id"), "code", "telegram_id", "expires_at", "created_at")
    persist(spark, out, {"pairing_codes": codes})
    return result


def verify_pairing_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each redeem attempt checked against the codes issued to the same sender."""
    return A.verify_pairing_codes(Tables(spark, folder))


def promote_admins(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Promote senders of valid codes to admin; writes users, remaining codes and the action log."""
    out = out or run_folder(spark, "promote_admins")
    result, tables = A.promote_admins(Tables(spark, folder))
    result = write_and_read(spark, result, out, "promotions")
    persist(spark, out, tables)
    return result


def open_events_json(db: Tables) -> DataFrame:
    """Open events rendered as the tools' JSON: text raw, times and money as strings."""
    ev = reports.open_events(db)
    line = json_object([("id", F.col("id"), "number"), ("name", F.col("name"), "string"),
                        ("description", F.col("description"), "string"),
                        ("start_time", F.col("start_time"), "timestamp"),
                        ("end_time", F.col("end_time"), "timestamp")])
    return ev.select("id", line.alias("json"))


def export_open_events_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write open events as one JSON-lines folder; returns (id, json)."""
    out = out or run_folder(spark, "export_open_events_json")
    rows = write_and_read(spark, open_events_json(Tables(spark, folder)), out, "open_events_rows")
    write_json_lines(rows.orderBy("id"), out, "open_events.jsonl", "json")
    return rows
