"""Report jobs: ``(spark, folder) -> DataFrame`` over the tables in ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import lookup, reports
from marquee.sources.tables import Tables
from marquee.sources.updates import is_json_text


def ticket_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Capacity, sold and left per ticket tier."""
    return reports.ticket_capacity(Tables(spark, folder))


def ticket_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Tiers of an event with tickets left, cheapest first."""
    return reports.ticket_availability(Tables(spark, folder))


def open_events(spark: SparkSession, folder: str) -> DataFrame:
    """Published or ongoing events, earliest start first."""
    return reports.open_events(Tables(spark, folder)).orderBy("start_time", "id")


def line_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Subtotal of every order line."""
    return reports.line_subtotals(Tables(spark, folder))


def reservation_deadlines(spark: SparkSession, folder: str) -> DataFrame:
    """First 06:00 after each booking time."""
    return reports.reservation_deadlines(Tables(spark, folder))


def available_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Free tables of every open event with that event's price."""
    return reports.available_tables(Tables(spark, folder))


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per event, tables grouped by type, capacity and price."""
    return reports.table_inventory(Tables(spark, folder))


def event_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Admin overview per event with table groups and tiers."""
    return reports.event_overview(Tables(spark, folder))


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line of known buyers with tier, table and states."""
    return reports.order_history(Tables(spark, folder))


def pending_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders awaiting approval, oldest first."""
    return reports.pending_orders(Tables(spark, folder))


def recent_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's five latest orders."""
    return reports.recent_orders(Tables(spark, folder))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stored total next to the sum of each order's lines."""
    return reports.order_totals(Tables(spark, folder))


def reconcile_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose stored total differs from their lines."""
    return reports.reconcile_order_totals(Tables(spark, folder))


def order_payment_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: payments, verified and pending money, balance."""
    return reports.order_payment_balance(Tables(spark, folder))


def event_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per event: orders, tickets, holds and verified money."""
    return reports.event_revenue(Tables(spark, folder))


def event_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """One sales line per event."""
    return reports.event_dashboard(Tables(spark, folder))


def resolve_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct event name typed in a request, resolved as the booking tools do."""
    db = Tables(spark, folder)
    texts = (db.tool_calls
             .select(F.when(is_json_text(F.col("args"), "event_name"), F.from_json("args", "event_name string")["event_name"])
                     .alias("search_text"))
             .filter(F.col("search_text").isNotNull()).distinct())
    resolved = lookup.resolve_texts(texts, db.venue_events)
    ev = db.venue_events.select(F.col("id").alias("event_id"), "name", "description",
                                "start_time", "end_time")
    return (resolved.join(ev, "event_id", "left")
            .select("search_text", "match_count", "event_id", "name", "description",
                    "start_time", "end_time"))
