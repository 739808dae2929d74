"""Sales and holds: outcomes per request and the grown tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas as S
from marquee.operators import booking as B
from marquee.operators.changes import apply_changes, insert_audit_rows
from marquee.operators.sizing import materialize
from marquee.plans.lifecycle import AS_OF, persist
from marquee.session import run_folder
from marquee.sources.tables import Tables
from marquee.sources.writers import write_and_read, write_parquet

MONEY_TOTAL = "decimal(20,2)"


def allocate_tickets(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ticket sales per request; writes the grown orders, tickets and lines."""
    result, _ = purchases(spark, folder, out or run_folder(spark, "allocate_tickets"))
    return result.select("request_id", "status", "reason", "type_ticket_id", "quantity", "remaining_after")


def purchases(spark: SparkSession, folder: str, out: str) -> tuple[DataFrame, dict]:
    """Outcome of each purchase request, and what was sold; writes the grown tables."""
    db = Tables(spark, folder)
    sale = B.allocate_tickets(db)
    outcome = write_and_read(spark, sale.outcome, out, "sale_outcomes")
    acc = outcome.filter(F.col("status") == "accepted").select("request_id").join(sale.accepted, "request_id")
    acc = materialize(B.number_in_order(materialize(acc), B.max_id(db.venue_orders), "order_id"))
    acc = B.number_in_order(acc, B.max_id(db.tickets), "first_ticket_id", F.col("quantity"))
    acc = write_and_read(spark, acc, out, "accepted_purchases")
    orders = acc.select(
        F.col("order_id").alias("id"), "user_id", F.col("ts").alias("ordered_at"),
        (F.col("price") * F.col("quantity").cast("decimal(10,0)")).try_cast(S.MONEY).alias("total"),
        F.lit("pending").alias("status"), F.lit(None).cast("long").alias("admin_msg_id"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    tickets = acc.select("user_id", "type_ticket_id", "ts", "price", "order_id", F.explode(F.sequence(
        F.col("first_ticket_id"), F.col("first_ticket_id") + F.col("quantity") - 1)).alias("id"))
    new_tickets = tickets.select("id", "user_id", "type_ticket_id",
                                 F.lit(S.TK_PENDING).cast("long").alias("ticket_state_id"),
                                 F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    first_line = B.max_id(db.order_details)
    lines = tickets.select(
        (F.lit(first_line) + F.col("id") - F.lit(B.max_id(db.tickets))).alias("id"), "order_id",
        F.col("id").alias("ticket_id"), F.lit(None).cast("long").alias("reservation_id"),
        F.lit(1).alias("quantity"), F.col("price").alias("unit_price"),
        F.lit(0).cast(S.MONEY).alias("discount"), "type_ticket_id", F.lit(None).cast("long").alias("table_id"))
    tables = {"venue_orders": db.venue_orders.unionByName(orders),
              "tickets": db.tickets.unionByName(new_tickets),
              "order_details": db.order_details.unionByName(lines)}
    persist(spark, out, tables)
    audit = insert_audit_rows(orders, "venue_orders", AS_OF).unionByName(
        insert_audit_rows(new_tickets, "tickets", AS_OF))
    write_parquet(audit, out, "audit_logs")
    result = outcome.join(acc.select("request_id", "order_id", "price", "quantity")
                          .withColumnRenamed("quantity", "_q"), "request_id", "left")
    result = result.withColumn("tickets", F.col("_q").cast("long")).withColumn(
        "total", (F.col("price") * F.col("_q").cast("decimal(10,0)")).cast(MONEY_TOTAL))
    return result, {"orders": orders, "acc": acc}


def process_ticket_purchases(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whole purchase job: outcomes, grown orders, tickets and lines, INSERT audit rows."""
    result, _ = purchases(spark, folder, out or run_folder(spark, "process_ticket_purchases"))
    return result.select("request_id", "status", "reason", "order_id", "tickets", "total")


def _reservations(spark: SparkSession, folder: str, out: str) -> DataFrame:
    db = Tables(spark, folder)
    sale = B.reserve_tables(db)
    outcome = write_and_read(spark, sale.outcome, out, "hold_outcomes")
    acc = outcome.filter(F.col("status") == "accepted").select("request_id").join(sale.accepted, "request_id")
    acc = B.number_in_order(acc, B.max_id(db.reservations), "reservation_id")
    acc = B.number_in_order(acc, B.max_id(db.venue_orders), "order_id")
    acc = B.number_in_order(acc, B.max_id(db.order_details), "line_id")
    acc = write_and_read(spark, acc, out, "accepted_holds")
    res = acc.select(F.col("reservation_id").alias("id"),
                     F.lit(S.RES_PENDING).cast("long").alias("reservation_state_id"), "user_id",
                     F.col("ts").alias("reserved_at"), "table_id", "event_id", "expires_at",
                     F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    orders = acc.select(F.col("order_id").alias("id"), "user_id", F.col("ts").alias("ordered_at"),
                        F.col("price").alias("total"), F.lit("pending").alias("status"),
                        F.lit(None).cast("long").alias("admin_msg_id"),
                        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    lines = acc.select(F.col("line_id").alias("id"), "order_id", F.lit(None).cast("long").alias("ticket_id"),
                       "reservation_id", F.lit(1).alias("quantity"), F.col("price").alias("unit_price"),
                       F.lit(0).cast(S.MONEY).alias("discount"), F.lit(None).cast("long").alias("type_ticket_id"),
                       "table_id")
    booked = acc.select(F.col("table_id").alias("id"),
                        F.lit(S.TBL_RESERVED).cast("long").alias("table_state_id"))
    tables = {"reservations": db.reservations.unionByName(res),
              "venue_orders": db.venue_orders.unionByName(orders),
              "order_details": db.order_details.unionByName(lines),
              "dico_tables": apply_changes(db.dico_tables, booked, ["table_state_id"])}
    persist(spark, out, tables)
    audit = insert_audit_rows(res, "reservations", AS_OF).unionByName(
        insert_audit_rows(orders, "venue_orders", AS_OF))
    write_parquet(audit, out, "audit_logs")
    return outcome.join(acc.select("request_id", "reservation_id", "order_id"), "request_id", "left")


def reserve_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Table holds per request; writes grown reservations, orders, lines and booked tables."""
    result = _reservations(spark, folder, out or run_folder(spark, "reserve_tables"))
    return result.select("request_id", "status", "reason", "table_id", "event_id", "expires_at", "price")


def process_table_reservations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whole hold job: outcomes with hold, order and total; writes the grown tables and audit rows."""
    result = _reservations(spark, folder, out or run_folder(spark, "process_table_reservations"))
    return result.select("request_id", "status", "reason", "reservation_id", "order_id", "table_id",
                         "expires_at", F.col("price").alias("total"))


def create_orders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Pending orders for the accepted purchases and holds, numbered together in request order.

    Writes the orders and order lines with the new ones added, a line for each ticket or table.
    """
    db = Tables(spark, folder)
    out = out or run_folder(spark, "create_orders")
    tickets = B.allocate_tickets(db).accepted.select(
        "request_id", "ts", "user_id", "type_ticket_id", F.lit(None).cast("long").alias("table_id"), "price",
        (F.col("price") * F.col("quantity").cast("decimal(10,0)")).cast(MONEY_TOTAL).alias("total"),
        F.col("quantity").cast("long").alias("lines"))
    holds = B.reserve_tables(db).accepted.select(
        "request_id", "ts", "user_id", F.lit(None).cast("long").alias("type_ticket_id"), "table_id", "price", F.col("price").cast(MONEY_TOTAL).alias("total"),
        F.lit(1).cast("long").alias("lines"))
    both = materialize(tickets.unionByName(holds).filter(F.col("total") >= 0))
    numbered = materialize(B.number_in_order(both, B.max_id(db.venue_orders), "order_id"))
    numbered = B.number_in_order(numbered, B.max_id(db.order_details), "first_line", F.col("lines"))
    numbered = write_and_read(spark, numbered, out, "numbered_requests")
    orders = numbered.select(
        F.col("order_id").alias("id"), "user_id", F.col("ts").alias("ordered_at"), F.col("total").try_cast(S.MONEY).alias("total"),
        F.lit("pending").alias("status"), F.lit(None).cast("long").alias("admin_msg_id"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    lines = numbered.select(
        F.explode(F.sequence("first_line", F.col("first_line") + F.col("lines") - 1)).alias("id"), "order_id",
        F.lit(None).cast("long").alias("ticket_id"), F.lit(None).cast("long").alias("reservation_id"),
        F.lit(1).alias("quantity"), F.col("price").cast(S.MONEY).alias("unit_price"), F.lit(0).cast(S.MONEY).alias("discount"),
        "type_ticket_id", "table_id")
    persist(spark, out, {"venue_orders": db.venue_orders.unionByName(orders),
                         "order_details": db.order_details.unionByName(lines)})
    result = numbered.select("order_id", "request_id", "user_id", F.col("ts").alias("ordered_at"), "total", "lines")
    return write_and_read(spark, result, out, "orders")
