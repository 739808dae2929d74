"""Money that is due back to buyers for what was cancelled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import schemas as S
from marquee.sources.tables import Tables


def cancelled_goods(db: Tables) -> tuple[DataFrame, DataFrame]:
    """``(ticket_id)`` and ``(reservation_id)`` of all that is cancelled, by itself or with its event."""
    events = db.venue_events.filter(F.col("event_state_id") == S.EV_CANCELLED).select(F.col("id").alias("event_id"), F.lit(True).alias("off"))
    tiers = db.type_tickets.join(events, "event_id").select(F.col("id").alias("type_ticket_id"), "off")
    tickets = (db.tickets.join(tiers, "type_ticket_id", "left")
               .filter((F.col("ticket_state_id") == S.TK_CANCELLED) | F.col("off")).select(F.col("id").alias("ticket_id")))
    reservations = (db.reservations.join(events, "event_id", "left")
                    .filter((F.col("reservation_state_id") == S.RES_CANCELLED) | F.col("off"))
                    .select(F.col("id").alias("reservation_id")))
    return tickets, reservations


def refunds_due(db: Tables) -> DataFrame:
    """Per order with a cancelled line: what was paid beyond the lines that are kept, and how to pay it back.

    Lines and payments are each added up by order before they meet.
    """
    tickets, reservations = (goods.distinct().withColumn(flag, F.lit(True))
                             for goods, flag in zip(cancelled_goods(db), ("no_ticket", "no_table")))
    cancelled = F.coalesce("no_ticket", "no_table", F.lit(False))
    worth = (F.col("unit_price") - F.col("discount")) * F.col("quantity")
    money = "decimal(38,2)"
    lines = (db.order_details.join(tickets, "ticket_id", "left").join(reservations, "reservation_id", "left")
             .groupBy("order_id").agg(F.max(cancelled).alias("cancelled"),
                                      F.coalesce(F.sum(F.when(~cancelled, worth)), F.lit(0)).cast(money).alias("kept_value"))
             .filter("cancelled"))
    paid = (db.payments.filter("status = 'verified'").groupBy("order_id")
            .agg(F.sum("amount").cast(money).alias("paid"),
                 F.max_by("payment_method_id", F.struct("created_at", "id")).alias("payment_method_id")))
    return (lines.join(paid, "order_id").filter("paid > kept_value")
            .join(db.venue_orders.select(F.col("id").alias("order_id"), "user_id"), "order_id")
            .select("order_id", "user_id", "paid", "kept_value", (F.col("paid") - F.col("kept_value")).cast(money).alias("refund"),
                    "payment_method_id"))
