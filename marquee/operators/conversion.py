"""How far people get: from hold to confirmed table, from receipt to approval, from first message to the door."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import next_six_am
from marquee.sources.tables import Tables
from marquee.sources.updates import epoch_to_ntz, with_update

THUMBS_UP = "👍"
ADMIN = 1  # user type
CONFIRMED = 2  # reservation state
USED = 2  # ticket state


def _verified() -> Column:
    return F.col("status") == "verified"


def hold_conversion(db: Tables) -> DataFrame:
    """``(event_id, holds, converted, conversion_rate)``: holds confirmed and paid before their 06:00 deadline.

    Only the first confirmation and the first verified payment of a hold can
    decide, so log rows and payments are reduced to these before they meet.
    """
    state = F.from_json("new_data", "reservation_state_id decimal(38, 10)")["reservation_state_id"]
    confirmed = (db.audit_logs.filter("table_name = 'reservations'").filter(state == CONFIRMED)
                 .groupBy(F.col("record_id").alias("id")).agg(F.min("performed_at").alias("confirmed_at")))
    paid_orders = db.payments.filter(_verified()).groupBy("order_id").agg(F.min("created_at").alias("paid_at"))
    paid = (db.order_details.filter("reservation_id IS NOT NULL").select(F.col("reservation_id").alias("id"), "order_id")
            .join(paid_orders, "order_id").groupBy("id").agg(F.min("paid_at").alias("paid_at")))
    deadline = next_six_am(F.col("reserved_at"))
    in_time = F.coalesce((F.col("confirmed_at") < deadline) & (F.col("paid_at") < deadline), F.lit(False))
    holds = (db.reservations.filter("event_id IS NOT NULL").select("id", "event_id", "reserved_at")
             .join(confirmed, "id", "left").join(paid, "id", "left")
             .groupBy("event_id").agg(F.count("*").alias("holds"), F.count_if(in_time).alias("converted")))
    count = [F.coalesce(c, F.lit(0)).alias(c) for c in ("holds", "converted")]
    return (db.venue_events.select(F.col("id").alias("event_id")).join(holds, "event_id", "left").select("event_id", *count)
            .withColumn("conversion_rate", F.try_divide(F.col("converted").cast("double"), F.col("holds"))))


def approval_latency(db: Tables) -> DataFrame:
    """Per order, seconds from its first photo receipt to the first admin thumbs-up after it, with that day's percentiles."""
    receipts = (db.payments.filter("voucher_url IS NOT NULL").groupBy(F.col("order_id").alias("id"))
                .agg(F.min("created_at").alias("receipt_at")))
    admins = db.users.filter(F.col("type_user_id") == ADMIN).select(F.col("telegram_id").alias("admin")).distinct()
    reaction = F.col("u.message_reaction")
    thumbs = F.exists(reaction["new_reaction"], lambda r: (r["type"] == "emoji") & (r["emoji"] == THUMBS_UP))
    ups = (with_update(db.webhook_hits.filter("channel = 'admin'")).filter(thumbs)
           .select(reaction["message_id"].alias("admin_msg_id"), reaction["user"]["id"].alias("admin"),
                   epoch_to_ntz(reaction["date"]).alias("at"))
           .join(admins, "admin", "left_semi").select("admin_msg_id", "at").distinct())
    approved = (db.venue_orders.select("id", "admin_msg_id").join(receipts, "id").join(ups, "admin_msg_id")
                .filter("at >= receipt_at").groupBy(F.col("id").alias("order_id"), "receipt_at").agg(F.min("at").alias("approved_at")))
    micros = [F.unix_micros(F.col(c).cast("timestamp")) for c in ("approved_at", "receipt_at")]
    rows = approved.withColumn("latency_s", (micros[0] - micros[1]) / 1e6).withColumn("day", F.to_date("approved_at"))
    days = (rows.groupBy("day").agg(F.percentile("latency_s", [0.5, 0.9, 0.99]).alias("p"))
            .select("day", *(F.col("p")[i].alias(f"day_p{p}_s") for i, p in enumerate((50, 90, 99)))))
    return rows.join(days, "day").select("order_id", "receipt_at", "approved_at", "latency_s", "day_p50_s", "day_p90_s", "day_p99_s")


def customer_funnel(db: Tables) -> DataFrame:
    """By month of first message: customers, and how many ordered, paid, had a payment verified and were admitted.

    Each step is about one order: a customer counts where one of their orders
    since the first message got that far.
    """
    message = F.col("u.message")
    contacts = (with_update(db.webhook_hits.filter("channel = 'customer'"))
                .select(message["from"]["id"].alias("telegram_id"), message["date"].alias("date"))
                .filter("telegram_id IS NOT NULL AND date IS NOT NULL")
                .groupBy("telegram_id").agg(epoch_to_ntz(F.min("date")).alias("first_contact")))
    payments = db.payments.groupBy(F.col("order_id").alias("id")).agg(
        F.lit(True).alias("paid"), F.coalesce(F.max(_verified()), F.lit(False)).alias("verified"))
    used = db.tickets.filter(F.col("ticket_state_id") == USED).select(F.col("id").alias("ticket_id"))
    entered = (db.order_details.select("order_id", "ticket_id").join(used, "ticket_id", "left_semi")
               .select(F.col("order_id").alias("id")).distinct().withColumn("entered", F.lit(True)))
    orders = (db.venue_orders.select("id", "user_id", "created_at").join(payments, "id", "left").join(entered, "id", "left")
              .na.fill(False, ["paid", "verified", "entered"]))
    steps = {"ordered": F.lit(True), "paid": F.col("paid"), "verified": F.col("verified"),
             "admitted": F.col("verified") & F.col("entered")}
    owners = db.users.filter("telegram_id IS NOT NULL").select(F.col("id").alias("user_id"), "telegram_id").distinct()
    reached = (contacts.join(owners, "telegram_id").join(orders, "user_id").filter("created_at >= first_contact")
               .groupBy("telegram_id").agg(*(F.max(done).alias(step) for step, done in steps.items())))
    return (contacts.join(reached, "telegram_id", "left")
            .groupBy(F.trunc("first_contact", "month").alias("cohort_month"))
            .agg(F.count("*").alias("contacted"), *(F.count_if(step).alias(step) for step in steps)))
