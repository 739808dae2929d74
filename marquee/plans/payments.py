"""Receipt and approval jobs."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import payments as P
from marquee.operators.booking import max_id, number_in_order
from marquee.operators.changes import audit_rows, insert_audit_rows, restrict
from marquee.plans.lifecycle import AS_OF, persist
from marquee.session import run_folder
from marquee.sources.tables import Tables, table_path
from marquee.sources.writers import write_and_read, write_parquet
from marquee.streaming.runner import is_stored

RECEIPT_ORDER = ["received_at", "hit_id"]


def match_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Each photo receipt with its sender's latest pending order."""
    return P.match_receipts(Tables(spark, folder))


def receipt_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """One outbox row per matched receipt and admin."""
    db = Tables(spark, folder)
    return P.receipt_fanout(db, P.match_receipts(db))


def duplicate_references(spark: SparkSession, folder: str) -> DataFrame:
    """Photo deliveries whose reference was stored or used earlier."""
    return P.duplicate_references(Tables(spark, folder))


def approval_reactions(spark: SparkSession, folder: str) -> DataFrame:
    """First admin thumbs-up per pending order."""
    return P.approval_reactions(Tables(spark, folder))


def approval_notices(spark: SparkSession, folder: str) -> DataFrame:
    """One buyer notice per order approved by reaction."""
    db = Tables(spark, folder)
    return P.approval_notices(db, P.approval_reactions(db))


def new_payments(db: Tables, matched: DataFrame, reject_duplicates: bool = False) -> DataFrame:
    """Pending payments for matched receipts, ids after the highest in delivery order.

    With ``reject_duplicates`` a receipt whose reference is already stored
    or was used by an earlier receipt records nothing.
    """
    m = matched.filter(F.col("order_id").isNotNull())
    if reject_duplicates:
        dups = P.duplicate_references(db).filter("duplicate").select("hit_id")
        m = m.join(dups, "hit_id", "left_anti")
    received = db.webhook_hits.select("hit_id", "received_at")
    m = m.join(received, "hit_id")
    m = number_in_order(m, max_id(db.payments), "payment_id", order=RECEIPT_ORDER, time_col="received_at")
    return m


def payment_rows(numbered: DataFrame) -> DataFrame:
    return numbered.select(
        F.col("payment_id").alias("id"), F.lit(1).cast("long").alias("payment_method_id"),
        F.col("order_total").alias("amount"), "order_id", F.col("sent_at").alias("created_at"),
        F.lit("pending").alias("status"), F.col("file_id").alias("voucher_url"),
        F.col("file_id").alias("reference_number"))


def record_payments(spark: SparkSession, folder: str, out: str | None = None,
                    reject_duplicates: bool = False) -> DataFrame:
    """A pending payment per matched receipt; writes the grown payments table."""
    db = Tables(spark, folder)
    out = out or run_folder(spark, "record_payments")
    numbered = write_and_read(spark, new_payments(db, P.match_receipts(db), reject_duplicates), out,
                              "matched_receipts")
    persist(spark, out, {"payments": db.payments.unionByName(payment_rows(numbered))})
    return numbered.select("payment_id", "hit_id", "order_id", F.col("order_total").alias("amount"),
                           F.col("file_id").alias("reference_number"))


def process_payment_receipts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whole receipt job: payments, admin copies (outbox), tracking rows, audit rows."""
    db = Tables(spark, folder)
    out = out or run_folder(spark, "process_payment_receipts")
    matched = write_and_read(spark, P.match_receipts(db), out, "matched_receipts")
    numbered = write_and_read(spark, new_payments(db, matched), out, "new_payments")
    pays = payment_rows(numbered)
    persist(spark, out, {"payments": db.payments.unionByName(pays)})
    copies = write_and_read(spark, P.receipt_fanout(db, matched), out, "admin_copies_outbox")
    write_parquet(tracking_rows(db), os.path.join(out, "tables"), "admin_payment_msgs")
    write_parquet(insert_audit_rows(pays, "payments", AS_OF), out, "audit_logs")
    n_copies = copies.groupBy("hit_id").agg(F.count("*").alias("admin_copies"))
    return (matched.join(numbered.select("hit_id", "payment_id"), "hit_id", "left")
            .join(n_copies, "hit_id", "left")
            .select("hit_id", "update_id",
                    F.when(F.col("order_id").isNotNull(), "recorded").otherwise("no_pending_order").alias("status"),
                    "order_id", "payment_id",
                    F.when(F.col("order_id").isNotNull(), F.coalesce("admin_copies", F.lit(0)))
                    .otherwise(F.lit(0)).cast("long").alias("admin_copies")))


def tracking_rows(db: Tables) -> DataFrame:
    """Receipt copies sent to admins, one per (admin, message), as the receipt job records them."""
    copies = P.receipt_fanout(db, P.match_receipts(db))
    return copies.select("order_id", "admin_telegram_id",
                         F.concat(F.lit("receipt:"), F.col("hit_id").cast("string")).alias("message_id"),
                         F.lit(AS_OF).cast("timestamp_ntz").alias("created_at"))


def _remaining_tracking(db: Tables, approved: DataFrame) -> DataFrame:
    return tracking_rows(db).join(approved.select("order_id"), "order_id", "left_anti")


def approve_orders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Approve orders by admin reaction; writes the updated tables and drops their tracking rows."""
    db = Tables(spark, folder)
    out = out or run_folder(spark, "approve_orders")
    approved = write_and_read(spark, P.approval_reactions(db), out, "approvals")
    counts, tables = P.approve_orders(db, approved)
    counts = write_and_read(spark, counts, out, "approval_counts")
    persist(spark, out, {**tables, "admin_payment_msgs": _remaining_tracking(db, approved)})
    return counts


def _rows_of_orders(db: Tables, orders: DataFrame) -> dict[str, DataFrame]:
    """Ids, per table, of the rows that belong to ``orders``; an approval changes no others."""
    lines = db.order_details.join(orders.select("order_id"), "order_id", "left_semi")
    return {
        "venue_orders": orders.select(F.col("order_id").alias("id")),
        "tickets": lines.select(F.col("ticket_id").alias("id")),
        "reservations": lines.select(F.col("reservation_id").alias("id")),
        "payments": db.payments.join(orders.select("order_id"), "order_id", "left_semi").select("id"),
    }


def process_payment_approvals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whole approval job: effects, buyer notices (outbox), UPDATE audit rows of all changed tables.

    A run over the tables that an earlier one wrote finds no order of it
    pending.  Run again with the ``out`` of a finished run, the job returns
    that run's result and neither approves nor notifies anyone a second time.
    """
    out = out or run_folder(spark, "process_payment_approvals")
    finished = table_path(out, "approved_orders")
    if is_stored(spark, finished):
        return spark.read.parquet(finished)
    db = Tables(spark, folder)
    approved = write_and_read(spark, P.approval_reactions(db), out, "approvals")
    counts, tables = P.approve_orders(db, approved)
    counts = write_and_read(spark, counts, out, "approval_counts")
    persist(spark, out, {**tables, "admin_payment_msgs": _remaining_tracking(db, approved)})
    notices = write_and_read(spark, P.approval_notices(db, approved), out, "buyer_notices_outbox")
    audit = [audit_rows(restrict(db[name], ids), restrict(tables[name], ids), name, AS_OF)
             for name, ids in _rows_of_orders(db, approved).items()]
    write_parquet(reduce(DataFrame.unionByName, audit), out, "audit_logs")
    result = (approved.join(counts, "order_id")
              .join(notices.select("order_id", F.lit(True).alias("_n")), "order_id", "left")
              .select("order_id", "admin_telegram_id", "tickets_activated", "reservations_confirmed",
                      "payments_verified", F.coalesce("_n", F.lit(False)).alias("notified")))
    return write_and_read(spark, result, out, "approved_orders")
