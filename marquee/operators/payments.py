"""Payment receipts, admin approvals and notices.

A buyer sends a photo of the transfer receipt to the customer bot; it is
attached to the buyer's latest pending order, recorded as a pending
payment and copied to every admin.  An admin's thumbs-up on the copy
approves the order: its tickets become active, its holds confirmed and its
pending payments verified, and the buyer is told.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import schemas as S
from marquee.operators.scan import carry_state, epoch_seconds, needs_split, time_bucket
from marquee.operators.sizing import broadcast_if_small, materialize
from marquee.sources.tables import Tables
from marquee.sources.updates import photo_hits, photo_receipts, reactions

THUMBS_UP = "👍"


def match_receipts(db: Tables, hits: DataFrame | None = None) -> DataFrame:
    """Each photo receipt with its sender's latest pending order at the time it was sent.

    An as-of join: receipts and candidate orders of the same sender are put
    in one time order (orders first on equal times) and every receipt takes
    the last order before it.  The scan is bucketed by hour, so a sender
    with a huge history is not one task.
    """
    receipts = photo_receipts(hits if hits is not None else db.webhook_hits)
    owners = (db.users.filter(F.col("telegram_id").isNotNull())
              .select(F.col("id").alias("user_id"), F.col("telegram_id").alias("sender_id")))
    orders = (db.venue_orders.filter(F.col("status") == "pending")
              .select(F.col("id").alias("order_id"), "user_id", "created_at", F.col("total").alias("order_total"))
              .join(owners, "user_id"))
    o_rows = orders.select(
        "sender_id", F.col("created_at").alias("_time"), F.lit(0).alias("_kind"), F.col("order_id").alias("_tie"),
        F.struct("order_id", "order_total").alias("cand"),
        *[F.lit(None).cast(t).alias(c) for c, t in
          [("hit_id", "long"), ("update_id", "long"), ("sent_at", "timestamp_ntz"), ("file_id", "string")]])
    r_rows = receipts.select(
        "sender_id", F.col("sent_at").alias("_time"), F.lit(1).alias("_kind"), F.col("hit_id").alias("_tie"),
        F.lit(None).cast("struct<order_id:bigint,order_total:decimal(10,2)>").alias("cand"),
        "hit_id", "update_id", "sent_at", "file_id")
    both = materialize(o_rows.unionByName(r_rows).filter(F.col("sender_id").isNotNull() & F.col("_time").isNotNull())
                       .withColumn("_b", time_bucket(["sender_id"], epoch_seconds(F.col("_time"))))
                       .withColumn("_no", F.lit(False)))
    scanned = carry_state(both, ["sender_id"], ["_time", "_kind", "_tie"], sticky=["cand"], resettable=[],
                          hard="_no", soft="_no", split=needs_split(both, ["sender_id"]))
    matched = scanned.filter(F.col("_kind") == 1).select(
        "hit_id", "update_id", "sender_id", "sent_at", "file_id",
        F.col("cand.order_id").alias("order_id"), F.col("cand.order_total").alias("order_total"))
    # Receipts without sender or date keep null matches.
    unmatched = (receipts.filter(F.col("sender_id").isNull() | F.col("sent_at").isNull())
                 .select("hit_id", "update_id", "sender_id", "sent_at", "file_id",
                         F.lit(None).cast("long").alias("order_id"),
                         F.lit(None).cast(S.MONEY).alias("order_total")))
    return matched.unionByName(unmatched)


def admins(db: Tables) -> DataFrame:
    """Distinct chat ids of admin users."""
    return (db.users.filter((F.col("type_user_id") == S.ADMIN) & F.col("telegram_id").isNotNull())
            .select(F.col("telegram_id").alias("admin_telegram_id")).distinct())


def receipt_fanout(db: Tables, matched: DataFrame) -> DataFrame:
    """One outbox row per matched receipt and admin.

    The result is receipts x admins by definition; the admin list is
    broadcast after a size check (staff, not customers).
    """
    _, adm = broadcast_if_small(admins(db))
    return (matched.filter(F.col("order_id").isNotNull())
            .crossJoin(adm)
            .select("hit_id", "order_id", "admin_telegram_id", "file_id"))


def duplicate_references(db: Tables) -> DataFrame:
    """Photo deliveries whose reference was stored already or used earlier in the batch."""
    batch = photo_hits(db.webhook_hits)
    stored = (db.payments.filter(F.col("reference_number").isNotNull())
              .select(F.col("reference_number").alias("reference")).distinct()
              .withColumn("_stored", F.lit(True)))
    firsts = (batch.filter(F.col("reference").isNotNull()).groupBy("reference")
              .agg(F.min_by("hit_id", F.struct("received_at", "hit_id")).alias("_first")))
    out = batch.join(stored, "reference", "left").join(firsts, "reference", "left")
    reason = (F.when(F.col("_stored"), "stored")
              .when(F.col("reference").isNotNull() & (F.col("hit_id") != F.col("_first")), "earlier"))
    return out.select("hit_id", "reference", reason.isNotNull().alias("duplicate"), reason.alias("reason"))


def approval_reactions(db: Tables) -> DataFrame:
    """First admin thumbs-up per pending order, on the order's receipt copy."""
    rea = reactions(db.webhook_hits)
    thumbs = F.exists("new_reaction", lambda r: (r["type"] == "emoji") & (r["emoji"] == THUMBS_UP))
    admin_ids = admins(db).withColumnRenamed("admin_telegram_id", "reactor_id")
    pending = (db.venue_orders.filter((F.col("status") == "pending") & F.col("admin_msg_id").isNotNull())
               .select(F.col("id").alias("order_id"), F.col("admin_msg_id").alias("message_id")))
    ok = (rea.filter(F.coalesce(thumbs, F.lit(False)))
          .join(admin_ids, "reactor_id", "left_semi")
          .join(pending, "message_id"))
    return (ok.groupBy("order_id")
            .agg(F.min_by(F.struct("hit_id", "update_id", "reactor_id", "date"),
                          F.struct("date", "update_id")).alias("w"))
            .select("order_id", F.col("w.hit_id").alias("hit_id"), F.col("w.update_id").alias("update_id"),
                    F.col("w.reactor_id").alias("admin_telegram_id"),
                    F.timestamp_seconds(F.col("w.date")).cast("timestamp_ntz").alias("reacted_at")))


def approval_notices(db: Tables, approved: DataFrame) -> DataFrame:
    """One message per approved order to its buyer's chat."""
    buyers = (db.venue_orders.select(F.col("id").alias("order_id"), "user_id")
              .join(db.users.select(F.col("id").alias("user_id"), F.col("telegram_id").alias("buyer_telegram_id")),
                    "user_id")
              .filter(F.col("buyer_telegram_id").isNotNull()))
    return (approved.select("order_id").join(buyers, "order_id")
            .groupBy("order_id").agg(F.min("buyer_telegram_id").alias("buyer_telegram_id"))
            .select("order_id", "buyer_telegram_id",
                    F.format_string("✅ Tu pago de la orden %d fue aprobado. ¡Te esperamos en la fiesta!",
                                    F.col("order_id")).alias("message")))


def approve_orders(db: Tables, approved: DataFrame, mode: str = "reaction") -> tuple[DataFrame, dict[str, DataFrame]]:
    """Effects of approving orders, and the per-order change counts.

    * ``reaction`` (admin thumbs-up): every ticket and reservation named by
      the order's lines becomes active / confirmed whatever its state, so
      cancelled ones revive; pending payments become verified.
    * ``manual`` (the admin tool): the same, but payments stay as they are.
    * ``guarded``: only pending rows change (pending tickets, pending
      holds, pending payments), and an order is skipped when confirming one
      of its holds would put a second live hold on a table.

    The order itself becomes approved.
    """
    if mode not in ("reaction", "manual", "guarded"):
        raise ValueError(mode)
    from marquee.operators.changes import apply_changes
    ids = approved.select("order_id").distinct()
    if mode == "guarded":
        ids = _without_double_booking(db, ids)
    lines = db.order_details.select("order_id", "ticket_id", "reservation_id").join(ids, "order_id")
    tk = (lines.filter(F.col("ticket_id").isNotNull()).select("order_id", F.col("ticket_id").alias("id"))
          .join(db.tickets.select("id", "ticket_state_id"), "id"))
    rs = (lines.filter(F.col("reservation_id").isNotNull()).select("order_id", F.col("reservation_id").alias("id"))
          .join(db.reservations.select("id", "reservation_state_id"), "id"))
    if mode == "guarded":
        tk = tk.filter(F.col("ticket_state_id") == S.TK_PENDING)
        rs = rs.filter(F.col("reservation_state_id") == S.RES_PENDING)
    pay = db.payments.filter(F.col("status") == "pending").select("id", "order_id").join(ids, "order_id")
    if mode == "manual":
        pay = pay.limit(0)
    tk_changed = tk.filter(~F.col("ticket_state_id").eqNullSafe(F.lit(S.TK_ACTIVE)))
    rs_changed = rs.filter(~F.col("reservation_state_id").eqNullSafe(F.lit(S.RES_CONFIRMED)))
    counts = (ids
              .join(tk_changed.groupBy("order_id").agg(F.count_distinct("id").alias("tickets_activated")), "order_id", "left")
              .join(rs_changed.groupBy("order_id").agg(F.count_distinct("id").alias("reservations_confirmed")), "order_id", "left")
              .join(pay.groupBy("order_id").agg(F.count("*").alias("payments_verified")), "order_id", "left")
              .select("order_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in
                                    ["tickets_activated", "reservations_confirmed", "payments_verified"]]))
    tables = {
        "tickets": apply_changes(db.tickets, tk.select("id").distinct().withColumn(
            "ticket_state_id", F.lit(S.TK_ACTIVE).cast("long")), ["ticket_state_id"]),
        "reservations": apply_changes(db.reservations, rs.select("id").distinct().withColumn(
            "reservation_state_id", F.lit(S.RES_CONFIRMED).cast("long")), ["reservation_state_id"]),
        "payments": apply_changes(db.payments, pay.select("id").withColumn("status", F.lit("verified")), ["status"]),
        "venue_orders": apply_changes(db.venue_orders, ids.select(F.col("order_id").alias("id")).withColumn(
            "status", F.lit("approved")), ["status"]),
    }
    return counts, tables


def _without_double_booking(db: Tables, ids: DataFrame) -> DataFrame:
    """Orders whose holds can be confirmed without a second live hold on any table."""
    res = db.reservations.select("id", "table_id", "reservation_state_id")
    lines = (db.order_details.filter(F.col("reservation_id").isNotNull())
             .select("order_id", F.col("reservation_id").alias("id")).join(ids, "order_id"))
    mine = lines.join(res, "id")
    live_other = res.filter(F.col("reservation_state_id").isin(S.RES_PENDING, S.RES_CONFIRMED)).select(
        F.col("id").alias("other_id"), "table_id")
    clash = (mine.join(live_other, "table_id").filter(F.col("other_id") != F.col("id"))
             .select("order_id").distinct())
    return ids.join(clash, "order_id", "left_anti")
