"""Multi-step jobs: all admin commands in one run, the payment stream, and a sale end to end."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import booking as B
from marquee.operators import lifecycle as L
from marquee.operators import loads as LD
from marquee.operators import payments as P
from marquee.operators.changes import apply_changes
from marquee.operators.sizing import materialize
from marquee.operators.tool_choice import agent_tool_selection as choose
from marquee.plans.booking import purchases
from marquee.plans.lifecycle import persist
from marquee.plans.payments import RECEIPT_ORDER, new_payments, payment_rows
from marquee.session import run_folder
from marquee.sources.requests import requests_of
from marquee.sources.tables import Tables, table_path
from marquee.sources.updates import reactions
from marquee.sources.writers import write_and_read, write_tables
from marquee.streaming.runner import batch_folder, is_stored, read_batches, run_until_caught_up, stream_table

OUTCOME_COLUMNS = ["request_id", "tool", "status", "reason"]


def agent_tool_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Tool and arguments chosen per chat message, next to the call that followed."""
    db = Tables(spark, folder)
    return choose(db.webhook_hits, db.tool_calls)


def _checkpointed(spark: SparkSession, out: str, step: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write a step's tables and continue from the written copies (short plans, restartable)."""
    written = {}
    for name, df in tables.items():
        if not name.startswith("_"):
            written[name] = write_and_read(spark, df, os.path.join(out, "steps", step), name)
    return written


def _outcomes(df: DataFrame, tool: str) -> DataFrame:
    return df.select("request_id", F.lit(tool).alias("tool"), "status", "reason")


def manual_approvals(db: Tables) -> tuple[DataFrame, DataFrame]:
    """approve_order requests: the first request for a pending order approves it."""
    req = requests_of(db.tool_calls, "approve_order").select("request_id", "ts", "order_id")
    pending = db.venue_orders.filter(F.col("status") == "pending").select(F.col("id").alias("order_id"))
    firsts = (req.join(pending, "order_id", "left_semi").groupBy("order_id")
              .agg(F.min_by("request_id", F.struct("ts", "request_id")).alias("request_id")))
    out = req.join(firsts.withColumn("_win", F.lit(True)), ["order_id", "request_id"], "left")
    outcome = out.select("request_id", F.when(F.col("_win"), "accepted").otherwise("rejected").alias("status"),
                         F.when(F.col("_win").isNull(), "not_pending").alias("reason"))
    return outcome, firsts.join(req.select("request_id", "ts"), "request_id").select("order_id", "request_id", "ts")


def _cancel_and_approve(db: Tables, cancels: DataFrame, approved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tickets and holds after event cancellations and manual approvals, in request order.

    A cancellation ends live tickets (active, pending) and live holds
    (pending, confirmed) of its event; an approval makes its order's
    tickets active and holds confirmed whatever their state.  Per row the
    latest operation decides: an approval after the last cancellation
    revives, a cancellation after an approval cancels again.
    """
    order_key = F.struct("ts", "request_id")
    cancel_at = cancels.groupBy("event_id").agg(F.max(order_key).alias("tc"))
    lines = db.order_details.select("order_id", "ticket_id", "reservation_id").join(approved, "order_id")
    ticket_ok = (lines.filter(F.col("ticket_id").isNotNull()).groupBy(F.col("ticket_id").alias("id"))
                 .agg(F.max(order_key).alias("ta")))
    hold_ok = (lines.filter(F.col("reservation_id").isNotNull()).groupBy(F.col("reservation_id").alias("id"))
               .agg(F.max(order_key).alias("ta")))

    def settle(state, live, approved_state):
        ta, tc = F.col("ta"), F.col("tc")
        revived = ta.isNotNull() & (tc.isNull() | (ta > tc))
        ended = tc.isNotNull() & (ta.isNotNull() | state.isin(*live))
        return F.when(revived, F.lit(approved_state)).when(ended, F.lit(3)).otherwise(state).cast("long")

    tier_event = db.type_tickets.select(F.col("id").alias("type_ticket_id"), F.col("event_id").alias("_ev"))
    tk = (db.tickets.join(tier_event, "type_ticket_id", "left")
          .join(cancel_at.withColumnRenamed("event_id", "_ev"), "_ev", "left")
          .join(ticket_ok, "id", "left"))
    tickets = tk.withColumn("ticket_state_id", settle(F.col("ticket_state_id"), [1, 5], 1)).select(
        *db.tickets.columns)
    rs = (db.reservations.join(cancel_at.withColumnRenamed("event_id", "_ev"),
                               F.col("event_id") == F.col("_ev"), "left").drop("_ev")
          .join(hold_ok, "id", "left"))
    reservations = rs.withColumn("reservation_state_id", settle(F.col("reservation_state_id"), [1, 2], 2)).select(
        *db.reservations.columns)
    return tickets, reservations


def _created_tables(before: Tables, after: Tables, ranges: DataFrame, batches: DataFrame) -> DataFrame:
    """(id, created_ts, created_request_id) of tables added by range and batch requests of the run."""
    ts = before.tool_calls.dropDuplicates(["request_id"]).select("request_id", "ts")
    by_range = (ranges.filter(F.col("created_id").isNotNull() & (F.col("tables_created") > 0))
                .select("request_id", F.explode(F.sequence(F.col("created_id"),
                                                           F.col("created_id") + F.col("tables_created") - 1))
                        .alias("id")))
    fresh = after.dico_tables.join(before.dico_tables.select("id"), "id", "left_anti").select("id", "number")
    by_batch = (batches.filter(F.col("last_number") >= F.col("first_number"))
                .select("request_id", F.explode(F.sequence(F.col("first_number"), F.col("last_number")))
                        .alias("number"))
                .join(fresh, "number").select("request_id", "id"))
    return (by_range.unionByName(by_batch).join(ts, "request_id")
            .select("id", F.col("ts").alias("created_ts"), F.col("request_id").alias("created_request_id")))


def apply_admin_commands(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply every kind of admin request, each kind against the tables the earlier kinds left.

    Kinds run in dependency order -- events, tables, prices, tiers, state
    changes, cancellations, approvals -- so a tier request sees the events
    created in the same run -- but only requests made after the event was
    created.  Within a kind, requests apply in time order, and where two
    kinds write the same value the latest request wins: a price set per
    table or per type, an event state set by a state change or a
    cancellation.
    """
    out = out or run_folder(spark, "apply_admin_commands")
    db = Tables(spark, folder)
    db_snapshot = db
    outcomes = []
    o, ev = LD.create_events(db)
    outcomes.append(_outcomes(o, "create_event"))
    # Events created in this run are visible only to requests made after them.
    created = write_and_read(spark, o.filter(F.col("status") == "accepted").join(
        requests_of(db.tool_calls, "create_event").select("request_id", "ts"), "request_id").select(
        F.col("created_id").alias("event_id"), F.col("ts").alias("created_ts"),
        F.col("request_id").alias("created_request_id")), out, "created_events")
    db = db.replace(**_checkpointed(spark, out, "1", {"venue_events": ev}))
    o, tables = LD.create_tables(db)
    ranges = write_and_read(spark, o, out, "range_outcomes")
    outcomes.append(_outcomes(ranges, "create_table_range"))
    db = db.replace(**_checkpointed(spark, out, "2", {"dico_tables": tables}))
    o, t = LD.create_table_batches(db, created)
    batches = write_and_read(spark, o, out, "batch_outcomes")
    o = batches
    outcomes.append(o.select("request_id", F.lit("create_table_batch").alias("tool"),
                             F.lit("accepted").alias("status"), F.lit(None).cast("string").alias("reason")))
    db = db.replace(**_checkpointed(spark, out, "3", {k: v for k, v in t.items() if k != "table_types"}))
    # Prices set per table and per type write the same (table, event) pairs;
    # the latest write of either kind wins.
    new_tables = _created_tables(db_snapshot, db, ranges, batches)
    by_number, o = LD.price_writes_by_number(db, created, new_tables)
    outcomes.append(_outcomes(o, "set_table_price"))
    tables = materialize(db.dico_tables.select(F.col("id").alias("table_id"), "table_type_id")
                         .join(new_tables.withColumnRenamed("id", "table_id"), "table_id", "left"))
    # No later kind reads the prices, so they are written once, to their final place.
    persist(spark, out, {"table_prices": LD.merge_prices_by_type(
        db.table_prices, materialize(LD.prices_by_type(db)), tables, by_number)})
    o, tiers = LD.create_ticket_types(db, created)
    outcomes.append(_outcomes(o, "create_ticket_type"))
    db = db.replace(**_checkpointed(spark, out, "6", {"type_tickets": tiers}))
    db_before_states = db
    asked = L.state_requests(db, created)
    st = L.set_event_states(db, requests=asked)
    released = L.release_tables_of(db.replace(**st.tables), st.result.filter("releases_tables"))
    db = db.replace(**_checkpointed(spark, out, "7", {**st.tables, **released.tables}))
    ce = L.cancel_events(db, created=created)
    outcomes.append(_outcomes(ce.result, "cancel_event"))
    cancels = (ce.result.filter(F.col("status") == "accepted")
               .join(requests_of(db.tool_calls, "cancel_event").select("request_id", "ts"), "request_id")
               .select("event_id", "request_id", "ts"))
    # An event's final state is set by its latest state request or
    # cancellation, whichever came later.
    last = (asked.totals.select("event_id", "last.*")
            .unionByName(cancels.withColumn("new_state", F.lit(5).cast("long"))).groupBy("event_id")
            .agg(F.max_by("new_state", F.struct("ts", "request_id")).alias("event_state_id"))
            .withColumnRenamed("event_id", "id"))
    events = apply_changes(db_before_states.venue_events, last, ["event_state_id"])
    o, approved = manual_approvals(db)
    outcomes.append(_outcomes(o, "approve_order"))
    _, tables = P.approve_orders(db, approved.select("order_id"), mode="manual")
    tickets, reservations = _cancel_and_approve(db, cancels, approved)
    db = db.replace(**_checkpointed(spark, out, "8", {"venue_events": events, "venue_orders": tables["venue_orders"],
                                                      "tickets": tickets, "reservations": reservations}))
    persist(spark, out, {n: db[n] for n in ["venue_events", "dico_tables", "type_tickets", "tickets",
                                             "reservations", "venue_orders"]})
    result = outcomes[0]
    for x in outcomes[1:]:
        result = result.unionByName(x)
    return write_and_read(spark, result, out, "outcomes")


PAYMENT_LOG = ("event string, hit_id long, update_id long, order_id long, payment_id long, order_total decimal(10,2), "
               "sent_at timestamp_ntz, file_id string")


def _with_payments(db: Tables, log: DataFrame) -> Tables:
    return db.replace(payments=db.payments.unionByName(payment_rows(log.filter(F.col("event") == "payment"))))


def stream_payments(spark: SparkSession, folder: str, out: str | None = None, source: str | None = None,
                    max_files: int | None = None) -> DataFrame:
    """Receipts and reactions as a stream into payments and approvals.

    A micro-batch writes only its own receipts and approvals to ``log``.  The
    log of the batches before it says which receipts are known, so a photo
    delivered again pays nothing, and which orders are approved, so each is
    approved once, across restarts too.  A receipt belongs to the order that was
    pending by the stored tables, so it pays the same one whether it lands before
    or after that order's approval.  When all files are read, the changed
    tables are written once, under ``tables/batch_id=N``.  Returns the log.
    """
    out = out or run_folder(spark, "stream_payments")
    db = Tables(spark, folder)

    def log() -> DataFrame:
        return read_batches(spark, out, "log", PAYMENT_LOG)

    def step(hits: DataFrame, batch_id: int) -> None:
        known = log().filter(F.col("batch_id") < batch_id)
        decided = known.filter(F.col("event") == "approval").select(F.col("order_id").alias("id"))
        now = _with_payments(db, known).replace(webhook_hits=hits)
        receipts = materialize(P.match_receipts(now).join(
            known.filter(F.col("event") != "approval").select("update_id"), "update_id", "left_anti"))
        paid = new_payments(now, receipts).withColumn("event", F.lit("payment"))
        unpaid = receipts.filter(F.col("order_id").isNull()).withColumn("event", F.lit("receipt_without_order"))
        undecided = now.replace(venue_orders=db.venue_orders.join(decided, "id", "left_anti"))
        approved = P.approval_reactions(undecided).select("hit_id", "update_id", "order_id", F.lit("approval").alias("event"))
        rows = unpaid.unionByName(paid, allowMissingColumns=True).unionByName(approved, allowMissingColumns=True)
        columns = [field.split()[0] for field in PAYMENT_LOG.split(", ")]
        rows.select(*columns).write.mode("overwrite").parquet(batch_folder(out, "log", batch_id))

    hits = stream_table(spark, source or folder, "webhook_hits", max_files)
    run_until_caught_up(hits.writeStream.foreachBatch(step), os.path.join(out, "_checkpoint"))
    last = log().agg(F.max("batch_id")).first()[0]
    if last is not None and not is_stored(spark, os.path.join(batch_folder(out, "tables", last), "payments.parquet")):
        _, tables = P.approve_orders(_with_payments(db, log()), log().filter(F.col("event") == "approval"))
        write_tables(tables, batch_folder(out, "tables", last))
    return log().select("batch_id", "event", "hit_id", "order_id", "payment_id")


def _message_ids(db: Tables, sold: DataFrame, paid: DataFrame) -> DataFrame:
    """Sold orders with the id of the receipt copy that admins get.

    The ids follow all that orders or reactions mention, so no older reaction
    is taken for one to these copies.
    """
    seen = (db.venue_orders.select("admin_msg_id")
            .union(reactions(db.webhook_hits).select("message_id")).agg(F.max("admin_msg_id")).first()[0])
    firsts = (paid.join(sold.select("order_id"), "order_id", "left_semi")
              .groupBy("order_id").agg(F.min(F.struct("received_at", "hit_id")).alias("first")).select("order_id", "first.*"))
    return B.number_in_order(firsts, seen or 0, "admin_msg_id", order=RECEIPT_ORDER, time_col="received_at").select(
        F.col("order_id").alias("id"), "admin_msg_id")


def sale_to_check_in(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """A sale end to end over one snapshot: purchases, receipts, payments, approvals, door.

    Every stage reads the tables the previous stage wrote.  Returns one row
    per stage with the rows it got, those it accepted, and how many of these
    belong to orders sold in this run.  Reactions stored before this run
    answer older orders, so new orders are approved by request only.
    """
    out = out or run_folder(spark, "sale_to_check_in")
    db = Tables(spark, folder)
    stages = []

    def report(stage: str, rows_in: int, done: DataFrame) -> None:
        stages.append((stage, rows_in, done.count(), done.join(sold, "order_id", "left_semi").count()))

    purchase_folder = os.path.join(out, "purchase")
    outcome, sale = purchases(spark, folder, purchase_folder)
    sold = sale["acc"].select("order_id")
    db = db.replace(**{n: spark.read.parquet(table_path(os.path.join(purchase_folder, "tables"), n))
                       for n in ["venue_orders", "tickets", "order_details"]})
    report("purchase", outcome.count(), sold)
    matched = write_and_read(spark, P.match_receipts(db), out, "receipts")
    paid = write_and_read(spark, new_payments(db, matched), out, "new_payments")
    orders = apply_changes(db.venue_orders, _message_ids(db, sold, paid), ["admin_msg_id"])
    db = db.replace(**_checkpointed(spark, out, "receipts", {
        "payments": db.payments.unionByName(payment_rows(paid)), "venue_orders": orders}))
    report("receipt_payment", matched.count(), paid)
    approved = write_and_read(spark, P.approval_reactions(db), out, "approved_by_reaction")
    _, tables = P.approve_orders(db, approved)
    db = db.replace(**_checkpointed(spark, out, "reactions", tables))
    report("approval_by_reaction", reactions(db.webhook_hits).count(), approved)
    requests, manual = manual_approvals(db)
    manual = write_and_read(spark, manual, out, "approved_by_request")
    _, tables = P.approve_orders(db, manual, mode="manual")
    report("approval_by_request", requests.count(), manual)
    db = db.replace(**_checkpointed(spark, out, "requests", tables))
    door = L.check_in(db)
    scans = write_and_read(spark, door.result, out, "scans")
    db = db.replace(**_checkpointed(spark, out, "door", door.tables))
    admitted = scans.filter(F.col("status") == "accepted").join(
        db.order_details.filter(F.col("ticket_id").isNotNull()).groupBy("ticket_id").agg(F.max("order_id").alias("order_id")),
        "ticket_id", "left")
    report("check_in", scans.count(), admitted)
    persist(spark, out, {n: db[n] for n in ["venue_orders", "order_details", "tickets", "payments", "reservations",
                                            "dico_tables"]})
    summary = spark.createDataFrame(stages, "stage string, rows_in long, rows_accepted long, of_new_orders long")
    return write_and_read(spark, summary, out, "stages")
