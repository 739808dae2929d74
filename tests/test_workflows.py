"""Jobs of several steps: the payment stream, approvals, and a sale up to the door."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marquee import schemas as S
from marquee.plans import payments, workflows


def _altered(folder, target, **tables):
    """A folder with the tables of ``folder``, some of them replaced."""
    target.mkdir()
    for name in S.TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if name in tables:
            pq.write_table(tables[name], target / f"{name}.parquet")
        elif os.path.exists(path):
            os.symlink(path, target / f"{name}.parquet")
    return str(target)


def test_redelivered_receipts_and_reactions_change_nothing(spark, sf001, tmp_path):
    hits = pq.read_table(os.path.join(sf001, "webhook_hits.parquet"))
    source, out = tmp_path / "in", str(tmp_path / "run")
    source.mkdir()
    pq.write_table(hits, source / "first.parquet")
    first = workflows.stream_payments(spark, sf001, out, source=str(source)).collect()
    recorded = payments.record_payments(spark, sf001, str(tmp_path / "batch")).collect()
    approved = payments.approval_reactions(spark, sf001).collect()
    assert {(r.hit_id, r.order_id, r.payment_id) for r in first if r.event == "payment"} == {
        (r.hit_id, r.order_id, r.payment_id) for r in recorded}
    assert sorted(r.order_id for r in first if r.event == "approval") == sorted(r.order_id for r in approved)
    assert recorded and approved

    # The chat service delivers everything once more, an hour later.
    later = hits.set_column(hits.column_names.index("hit_id"), "hit_id", pc.add(hits["hit_id"], 10**9))
    later = later.set_column(hits.column_names.index("received_at"), hits.schema.field("received_at"), pc.add(
        hits["received_at"], pa.scalar(dt.timedelta(hours=1), pa.duration("us"))).cast(hits.schema.field("received_at").type))
    pq.write_table(later, source / "second.parquet")
    again = workflows.stream_payments(spark, sf001, out, source=str(source)).collect()
    assert sorted(again, key=repr) == sorted(first, key=repr)


def test_receipts_that_land_after_the_reactions_pay_the_same_orders(spark, sf001, tmp_path):
    hits = pq.read_table(os.path.join(sf001, "webhook_hits.parquet"))
    source, out = tmp_path / "in", str(tmp_path / "run")
    source.mkdir()
    reacts = pc.match_substring(hits["body"], "message_reaction")
    pq.write_table(hits.filter(reacts), source / "reactions.parquet")
    workflows.stream_payments(spark, sf001, out, source=str(source))
    pq.write_table(hits.filter(pc.invert(reacts)), source / "the_rest.parquet")
    found = workflows.stream_payments(spark, sf001, out, source=str(source)).collect()
    recorded = payments.record_payments(spark, sf001, str(tmp_path / "batch")).collect()
    assert {(r.hit_id, r.order_id) for r in found if r.event == "payment"} == {(r.hit_id, r.order_id) for r in recorded}
    assert [r.batch_id for r in found if r.event == "approval"] and {r.batch_id for r in found} == {0, 1}


def test_approvals_are_audited_and_made_once(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    first = payments.process_payment_approvals(spark, sf001, out).collect()
    assert first and payments.process_payment_approvals(spark, sf001, out).collect() == first
    audit = spark.read.parquet(f"{out}/audit_logs.parquet")
    changed = {r.table_name: r.n for r in audit.groupBy("table_name").agg(F.count("*").alias("n")).collect()}
    assert changed["venue_orders"] == len(first)
    assert changed.get("tickets", 0) == sum(r.tickets_activated for r in first)
    assert changed.get("reservations", 0) == sum(r.reservations_confirmed for r in first)
    assert changed.get("payments", 0) == sum(r.payments_verified for r in first)
    assert {r.action for r in audit.select("action").distinct().collect()} == {"UPDATE"}


def test_a_sold_ticket_is_approved_and_admitted(spark, sf001, tmp_path):
    # The first run tells which order and ticket a purchase gets; the second has made-up
    # requests to approve that order and to scan that ticket, with all events under way.
    workflows.purchases(spark, sf001, str(tmp_path / "sale"))
    sold = spark.read.parquet(str(tmp_path / "sale" / "accepted_purchases.parquet")).orderBy("order_id").first()
    calls = pq.read_table(os.path.join(sf001, "tool_calls.parquet"))
    last, when = pc.max(calls["request_id"]).as_py(), pc.max(calls["ts"]).as_py()
    made_up = [("approve_order", {"order_id": sold.order_id}), ("scan_ticket", {"ticket_id": sold.first_ticket_id})]
    rows = [{**calls.slice(0, 1).to_pylist()[0], "request_id": last + n, "ts": when + dt.timedelta(hours=n),
             "channel": "admin", "tool": tool, "args": json.dumps(args)} for n, (tool, args) in enumerate(made_up, 1)]
    events = pq.read_table(os.path.join(sf001, "venue_events.parquet"))
    state = events.column_names.index("event_state_id")
    events = events.set_column(state, events.schema.field(state), pa.array([S.EV_ONGOING] * len(events), pa.int64()))
    folder = _altered(sf001, tmp_path / "tables", venue_events=events,
                      tool_calls=pa.concat_tables([calls, pa.Table.from_pylist(rows, calls.schema)]))

    out = str(tmp_path / "run")
    stages = {r.stage: r for r in workflows.sale_to_check_in(spark, folder, out).collect()}
    assert stages["purchase"].of_new_orders == stages["purchase"].rows_accepted > 0
    assert stages["approval_by_reaction"].of_new_orders == 0
    assert stages["approval_by_request"].of_new_orders == stages["check_in"].of_new_orders == 1
    tables = f"{out}/tables"
    ticket = spark.read.parquet(f"{tables}/tickets.parquet").filter(F.col("id") == sold.first_ticket_id).first()
    assert ticket.ticket_state_id == S.TK_USED
    lines = spark.read.parquet(f"{tables}/order_details.parquet").filter(F.col("order_id") == sold.order_id)
    assert lines.count() == sold.quantity
    orders = spark.read.parquet(f"{tables}/venue_orders.parquet").filter(F.col("admin_msg_id").isNotNull())
    assert orders.count() == orders.select("admin_msg_id").distinct().count()
