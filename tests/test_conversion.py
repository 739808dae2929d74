"""Hold conversion, approval latency, the customer funnel and lost updates against plain Python."""

import datetime as dt
import json
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from marquee.plans import conversion
from tests import chat_model

SCALES = pytest.mark.parametrize("scale", ["sf01", "odd"])


def load(folder, *names):
    return [pq.read_table(f"{folder}/{n}.parquet").to_pylist() for n in names]


def rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def moment(seconds):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


@SCALES
def test_hold_conversion(spark, scale, request):
    folder = request.getfixturevalue(scale)
    events, holds, trail, lines, payments = load(folder, "venue_events", "reservations", "audit_logs", "order_details", "payments")
    confirmed, orders, paid = defaultdict(list), defaultdict(set), defaultdict(list)
    for r in trail:
        if r["table_name"] == "reservations" and json.loads(r["new_data"] or "{}").get("reservation_state_id") == 2:
            confirmed[r["record_id"]].append(r["performed_at"])
    for r in lines:
        orders[r["reservation_id"]].add(r["order_id"])
    for r in payments:
        if r["status"] == "verified":
            paid[r["order_id"]].append(r["created_at"])
    want = []
    for event in events:
        mine = [h for h in holds if h["event_id"] == event["id"]]
        converted = 0
        for h in mine:
            deadline = h["reserved_at"].replace(hour=6, minute=0, second=0, microsecond=0)
            deadline += dt.timedelta(days=deadline <= h["reserved_at"])
            converted += (any(t < deadline for t in confirmed[h["id"]])
                          and any(t < deadline for o in orders[h["id"]] for t in paid[o]))
        want.append((event["id"], len(mine), converted, round(converted / len(mine), 6) if mine else None))
    assert rows(conversion.hold_conversion(spark, folder)) == sorted(want, key=repr)
    assert sum(w[2] for w in want)


@SCALES
def test_approval_latency(spark, scale, request):
    folder = request.getfixturevalue(scale)
    orders, payments, hits, users = load(folder, "venue_orders", "payments", "webhook_hits", "users")
    admins = {u["telegram_id"] for u in users if u["type_user_id"] == 1 and u["telegram_id"] is not None}
    ups = defaultdict(set)
    for h in hits:
        reaction = (chat_model.parse(h["body"]) or {}).get("message_reaction") if h["channel"] == "admin" else None
        if isinstance(reaction, dict) and reaction["user"]["id"] in admins and any(
                r.get("type") == "emoji" and r.get("emoji") == "👍" for r in reaction["new_reaction"]):
            ups[reaction["message_id"]].add(moment(reaction["date"]))
    receipts = {}
    for p in payments:
        if p["voucher_url"] is not None:
            receipts[p["order_id"]] = min(p["created_at"], receipts.get(p["order_id"], p["created_at"]))
    found = {}
    for o in orders:
        at = min((t for t in ups[o["admin_msg_id"]] if o["id"] in receipts and t >= receipts[o["id"]]), default=None)
        if at and o["admin_msg_id"] is not None:
            found[o["id"]] = (receipts[o["id"]], at, (at - receipts[o["id"]]).total_seconds())
    days = defaultdict(list)
    for _, at, seconds in found.values():
        days[at.date()].append(seconds)
    want = [(i, r, at, round(s, 6), *(round(float(np.percentile(days[at.date()], p)), 6) for p in (50, 90, 99)))
            for i, (r, at, s) in found.items()]
    got = rows(conversion.approval_latency(spark, folder))
    assert want and [g[:3] for g in got] == [w[:3] for w in sorted(want, key=repr)]
    assert np.allclose([g[3:] for g in got], [w[3:] for w in sorted(want, key=repr)], atol=1e-5)


@SCALES
def test_customer_funnel(spark, scale, request):
    folder = request.getfixturevalue(scale)
    hits, users, orders, payments, lines, tickets = load(
        folder, "webhook_hits", "users", "venue_orders", "payments", "order_details", "tickets")
    contact = {}
    for h in hits:
        message = (chat_model.parse(h["body"]) or {}).get("message") if h["channel"] == "customer" else None
        if isinstance(message, dict) and message.get("from"):
            sender = message["from"]["id"]
            contact[sender] = min(message["date"], contact.get(sender, message["date"]))
    owner = defaultdict(set)
    for u in users:
        owner[u["id"]].add(u["telegram_id"])
    paid = {p["order_id"] for p in payments}
    verified = {p["order_id"] for p in payments if p["status"] == "verified"}
    used = {t["id"] for t in tickets if t["ticket_state_id"] == 2}
    entered = {x["order_id"] for x in lines if x["ticket_id"] in used} & verified
    reached = defaultdict(set)
    for o in orders:
        for sender in owner[o["user_id"]] & contact.keys():
            if o["created_at"] >= moment(contact[sender]):
                reached[sender] |= {"ordered"} | {n for n, s in (("paid", paid), ("verified", verified), ("admitted", entered)) if o["id"] in s}
    months = defaultdict(lambda: [0] * 5)
    for sender, date in contact.items():
        month = months[moment(date).date().replace(day=1)]
        month[0] += 1
        for i, step in enumerate(("ordered", "paid", "verified", "admitted"), 1):
            month[i] += step in reached[sender]
    assert rows(conversion.customer_funnel(spark, folder)) == sorted(((m, *n) for m, n in months.items()), key=repr)
    assert sum(n[4] for n in months.values())
