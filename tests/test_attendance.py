"""Door lists, refunds, forecasts and invented contacts against plain Python."""

import datetime as dt
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.operators import attendance as operators
from marquee.operators.registrations import first_written, invented_contacts
from marquee.plans import attendance
from marquee.sources.tables import Tables

SCALES = pytest.mark.parametrize("scale", ["sf01", "odd"])


def load(folder, *names):
    return [pq.read_table(f"{folder}/{n}.parquet").to_pylist() for n in names]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@SCALES
def test_guest_lists(spark, scale, request, tmp_path):
    folder, out = request.getfixturevalue(scale), str(tmp_path / "out")
    events, tiers, tickets, holds, tables, users = load(
        folder, "venue_events", "type_tickets", "tickets", "reservations", "dico_tables", "users")
    ongoing = {e["id"] for e in events if e["event_state_id"] == 3}
    tier_event = {t["id"]: t["event_id"] for t in tiers if t["event_id"] in ongoing}
    stored = {t["id"]: t for t in tables}
    names = {u["id"]: u["username"] for u in users}
    counts, seated = defaultdict(lambda: [0, 0]), defaultdict(set)
    for t in tickets:
        if t["type_ticket_id"] in tier_event and t["ticket_state_id"] in (1, 2):
            counts[tier_event[t["type_ticket_id"]], t["user_id"]][t["ticket_state_id"] - 1] += 1
    for h in holds:
        if h["event_id"] in ongoing and h["reservation_state_id"] == 2 and h["table_id"] in stored:
            seated[h["event_id"], h["user_id"]].add(h["table_id"])
    want = [(*guest, names.get(guest[1]), *counts.get(guest, (0, 0)), sorted({stored[i]["number"] for i in seated.get(guest, ())}),
             sum(stored[i]["capacity"] for i in seated.get(guest, ()))) for guest in {*counts, *seated}]
    assert rows(attendance.guest_lists(spark, folder, out)) == sorted(want, key=repr) and want
    lists = {int(f.split("=")[1]) for f in os.listdir(f"{out}/lists") if "=" in f}
    assert lists == {w[0] for w in want}
    assert spark.read.parquet(f"{out}/lists").count() == len(want)


@SCALES
def test_refunds(spark, scale, request):
    folder = request.getfixturevalue(scale)
    events, tiers, tickets, holds, lines, orders, payments = load(
        folder, "venue_events", "type_tickets", "tickets", "reservations", "order_details", "venue_orders", "payments")
    off = {e["id"] for e in events if e["event_state_id"] == 5}
    off_tiers = {t["id"] for t in tiers if t["event_id"] in off}
    no_ticket = {t["id"] for t in tickets if t["ticket_state_id"] == 3 or t["type_ticket_id"] in off_tiers}
    no_table = {h["id"] for h in holds if h["reservation_state_id"] == 3 or h["event_id"] in off}
    kept, cancelled, paid = defaultdict(int), set(), defaultdict(list)
    for line in lines:
        if line["ticket_id"] in no_ticket or line["reservation_id"] in no_table:
            cancelled.add(line["order_id"])
        else:
            kept[line["order_id"]] += (line["unit_price"] - line["discount"]) * line["quantity"]
    for p in payments:
        if p["status"] == "verified":
            paid[p["order_id"]].append((p["created_at"], p["id"], p["payment_method_id"], p["amount"]))
    want = []
    for order in orders:
        got = sum(p[3] for p in paid[order["id"]])
        if order["id"] in cancelled and got > kept[order["id"]]:
            want.append((order["id"], order["user_id"], got, kept[order["id"]], got - kept[order["id"]], max(paid[order["id"]])[2]))
    found = attendance.refund_cancellations(spark, folder)
    assert sorted(map(tuple, found.collect())) == sorted(want) and want
    assert [t for _, t in found.dtypes[2:5]] == ["decimal(38,2)"] * 3


def test_forecasts_are_near_the_real_sales_and_use_none_made_later(spark, sf01):
    db = Tables(spark, sf01)
    events, tiers, tickets = load(sf01, "venue_events", "type_tickets", "tickets")
    start, tier_event = {e["id"]: e["start_time"] for e in events}, {t["id"]: t["event_id"] for t in tiers}
    error = real = 0
    for month in range(4, 12):
        as_of = dt.datetime(2024, month, 1)
        found = {r.event_id: r for r in operators.forecast_ticket_sales(db, str(as_of)).collect()}
        assert set(found) == {e for e, t in start.items() if as_of < t <= as_of + dt.timedelta(days=30)}
        sold, by_start = defaultdict(int), defaultdict(int)
        for t in tickets:
            event = tier_event.get(t["type_ticket_id"])
            if event in found:
                sold[event] += t["created_at"] < as_of
                by_start[event] += t["created_at"] <= start[event]
        for event, r in found.items():
            assert r.sold == sold[event] <= r.forecast
            error, real = error + abs(r.forecast - by_start[event]), real + by_start[event]
    assert real > 1000 and error <= 0.3 * real

    known = db.replace(tickets=db.tickets.filter("created_at < '2024-07-01'").withColumn("ticket_state_id", F.lit(3).cast("long")))
    assert rows(operators.forecast_ticket_sales(known, "2024-07-01")) == rows(attendance.forecast_ticket_sales(spark, sf01))
    opening = min(start.values()) - dt.timedelta(days=1)  # no event has taken place yet
    first = operators.forecast_ticket_sales(db, str(opening)).collect()
    assert first and all(r.forecast == r.sold for r in first)


def text_of(args, field):
    try:
        found = json.loads(args or "")
    except ValueError:
        return None
    value = found.get(field) if isinstance(found, dict) else None
    return value if isinstance(value, str) and value else None


def digits(text):
    return "".join(c for c in text if c in "0123456789")


def invented(steps):
    want = []
    for s in steps:
        if s["kind"] != "call" or s["tool"] != "register_user":
            continue
        texts = [m["text"] for m in steps if m["kind"] == "message" and m["text"] is not None and m["step_id"] < s["step_id"]
                 and (m["channel"], m["chat_id"]) == (s["channel"], s["chat_id"])]
        email, phone = text_of(s["args"], "email"), text_of(s["args"], "phone_number")
        if email and any(email.lower() in t.lower() for t in texts):
            email = None
        number = digits(phone or "")[-10:]
        if not number or any(number in digits(t) for t in texts):
            phone = None
        if email or phone:
            want.append((s["step_id"], s["update_id"], s["chat_id"], email, phone))
    return sorted(want, key=repr)


@SCALES
def test_invented_contacts(spark, scale, request):
    folder = request.getfixturevalue(scale)
    [steps] = load(folder, "agent_steps")
    assert rows(attendance.find_invented_contacts(spark, folder)) == invented(steps)


def test_contacts_written_in_odd_ways(spark):
    """Made-up chat turns and contacts."""
    said = ["soy ANA.Maria@Example.com, cel (555) 012-3456", "1 a las 2, mesa 34", "x@y", None, "", "sin arroba.com " + "relleno " * 4000 + "fin@z.co"]
    given = [("ana.maria@example.com", "+57 555 0123456"), ("ana.maria@example.co", "234"), ("otra@example.com", "5550123457"),
             ("arroba.com", "41"), ("X@Y", "sin numero"), ("FIN@Z.CO", ""), ("", None), (5, 5), ("a b", "12"), ("@", "1234")]
    steps = [{"step_id": n, "kind": "message", "text": t, "tool": None, "args": None} for n, t in enumerate(said, 10)]
    steps += [{"step_id": n, "kind": "call", "text": None, "tool": "register_user", "args": json.dumps({"email": e, "phone_number": p})}
              for first in (5, 100) for n, (e, p) in enumerate(given, first * 10)]
    steps += [{"step_id": 1, "kind": "call", "text": None, "tool": "register_user", "args": json.dumps({"email": "x@y"})},
              {"step_id": 2000, "kind": "call", "text": None, "tool": "register_user", "args": '{"email": "no@json"'}]
    steps = [{**s, "channel": "customer", "chat_id": 7, "update_id": s["step_id"]} for s in steps]
    steps += [{**steps[0], "chat_id": 8, "text": "otra@example.com"}]
    frame = spark.createDataFrame(steps, "step_id long, kind string, text string, tool string, args string, channel string, chat_id long, update_id long")
    assert rows(invented_contacts(frame)) == invented(steps)
    nothing = frame.filter("false")
    assert rows(invented_contacts(nothing)) == []
    assert rows(first_written(nothing.select("channel", "chat_id", F.col("text").alias("value")), nothing)) == []
