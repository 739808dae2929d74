"""Sales and holds agree with a sequential model that serves one request at a time."""

import datetime as dt

import pytest

from marquee.operators import booking
from marquee.plans import booking as plans
from tests import booking_model


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_allocate_matches_sequential_model(spark, request, scale, tmp_path):
    folder = request.getfixturevalue(scale)
    want = booking_model.allocate(folder)
    got = {r.request_id: (r.reason, r.type_ticket_id, r.remaining_after)
           for r in plans.allocate_tickets(spark, folder, str(tmp_path / "run")).collect()}
    assert got == want
    assert sum(1 for v in want.values() if v[0] == "sold_out") > 0


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_reserve_matches_sequential_model(spark, request, scale, tmp_path):
    folder = request.getfixturevalue(scale)
    want = booking_model.reserve(folder)
    got = {r.request_id: r.reason for r in plans.reserve_tables(spark, folder, str(tmp_path / "run")).collect()}
    assert got == want


def test_fill_is_not_a_running_sum(spark):
    t0 = dt.datetime(2024, 1, 1)
    cands = spark.createDataFrame(
        [(1, t0, 1, 3), (1, t0 + dt.timedelta(seconds=1), 2, 4), (1, t0 + dt.timedelta(seconds=2), 3, 2)],
        "k long, ts timestamp_ntz, request_id long, qty long")
    stock = spark.createDataFrame([(1, 5)], "k long, stock long")
    got = {r.request_id: r.accepted for r in booking.greedy_fill(cands, stock, "k").collect()}
    assert got == {1: True, 2: False, 3: True}


def test_fill_fold_fallback_agrees(spark, monkeypatch):
    # Random-looking quantities on one hot key, decided by rounds and by the exact fold.
    t0 = dt.datetime(2024, 1, 1)
    rows = [(7, t0 + dt.timedelta(minutes=i * 7), i, (i * 37) % 11 + 1) for i in range(300)]
    cands = spark.createDataFrame(rows, "k long, ts timestamp_ntz, request_id long, qty long")
    stock = spark.createDataFrame([(7, 400)], "k long, stock long")
    by_rounds = {r.request_id: r.accepted for r in booking.greedy_fill(cands, stock, "k").collect()}
    monkeypatch.setattr(booking, "MAX_ROUNDS", 0)
    by_fold = {r.request_id: r.accepted for r in booking.greedy_fill(cands, stock, "k").collect()}
    left, want = 400, {}
    for _, _, rid, q in rows:
        want[rid] = q <= left
        left -= q if q <= left else 0
    assert by_rounds == want == by_fold


def test_fill_split_path_agrees(spark, monkeypatch):
    # The same hot tier decided with time-bucketed running totals.
    from marquee.operators import scan
    t0 = dt.datetime(2024, 1, 1)
    rows = [(7, t0 + dt.timedelta(minutes=i * 7), i, (i * 37) % 11 + 1) for i in range(300)]
    cands = spark.createDataFrame(rows, "k long, ts timestamp_ntz, request_id long, qty long")
    stock = spark.createDataFrame([(7, 400)], "k long, stock long")
    plain = {r.request_id: r.accepted for r in booking.greedy_fill(cands, stock, "k").collect()}
    monkeypatch.setattr(scan, "HOT_KEY_ROWS", 0)
    monkeypatch.setattr(scan, "BUCKET_SECONDS", 900)
    split = {r.request_id: r.accepted for r in booking.greedy_fill(cands, stock, "k").collect()}
    assert plain == split


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_create_orders_numbers_sales_and_holds_together(spark, request, scale, tmp_path):
    folder = request.getfixturevalue(scale)
    tool_calls, users, tiers, orders, prices = booking_model.load(folder, "tool_calls", "users", "type_tickets",
                                                                  "venue_orders", "table_prices")
    sold = booking_model.allocate(folder)
    held = booking_model.reserve(folder)
    price_of_tier = {t["id"]: t["price"] for t in tiers}
    events = booking_model.load(folder, "venue_events")[0]
    tables = booking_model.load(folder, "dico_tables")[0]
    rows = []
    for r in booking_model.requests(tool_calls, "buy_tickets"):
        reason, tier, _ = sold[r["request_id"]]
        if reason is None:
            q = r["a"]["quantity"]
            rows.append((r["ts"], r["request_id"], price_of_tier[tier] * q, q))
    for r in booking_model.requests(tool_calls, "reserve_table"):
        if held[r["request_id"]] is None:
            ev = booking_model.event_of(events, r["a"]["event_name"])
            tid = min(t["id"] for t in tables if t["number"] == r["a"]["table_number"])
            cands = sorted((p["id"], p["price"]) for p in prices if p["table_id"] == tid and p["event_id"] == ev)
            rows.append((r["ts"], r["request_id"], cands[0][1] if cands else 0, 1))
    rows.sort()
    top = max(o["id"] for o in orders)
    want = {rid: (top + i, float(total), lines) for i, (_, rid, total, lines) in enumerate(
        [x for x in rows if x[2] >= 0], start=1)}
    got = {r.request_id: (r.order_id, float(r.total), r.lines)
           for r in plans.create_orders(spark, folder, str(tmp_path / "run")).collect()}
    assert got == want
