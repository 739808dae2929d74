"""Catalogue and registration jobs against sequential models (one request at a time)."""

import datetime as dt
import json
import re

import pytest

from marquee import schemas
from marquee.operators import access, loads
from marquee.sources.tables import Tables
from tests import booking_model as bm

TYPES = {"standard": 1, "vip": 2, "private": 3}


def _db(spark, folder):
    return Tables(spark, folder)


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_assign_ids(spark, request, scale):
    folder = request.getfixturevalue(scale)
    tool_calls, users = bm.load(folder, "tool_calls", "users")
    top = max(u["id"] for u in users)
    want = {r["request_id"]: top + i for i, r in enumerate(bm.requests(tool_calls, "register_user"), start=1)}
    got = {r.request_id: r.new_id for r in loads.assign_ids(_db(spark, folder)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_upsert_users(spark, request, scale):
    folder = request.getfixturevalue(scale)
    tool_calls, users = bm.load(folder, "tool_calls", "users")
    merged, first = {}, {}
    for r in bm.requests(tool_calls, "register_user"):
        m = merged.setdefault(r["telegram_id"], {"username": None, "email": None, "phone_number": None})
        first.setdefault(r["telegram_id"], (r["ts"], r["request_id"]))
        for f in m:
            v = r["a"].get(f)
            if v is not None:
                m[f] = v
    top = max(u["id"] for u in users)
    want = {}
    new = sorted((first[t], t) for t in merged if bm.user_of(users, t) is None
                 and all(v is not None for v in merged[t].values()))
    new_ids = {t: top + i for i, (_, t) in enumerate(new, start=1)}
    by_id = {u["id"]: u for u in users}
    for t, m in merged.items():
        uid = bm.user_of(users, t)
        if uid is not None:
            u = by_id[uid]
            want[t] = ("updated", uid, *[m[f] if m[f] is not None else u[f] for f in m], u["type_user_id"])
        elif t in new_ids:
            want[t] = ("created", new_ids[t], *m.values(), 2)
        else:
            want[t] = ("rejected", None, *m.values(), None)
    got = {r.telegram_id: (r.outcome, r.user_id, r.username, r.email, r.phone_number, r.type_user_id)
           for r in loads.upsert_users(_db(spark, folder))[0].collect()}
    assert got == want


def _valid_ts(v):
    if not isinstance(v, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_create_events(spark, request, scale):
    folder = request.getfixturevalue(scale)
    tool_calls, events = bm.load(folder, "tool_calls", "venue_events")
    top = max(e["id"] for e in events)
    want = {}
    for r in bm.requests(tool_calls, "create_event"):
        s, e = _valid_ts(r["a"].get("start_time")), _valid_ts(r["a"].get("end_time"))
        if s is None or e is None:
            want[r["request_id"]] = ("bad_timestamp", None)
        elif s >= e:
            want[r["request_id"]] = ("bad_range", None)
        else:
            top += 1
            want[r["request_id"]] = (None, top)
    got = {r.request_id: (r.reason, r.created_id) for r in loads.create_events(_db(spark, folder))[0].collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_create_tables(spark, request, scale):
    folder = request.getfixturevalue(scale)
    tool_calls, tables = bm.load(folder, "tool_calls", "dico_tables")
    taken = {t["number"] for t in tables}
    top = max(t["id"] for t in tables)
    want = {}
    for r in bm.requests(tool_calls, "create_table_range"):
        a = r["a"]
        first, last = a.get("first"), a.get("last")
        if a.get("table_type") not in TYPES:
            want[r["request_id"]] = ("unknown_type", None, 0)
        elif type(first) is not int or type(last) is not int or last < first:
            want[r["request_id"]] = (None, None, 0)
        elif any(n in taken for n in range(first, last + 1)):
            want[r["request_id"]] = ("number_taken", None, 0)
        else:
            taken.update(range(first, last + 1))
            want[r["request_id"]] = (None, top + 1, last - first + 1)
            top += last - first + 1
    got = {r.request_id: (r.reason, r.created_id, r.tables_created)
           for r in loads.create_tables(_db(spark, folder))[0].collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_create_table_batches(spark, request, scale):
    folder = request.getfixturevalue(scale)
    tool_calls, tables, events = bm.load(folder, "tool_calls", "dico_tables", "venue_events")
    types = dict(TYPES)
    number = max(t["number"] for t in tables)
    want = {}
    for r in bm.requests(tool_calls, "create_table_batch"):
        a = r["a"]
        name = a.get("table_type")
        tid = None
        if isinstance(name, str):
            key = name.lower()
            if key not in types:
                types[key] = max(types.values()) + 1
            tid = types[key]
        n = a.get("count") if type(a.get("count")) is int else 0
        n = max(n, 0)
        ev = bm.event_of(events, a.get("event_name"))
        priced = ev if a.get("price") is not None and ev is not None else None
        want[r["request_id"]] = (tid, number + 1, number + n, priced)
        number += n
    got = {r.request_id: (r.table_type_id, r.first_number, r.last_number, r.priced_event_id)
           for r in loads.create_table_batches(_db(spark, folder))[0].collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_upsert_table_prices(spark, request, scale):
    folder = request.getfixturevalue(scale)
    tool_calls, tables, events, prices = bm.load(folder, "tool_calls", "dico_tables", "venue_events",
                                                 "table_prices")
    last = {}
    for r in bm.requests(tool_calls, "set_table_price"):
        a = r["a"]
        ev = bm.event_of(events, a.get("event_name"))
        cands = sorted(t["id"] for t in tables if type(a.get("table_number")) is int
                       and t["number"] == a["table_number"])
        if ev is None or not cands:
            continue
        last[(cands[0], ev)] = (a.get("price"), r["request_id"])
    got = {(r.table_id, r.event_id): (float(r.price) if r.price is not None else None, r.last_request_id)
           for r in loads.upsert_table_prices(_db(spark, folder))[0].collect()}
    assert got == {k: (float(p) if p is not None else None, rid) for k, (p, rid) in last.items()}
    stored = {}
    for p in prices:
        stored.setdefault((p["table_id"], p["event_id"]), []).append(p["id"])
    ids = {(r.table_id, r.event_id): r.price_id for r in loads.upsert_table_prices(_db(spark, folder))[0].collect()}
    for k, pid in ids.items():
        if k in stored:
            assert pid == min(stored[k])
        else:
            assert pid > max(p["id"] for p in prices)


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_create_ticket_types(spark, request, scale):
    folder = request.getfixturevalue(scale)
    tool_calls, events, tiers = bm.load(folder, "tool_calls", "venue_events", "type_tickets")
    top = max(t["id"] for t in tiers)
    want = {}
    for r in bm.requests(tool_calls, "create_ticket_type"):
        ev = bm.event_of(events, r["a"].get("event_name"))
        if ev is None:
            want[r["request_id"]] = ("unknown_event", None, None)
        else:
            top += 1
            want[r["request_id"]] = (None, top, ev)
    got = {r.request_id: (r.reason, r.created_id, r.event_id)
           for r in loads.create_ticket_types(_db(spark, folder))[0].collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_promote_admins(spark, request, scale):
    folder = request.getfixturevalue(scale)
    tool_calls, users = bm.load(folder, "tool_calls", "users")
    issues = [r for r in bm.requests(tool_calls, "issue_pairing_code")
              if isinstance(r["a"].get("code"), str) and re.fullmatch(r"[A-Z0-9]{6}", r["a"]["code"])]
    used, want, created = set(), {}, {}
    top = max(u["id"] for u in users)
    for r in bm.requests(tool_calls, "redeem_pairing_code"):
        code = r["a"].get("code")
        ok = any(i["a"]["code"] == code and i["telegram_id"] == r["telegram_id"]
                 and i["ts"] <= r["ts"] < i["ts"] + dt.timedelta(minutes=5) for i in issues)
        if not ok or code in used:
            continue
        used.add(code)
        uid = bm.user_of(users, r["telegram_id"]) or created.get(r["telegram_id"])
        was_new = uid is None
        if was_new:
            top += 1
            uid = created[r["telegram_id"]] = top
        want[r["request_id"]] = (code, uid, was_new)
    got = {r.request_id: (r.code, r.user_id, r.created) for r in access.promote_admins(_db(spark, folder))[0].collect()}
    assert got == want


def _with_requests(spark, folder, *requests):
    """The tables of a folder with made-up requests ``(tool, args)`` in place of the stored ones, a minute apart."""
    rows = [(i, dt.datetime(2024, 6, 1, 12, i), "admin", 1, tool, json.dumps(args)) for i, (tool, args) in enumerate(requests)]
    return _db(spark, folder).replace(tool_calls=spark.createDataFrame(rows, schemas.TABLES["tool_calls"]))


HUGE = 3_000_000_000


def test_oversized_table_requests_are_rejected_alone(spark, sf001):
    def wanted(first, last, capacity=4):
        return "create_table_range", {"first": first, "last": last, "table_type": "vip", "capacity": capacity}
    db = _with_requests(spark, sf001, wanted(HUGE, HUGE + 1), wanted(90_000, 2_000_000_000), wanted(90_000, 90_001, HUGE),
                        wanted(90_000, 90_001), wanted(-(10**18), 10**18), wanted(HUGE, 1))
    outcome, tables = loads.create_tables(db)
    got = {r.request_id: (r.status, r.reason, r.tables_created) for r in outcome.collect()}
    bad = ("rejected", "out_of_range", 0)
    assert got == {0: bad, 1: bad, 2: bad, 3: ("accepted", None, 2), 4: bad, 5: ("accepted", None, 0)}
    assert tables.count() == db.dico_tables.count() + 2


def test_oversized_batches_create_nothing(spark, sf001):
    name = _db(spark, sf001).venue_events.first().name
    db = _with_requests(spark, sf001, *(("create_table_batch", {"table_type": "vip", "count": n, "capacity": 4, "price": price,
                                                                 "event_name": name}) for n, price in ((HUGE, 5), (2, HUGE), (1, 5))))
    outcome, tables = loads.create_table_batches(db)
    rows = {r.request_id: r for r in outcome.collect()}
    assert [rows[i].last_number - rows[i].first_number + 1 for i in range(3)] == [0, 2, 1]
    assert rows[1].priced_event_id is None and rows[2].priced_event_id is not None
    assert tables["dico_tables"].count() == db.dico_tables.count() + 3
    assert tables["table_prices"].count() == db.table_prices.count() + 1


def test_oversized_prices_are_rejected_alone(spark, sf001):
    stored = _db(spark, sf001)
    event, table = stored.venue_events.orderBy("id").first(), stored.dico_tables.orderBy("id").first()
    db = _with_requests(
        spark, sf001,
        *(("set_table_price", {"event_name": event.name, "table_number": table.number, "price": p}) for p in (7, 5_000_000_000, 10**15)),
        *(("price_tables_by_type", {"table_type": "vip", "event_id": event.id, "price": p}) for p in (8, 5_000_000_000)),
        *(("create_ticket_type", {"event_name": event.name, "ticket_name": "x", "quantity": q, "price": p})
          for q, p in ((1, 9), (HUGE, 9), (1, 5_000_000_000))))
    pairs, outcomes, _ = loads.upsert_table_prices(db)
    assert [(r.price, r.last_request_id) for r in pairs.collect()] == [(7, 0)]
    assert {r.request_id: r.reason for r in outcomes.collect()} == {0: None, 1: "out_of_range", 2: "out_of_range"}
    assert {(r.price, r.last_request_id) for r in loads.price_tables_by_type(db)[0].collect()} == {(8, 3)}
    tiers, _ = loads.create_ticket_types(db)
    assert {r.request_id: r.reason for r in tiers.collect()} == {5: None, 6: "out_of_range", 7: "out_of_range"}


def test_only_changed_users_are_stamped(spark, sf001):
    users = _db(spark, sf001).users.filter("telegram_id IS NOT NULL").orderBy("id").limit(2).collect()
    same, other = users
    rows = [(1, dt.datetime(2025, 1, 1), "customer", same.telegram_id, "register_user",
             json.dumps({"username": same.username, "email": None, "phone_number": same.phone_number})),
            (2, dt.datetime(2025, 1, 1), "customer", other.telegram_id, "register_user", json.dumps({"username": "made-up name"}))]
    db = _db(spark, sf001).replace(tool_calls=spark.createDataFrame(rows, schemas.TABLES["tool_calls"]))
    outcome, after = loads.upsert_users(db)
    assert {r.outcome for r in outcome.collect()} == {"updated"}
    stamps = {r.id: r.updated_at for r in after.collect()}
    assert stamps[same.id] == same.updated_at and stamps[other.id] == dt.datetime(2025, 1, 1)
