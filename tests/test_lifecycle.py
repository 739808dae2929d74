"""State-change jobs agree with sequential models that apply one request at a time."""

import datetime as dt

import pytest

from marquee.operators import lifecycle as L
from marquee.sources.tables import Tables
from tests import booking_model as bm

STATES = {"draft": 1, "published": 2, "ongoing": 3, "finished": 4, "cancelled": 5}


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_check_in_matches_model(spark, request, scale):
    folder = request.getfixturevalue(scale)
    tool_calls, tickets, tiers, events, res = bm.load(folder, "tool_calls", "tickets", "type_tickets",
                                                      "venue_events", "reservations")
    tk = {t["id"]: dict(t) for t in tickets}
    tier_event = {t["id"]: t["event_id"] for t in tiers}
    ev_state = {e["id"]: e["event_state_id"] for e in events}
    want = {}
    for r in bm.requests(tool_calls, "scan_ticket"):
        tid = r["a"].get("ticket_id")
        tid = tid if type(tid) is int else None
        t = tk.get(tid)
        if t is None:
            want[r["request_id"]] = ("unknown_ticket", None)
            continue
        ev = tier_event.get(t["type_ticket_id"])
        if t["ticket_state_id"] != 1:
            want[r["request_id"]] = ("not_active", None)
        elif ev_state.get(ev) != 3:
            want[r["request_id"]] = ("event_not_ongoing", None)
        else:
            t["ticket_state_id"] = 2
            held = sorted((x["id"], x["table_id"]) for x in res if x["user_id"] == t["user_id"]
                          and x["event_id"] == ev and x["reservation_state_id"] == 2)
            want[r["request_id"]] = (None, held[0][1] if held else None)
    got = {r.request_id: (r.reason, r.occupied_table_id) for r in L.check_in(Tables(spark, folder)).result.collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_set_event_states_matches_model(spark, request, scale):
    folder = request.getfixturevalue(scale)
    tool_calls, events = bm.load(folder, "tool_calls", "venue_events")
    cur = {e["id"]: e["event_state_id"] for e in events}
    stored = dict(cur)
    want = {}
    for r in bm.requests(tool_calls, "set_event_state"):
        text = r["a"].get("event_name")
        new = STATES.get(r["a"].get("state")) if isinstance(r["a"].get("state"), str) else None
        for e in events:
            if isinstance(text, str) and bm.like_contains(e["name"], text):
                old = cur[e["id"]]
                w = want.setdefault(e["id"], [stored[e["id"]], None, 0, False])
                w[1], w[2] = new, w[2] + 1
                if old is not None and old != new and new in (4, 5):
                    w[3] = True
                cur[e["id"]] = new
    got = {r.event_id: [r.old_state_id, r.new_state_id, r.requests, r.releases_tables]
           for r in L.set_event_states(Tables(spark, folder)).result.collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_cancel_events_matches_model(spark, request, scale):
    folder = request.getfixturevalue(scale)
    tool_calls, events, tiers, tickets, res = bm.load(folder, "tool_calls", "venue_events", "type_tickets",
                                                      "tickets", "reservations")
    tk = {t["id"]: dict(t) for t in tickets}
    rs = {x["id"]: dict(x) for x in res}
    tier_event = {t["id"]: t["event_id"] for t in tiers}
    want = {}
    for r in bm.requests(tool_calls, "cancel_event"):
        ev = bm.event_of(events, r["a"].get("event_name"))
        if ev is None:
            want[r["request_id"]] = ("unknown_event", None, None)
            continue
        n_t = n_r = 0
        for t in tk.values():
            if tier_event.get(t["type_ticket_id"]) == ev and t["ticket_state_id"] in (1, 5):
                t["ticket_state_id"] = 3
                n_t += 1
        for x in rs.values():
            if x["event_id"] == ev and x["reservation_state_id"] in (1, 2):
                x["reservation_state_id"] = 3
                n_r += 1
        want[r["request_id"]] = (None, n_t, n_r)
    got = {r.request_id: (r.reason, r.tickets_cancelled, r.reservations_cancelled)
           for r in L.cancel_events(Tables(spark, folder)).result.collect()}
    assert got == want


def test_sweep_boundaries(spark, sf01):
    # An event ending exactly at the clock finishes; a hold expiring exactly at it stays.
    db = Tables(spark, sf01)
    as_of = dt.datetime(2024, 11, 8, 6, 0)
    fin = {r.event_id for r in L.finish_events(db, as_of).result.collect()}
    ends = {r.id: (r.end_time, r.event_state_id) for r in db.venue_events.collect()}
    assert fin == {i for i, (end, st) in ends.items() if st == 3 and end <= as_of}
    done = {r.reservation_id for r in L.release_expired_reservations(db, as_of).result.collect()}
    holds = {r.id: (r.expires_at, r.reservation_state_id) for r in db.reservations.collect()}
    assert done == {i for i, (exp, st) in holds.items() if st == 2 and exp is not None and exp < as_of}
    assert any(exp == as_of for exp, st in holds.values() if st == 2)


def test_sweep_is_repeatable(spark, sf01):
    # A second sweep over the first sweep's tables changes nothing.
    db = Tables(spark, sf01)
    as_of = dt.datetime(2025, 1, 1)
    once = L.scheduled_sweep(db, as_of)
    assert sum(L.state_changes(db[n], once[n], n, c).count() for n, c in
               [("venue_events", "event_state_id"), ("dico_tables", "table_state_id"),
                ("reservations", "reservation_state_id")]) > 0
    again = L.scheduled_sweep(db.replace(**once), as_of)
    for name, col in [("venue_events", "event_state_id"), ("dico_tables", "table_state_id"),
                      ("reservations", "reservation_state_id")]:
        assert L.state_changes(once[name], again[name], name, col).count() == 0
