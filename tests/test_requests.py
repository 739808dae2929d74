"""Door checks, expiry and pricing by table type, one request at a time in plain Python."""

import datetime as dt
import json

import pyarrow.parquet as pq

from marquee.plans import lifecycle, loads


def _rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _requests(folder, tool):
    """(request_id, arguments) of each request, in order of time; repeats count once."""
    calls = {r["request_id"]: r for r in _rows(folder, "tool_calls") if r["tool"] == tool}
    return [(r["request_id"], json.loads(r["args"])) for r in sorted(calls.values(), key=lambda r: (r["ts"], r["request_id"]))]


def _integer(value):
    return value if isinstance(value, int) and not isinstance(value, bool) else None


def test_entries_are_judged_by_stored_state(spark, sf01):
    tickets = {t["id"]: t for t in _rows(sf01, "tickets")}
    event_of = {t["id"]: t["event_id"] for t in _rows(sf01, "type_tickets")}
    state_of = {e["id"]: e["event_state_id"] for e in _rows(sf01, "venue_events")}
    want = {}
    for request_id, args in _requests(sf01, "scan_ticket"):
        ticket = tickets.get(_integer(args.get("ticket_id")))
        if ticket is None:
            reason = "unknown_ticket"
        elif ticket["ticket_state_id"] != 1:
            reason = "not_active"
        else:
            reason = None if state_of.get(event_of.get(ticket["type_ticket_id"])) == 3 else "event_not_ongoing"
        want[request_id] = (reason is None, reason)
    got = {r.request_id: (r.valid, r.reason) for r in lifecycle.validate_entries(spark, sf01).collect()}
    assert got == want and len({reason for _, reason in want.values()}) > 2


def test_active_tickets_of_named_events_expire(spark, sf01):
    events = {_integer(args.get("event_id")) for _, args in _requests(sf01, "expire_tickets")} - {None}
    event_of = {t["id"]: t["event_id"] for t in _rows(sf01, "type_tickets")}
    want = {(t["id"], event_of[t["type_ticket_id"]], dt.datetime(2025, 1, 1)) for t in _rows(sf01, "tickets")
            if t["ticket_state_id"] == 1 and event_of.get(t["type_ticket_id"]) in events}
    got = [tuple(r) for r in lifecycle.expire_tickets(spark, sf01).collect()]
    assert want and set(got) == want and len(got) == len(want)


def test_last_price_of_a_table_type_wins(spark, sf01):
    types = {"standard": 1, "vip": 2, "private": 3}
    want = {}
    for request_id, args in _requests(sf01, "price_tables_by_type"):
        for table in _rows(sf01, "dico_tables"):
            if table["table_type_id"] == types.get(args.get("table_type")) and _integer(args.get("event_id")) is not None:
                want[table["id"], args["event_id"]] = (round(float(args["price"]), 2), request_id)
    got = {(r.table_id, r.event_id): (float(r.price), r.last_request_id)
           for r in loads.price_tables_by_type(spark, sf01).collect()}
    assert want and got == want
