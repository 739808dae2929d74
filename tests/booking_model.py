"""Sequential, one-request-at-a-time versions of the booking rules, for checking the Spark jobs."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq


def like_contains(name, text):
    if name is None or text is None:
        return False
    pat = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in text.lower())
    return re.fullmatch(".*" + pat + ".*", name.lower(), flags=re.S) is not None


def load(folder, *names):
    return [pq.read_table(f"{folder}/{n}.parquet").to_pylist() for n in names]


def requests(tool_calls, tool):
    seen = {}
    for r in tool_calls:
        if r["tool"] == tool and r["request_id"] not in seen:
            seen[r["request_id"]] = dict(r, a=json.loads(r["args"]))
    return sorted(seen.values(), key=lambda r: (r["ts"], r["request_id"]))


def user_of(users, tg):
    ids = [u["id"] for u in users if u["telegram_id"] == tg]
    return min(ids) if ids else None


def event_of(events, text):
    if not isinstance(text, str):
        return None
    ids = [e["id"] for e in events if like_contains(e["name"], text)]
    return min(ids) if ids else None


def allocate(folder):
    tool_calls, users, events, tiers, tickets = load(folder, "tool_calls", "users", "venue_events",
                                                     "type_tickets", "tickets")
    stock = {}
    for t in tiers:
        cap = t["max_override"] if t["max_override"] is not None else t["available_quantity"]
        stock[t["id"]] = cap
    for tk in tickets:
        if tk["ticket_state_id"] != 3 and tk["type_ticket_id"] in stock:
            stock[tk["type_ticket_id"]] -= 1
    out = {}
    for r in requests(tool_calls, "buy_tickets"):
        a = r["a"]
        uid = user_of(users, r["telegram_id"])
        ev = event_of(events, a.get("event_name"))
        tier = None
        if ev is not None and isinstance(a.get("ticket_type"), str):
            cands = [t["id"] for t in tiers if t["event_id"] == ev and like_contains(t["name"], a["ticket_type"])]
            tier = min(cands) if cands else None
        q = a.get("quantity")
        q = q if type(q) is int else None
        reason = None
        if uid is None:
            reason = "unknown_user"
        elif ev is None:
            reason = "unknown_event"
        elif tier is None:
            reason = "unknown_tier"
        elif q is None or q < 1:
            reason = "invalid_quantity"
        elif stock[tier] < q:
            reason = "sold_out"
        if reason is None:
            stock[tier] -= q
        out[r["request_id"]] = (reason, tier, stock[tier] if tier is not None else None)
    return out


def reserve(folder):
    tool_calls, users, events, tables, res = load(folder, "tool_calls", "users", "venue_events",
                                                  "dico_tables", "reservations")
    held = {r["table_id"] for r in res if r["reservation_state_id"] in (1, 2)}
    taken = set()
    out = {}
    for r in requests(tool_calls, "reserve_table"):
        a = r["a"]
        uid = user_of(users, r["telegram_id"])
        ev = event_of(events, a.get("event_name"))
        n = a.get("table_number")
        cands = sorted((t["id"], t["table_state_id"]) for t in tables if type(n) is int and t["number"] == n)
        reason = None
        if uid is None:
            reason = "unknown_user"
        elif ev is None:
            reason = "unknown_event"
        elif not cands:
            reason = "unknown_table"
        else:
            tid, state = cands[0]
            if state != 1 or tid in held or tid in taken:
                reason = "table_taken"
            else:
                taken.add(tid)
        out[r["request_id"]] = reason
    return out
