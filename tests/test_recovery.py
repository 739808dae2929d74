"""Merged accounts, restored tables, the audit trail and the error digest against plain Python."""

import datetime as dt
import json
import os
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from marquee import schemas
from marquee.operators import customers

TABLES = {"orders": "venue_orders", "reservations": "reservations", "payments": "payments"}


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def people(users):
    """``(user_id, customer_id, accounts)`` by merging sets of accounts one contact at a time."""
    group = {i: {i} for i, *_ in users}
    first = {}
    for i, email, phone in users:
        email = (email or "").strip(" \t\r\n")
        keys = [("e", email.lower())] if re.fullmatch(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", email) else []
        digits = re.sub("[^0-9]", "", phone or "")
        for key in keys + [("p", digits)] * bool(digits):
            other = first.setdefault(key, i)
            if group[other] is not group[i]:
                group[other] |= group[i]
                for member in group[i]:
                    group[member] = group[other]
    size = defaultdict(int)
    for i, *_ in users:
        size[min(group[i])] += 1
    return [(i, min(group[i]), size[min(group[i])]) for i, *_ in users]


def test_long_chains_and_a_phone_that_many_share(spark):
    """Made-up accounts: each shares its phone with the next one's neighbour, and 500 share one number."""
    chain = [(i, f"u{i // 2}@example.com", f"+1 {(i + 1) // 2}000") for i in range(1, 200)]
    crowd = [(i, "no address", "(555) 01") for i in range(1000, 1500)]
    alone = [(5000, None, "none"), (5001, "a@b", ""), (5002, None, None)]
    frame = spark.createDataFrame(chain + crowd + alone, "id long, email string, phone_number string")
    assert rows(customers.merged_accounts(frame)) == sorted(people(chain + crowd + alone), key=repr)


def image(text):
    try:
        found = json.loads(text or "")
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def typed(table, values):
    """A row's values in the order of its table's columns, from a JSON image or a stored row."""
    def value(v):
        if isinstance(v, dt.datetime):
            return v.isoformat(timespec="microseconds")
        return Decimal(str(v)) if isinstance(v, (int, float)) else v
    return [value((values or {}).get(c)) for c in schemas.TABLES[table].fieldNames()]


def trail_faults(trail, stored):
    found, last, gaps = set(), {}, set()
    for r in sorted(trail, key=lambda r: (r["performed_at"], r["id"])):
        key = r["table_name"], r["record_id"]
        if key[0] not in TABLES:
            continue
        old, new = (typed(TABLES[key[0]], image(r[c])) for c in ("old_data", "new_data"))
        if r["action"] in ("UPDATE", "DELETE") and (key not in last or last[key][1] != old):
            gaps.add((*key, "gap"))
        last[key] = r["action"], new
    for logged, name in TABLES.items():
        kept = {r["id"]: typed(name, r) for r in stored[name]}
        for i in kept.keys() | {i for table, i in last if table == logged}:
            action, new = last.get((logged, i), (None, None))
            rule = ("not_logged" if action is None else "not_deleted" if i in kept and action == "DELETE" else
                    "not_stored" if i not in kept and action != "DELETE" else "differs" if i in kept and kept[i] != new else None)
            if rule:
                found.add((logged, i, rule))
    return sorted(found | gaps, key=repr)


def test_every_rule_of_the_trail(spark):
    """Made-up payments, one or two for each rule."""
    from marquee.operators.audit_trail import trail_faults as faults_of
    empty = {n: spark.createDataFrame([], schemas.TABLES[n]) for n in TABLES.values()}
    when = dt.datetime(2024, 1, 1)
    stored = [(i, 1, Decimal("5.00"), 9, when, "pending", None, None) for i in (1, 2, 3, 4, 6)]

    def data(i, amount="5", status="pending"):
        return (f'{{"status": "{status}",  "amount": {amount}, "id": {i}, "payment_method_id": 1.0, "order_id": 9, '
                f'"created_at": "2024-01-01T00:00:00"}}')
    trail = [(1, "payments", 1, "INSERT", None, data(1), None, when),
             (2, "payments", 2, "INSERT", None, data(2, "5.01"), None, when),
             (3, "payments", 3, "DELETE", data(3), None, None, when),
             (4, "payments", 5, "INSERT", None, data(5), None, when),
             (5, "payments", 6, "INSERT", None, data(6, "7"), None, when),
             (6, "payments", 6, "UPDATE", data(6, "7.00"), data(6), None, when),
             (7, "users", 1, "UPDATE", None, None, None, when)]
    got = faults_of(spark.createDataFrame(trail, schemas.TABLES["audit_logs"]),
                    empty | {"payments": spark.createDataFrame(stored, schemas.TABLES["payments"])})
    assert rows(got) == [("payments", 2, "differs"), ("payments", 3, "gap"), ("payments", 3, "not_deleted"),
                         ("payments", 4, "not_logged"), ("payments", 5, "not_stored")]


def digest(lines):
    entries, current = [], {}
    for r in sorted(lines, key=lambda r: r["line_id"]):
        if r["line"].startswith('{"time": '):
            current[r["host"]] = [r["line"]]
            entries.append((r["host"], current[r["host"]]))
        elif r["host"] in current:
            current[r["host"]].append(r["line"])
    found = defaultdict(list)
    for host, text in entries:
        m = re.fullmatch(r'\{"time": "(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3})", "level": "([^"]*)", "logger": "([^"]*)", "msg": (.*)\}',
                         text[0], re.S)
        if m and m[2] == "ERROR":
            short = [re.sub("[0-9]+", "#", t) for t in (m[4], text[-1] if len(text) > 1 else "")]
            found[(m[3], *short)].append((host, dt.datetime.strptime(m[1], "%Y-%m-%d %H:%M:%S,%f")))
    return sorted(((*k, len(v), len({h for h, _ in v}), min(t for _, t in v), max(t for _, t in v)) for k, v in found.items()), key=repr)
