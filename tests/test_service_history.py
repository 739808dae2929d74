"""Status periods, outages and peak load against plain Python."""

import datetime as dt
import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.operators import audit_trail, metrics, outages
from marquee.plans import traffic

SCALES = pytest.mark.parametrize("scale", ["sf01", "odd"])
MINUTE = dt.timedelta(minutes=1)


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def json_object(text):
    try:
        found = json.loads(text or "")
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def periods(trail):
    """Replays each record's changes one after another."""
    want, records = [], defaultdict(dict)
    for r in sorted(trail, key=lambda r: (r["performed_at"], r["id"])):
        data = json_object(r["new_data"])
        if r["action"] == "DELETE" or (r["action"] in ("INSERT", "UPDATE") and data is not None):
            status = (data or {}).get("reservation_state_id" if r["table_name"] == "reservations" else "status")
            records[r["table_name"], r["record_id"]][r["performed_at"]] = (
                r["action"] != "DELETE", status if status is None or isinstance(status, str) else str(status))
    for record, moments in records.items():
        current = None
        for at, state in moments.items():
            if state == current or (current is None and not state[0]):
                continue
            if current is not None and current[0]:
                want[-1] = (*want[-1][:4], at)
            if state[0]:
                want.append((*record, state[1], at, None))
            current = state
    return sorted(want, key=repr)


@pytest.mark.parametrize("split", [False, True])
def test_deleted_restored_and_simultaneous_changes(spark, split):
    """A made-up trail: changes of a few records over days, many of them at one instant."""
    day = dt.datetime(2024, 3, 1, 5, 59, 59, 999999)
    actions = ["INSERT", "UPDATE", "UPDATE", "DELETE", "TRUNCATE"]
    data = ['{"status": "pending"}', '{"status": "approved"}', '{"status": null}', "{}", "[1]", None, '{"status": "Approved"} x']
    trail = [{"id": i, "table_name": ("orders", "payments")[i % 2], "record_id": i % 3, "action": actions[i * 7 % 5],
              "new_data": data[i * i % 7], "performed_at": day + dt.timedelta(microseconds=i * 37 % 50 * 1_300_000_001)} for i in range(300)]
    frame = spark.createDataFrame(trail, "id long, table_name string, record_id long, action string, new_data string, performed_at timestamp_ntz")
    want = periods(trail)
    assert rows(audit_trail.status_periods(audit_trail.usable_rows(frame), split)) == want and len(want) > 20


def loads(hits):
    """Counts, for every arrival, the requests of its host that are under way."""
    hosts, hours = defaultdict(list), defaultdict(list)
    for host, at, ms in hits:
        length = dt.timedelta(microseconds=int(ms * 1000 + 0.5)) if ms > 0 else dt.timedelta(0)
        hosts[host].append((at, at + max(length, dt.timedelta(microseconds=1))))
    for host, spans in hosts.items():
        spans.sort()
        under_way = []
        for k, (at, _) in enumerate(spans):
            under_way = [e for e in under_way if e > at]
            same = [s for s in spans[k:k + 300] if s[0] == at]
            hours[host, at.replace(minute=0, second=0, microsecond=0)].append((len(under_way) + len(same), at))
            under_way.append(spans[k][1])
    want = []
    for (host, hour), met in hours.items():
        # Of arrivals at one instant the first in order sees them all.
        full = {}
        for load, at in met:
            full[at] = max(load, full.get(at, 0))
        peak = max(full.values())
        want.append((host, hour, len(met), peak, min(a for a, n in full.items() if n == peak), sum(full[at] > 10 for _, at in met)))
    return sorted(want, key=repr)


@SCALES
def test_peak_load(spark, scale, request):
    folder = request.getfixturevalue(scale)
    want = loads([(h["host"], h["received_at"], h["duration_ms"]) for h in load(folder, "webhook_hits")])
    assert rows(traffic.peak_load(spark, folder)) == want


def test_load_across_hours_and_odd_durations(spark):
    """Made-up requests: many at one instant, some over the hour, some without a real duration."""
    hour = dt.datetime(2024, 3, 1, 12)
    lengths = [0.0, -5.0, float("nan"), 0.0004, 1.5, 90_000.0, 4_000_000.0]
    hits = [("ab"[i % 2], hour - dt.timedelta(milliseconds=i * i % 97 * 1500), lengths[i % 7]) for i in range(200)]
    frame = spark.createDataFrame(hits, "host string, received_at timestamp_ntz, duration_ms double")
    found = rows(metrics.peak_load(frame))
    assert found == loads(hits) and any(r[5] for r in found)
    assert rows(metrics.peak_load(frame.filter(F.lit(False)))) == []
