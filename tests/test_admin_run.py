"""A whole run of admin requests over a small made-up request log."""

import datetime as dt
import json
import os
import shutil
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq

from marquee.plans import workflows


def test_admin_run_respects_request_time(spark, sf001, tmp_path):
    src = tmp_path / "tables"
    src.mkdir()
    for f in os.listdir(sf001):
        if f.endswith(".parquet") and f != "tool_calls.parquet":
            shutil.copy(os.path.join(sf001, f), src / f)
    t0 = dt.datetime(2024, 6, 1, 12)
    # Made-up admin requests: a tier asked for before its event exists, the
    # event, the tier again, a cancellation, then a later state change.
    reqs = [
        (1, t0, "create_ticket_type", {"event_name": "Gala Marquesina", "ticket_name": "General",
                                       "quantity": 10, "price": 50.0}),
        (2, t0 + dt.timedelta(minutes=1), "create_event",
         {"name": "Gala Marquesina", "description": None, "start_time": "2024-07-01 21:00:00",
          "end_time": "2024-07-02 03:00:00"}),
        (3, t0 + dt.timedelta(minutes=2), "create_ticket_type",
         {"event_name": "Gala Marquesina", "ticket_name": "General", "quantity": 10, "price": 50.0}),
        (4, t0 + dt.timedelta(minutes=3), "cancel_event", {"event_name": "Gala Marquesina"}),
        (5, t0 + dt.timedelta(minutes=4), "set_event_state", {"event_name": "Gala Marquesina", "state": "published"}),
        (6, t0 - dt.timedelta(minutes=5), "set_table_price",
         {"event_name": "Gala Marquesina", "table_number": 99001, "price": 10.0}),
        (7, t0 - dt.timedelta(minutes=4), "create_table_range",
         {"first": 99001, "last": 99002, "table_type": "vip", "capacity": 4}),
        (8, t0 + dt.timedelta(minutes=5), "set_table_price",
         {"event_name": "Gala Marquesina", "table_number": 99001, "price": 20.0}),
    ]
    table = pa.table({
        "request_id": pa.array([r[0] for r in reqs], pa.int64()),
        "ts": pa.array([r[1] for r in reqs], pa.timestamp("us")),
        "channel": pa.array(["admin"] * len(reqs)),
        "telegram_id": pa.array([5999000001] * len(reqs), pa.int64()),
        "tool": pa.array([r[2] for r in reqs]),
        "args": pa.array([json.dumps(r[3]) for r in reqs]),
    })
    pq.write_table(table, src / "tool_calls.parquet")
    out = tmp_path / "run"
    result = {r.request_id: (r.status, r.reason) for r in
              workflows.apply_admin_commands(spark, str(src), str(out)).collect()}
    assert result[1] == ("rejected", "unknown_event")
    assert result[3] == ("accepted", None)
    # Request 6 came before the event and the table existed.
    assert result[6][0] == "rejected" and result[8] == ("accepted", None)
    events = spark.read.parquet(str(out / "tables" / "venue_events.parquet"))
    gala = events.filter("name = 'Gala Marquesina'").collect()
    assert len(gala) == 1 and gala[0].event_state_id == 2


def test_cancellation_and_approval_follow_request_time(spark):
    # Made-up rows: ticket 1 approved after its event was cancelled (revived),
    # ticket 2 approved before the cancellation (cancelled again).
    from marquee import schemas
    from marquee.sources.tables import Tables
    from marquee.plans.workflows import _cancel_and_approve
    t = dt.datetime(2024, 6, 1)
    rows = {
        "tickets": [(1, 7, 10, 3, t, t), (2, 7, 10, 1, t, t), (3, 7, 10, 2, t, t)],
        "type_tickets": [(10, "General", 1, 100, None, D("10.00"))],
        "order_details": [(1, 100, 1, None, 1, D("10.00"),
                           D("0.00"), 10, None),
                          (2, 200, 2, None, 1, D("10.00"),
                           D("0.00"), 10, None)],
        "reservations": [],
    }
    db = Tables(spark, "unused").replace(**{n: spark.createDataFrame(rows.get(n, []), schemas.TABLES[n])
                                             for n in ["tickets", "type_tickets", "order_details", "reservations"]})
    cancels = spark.createDataFrame([(1, 50, t + dt.timedelta(hours=1))], "event_id long, request_id long, ts timestamp_ntz")
    approved = spark.createDataFrame([(100, 60, t + dt.timedelta(hours=2)), (200, 40, t)],
                                     "order_id long, request_id long, ts timestamp_ntz")
    tickets, _ = _cancel_and_approve(db, cancels, approved)
    got = {r.id: r.ticket_state_id for r in tickets.collect()}
    assert got == {1: 1, 2: 3, 3: 2}
