"""Pairing codes and the JSON export, checked against plain Python."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from marquee.plans import access
from tests import booking_model


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_json_lines_match_python_serialisation(spark, request, scale, tmp_path):
    folder = request.getfixturevalue(scale)
    events = pq.read_table(f"{folder}/venue_events.parquet").to_pylist()
    want = {e["id"]: json.dumps({k: e[k] for k in ["id", "name", "description", "start_time", "end_time"]},
                                default=str, ensure_ascii=False)
            for e in events if e["event_state_id"] in (2, 3)}
    got = {r.id: r.json for r in access.export_open_events_json(spark, folder, str(tmp_path / "run")).collect()}
    assert got == want


def test_json_escapes(spark):
    # Made-up text with quotes, control characters and non-ASCII letters.
    from pyspark.sql import functions as F
    from marquee.functions.columns import json_object
    text = 'Año "nuevo"\\ \n\t\x01\x1f\r\b\f ñ 🎉'
    ts = dt.datetime(2024, 5, 1, 22, 0, 0, 120)
    df = spark.createDataFrame([(7, text, ts, None)], "id long, t string, s timestamp_ntz, d string")
    line = df.select(json_object([("id", F.col("id"), "number"), ("t", F.col("t"), "string"),
                                  ("s", F.col("s"), "timestamp"), ("d", F.col("d"), "string")])).first()[0]
    want = json.dumps({"id": 7, "t": text, "s": ts, "d": None}, default=str, ensure_ascii=False)
    # Only line feeds and tabs have a short form.
    assert line == want.replace("\\r", "\\u000d").replace("\\b", "\\u0008").replace("\\f", "\\u000c")
    assert json.loads(line)["t"] == text


def test_pairing_codes_match_model(spark, sf01):
    tool_calls, = booking_model.load(sf01, "tool_calls")
    import re
    issues = [r for r in booking_model.requests(tool_calls, "issue_pairing_code")
              if isinstance(r["a"].get("code"), str) and re.fullmatch(r"[A-Z0-9]{6}", r["a"]["code"])]
    want = {}
    for r in booking_model.requests(tool_calls, "redeem_pairing_code"):
        ok = [i["request_id"] for i in issues
              if i["a"]["code"] == r["a"].get("code") and i["telegram_id"] == r["telegram_id"]
              and i["ts"] <= r["ts"] < i["ts"] + dt.timedelta(minutes=5)]
        want[r["request_id"]] = min(ok) if ok else None
    got = {r.request_id: r.issue_request_id for r in access.verify_pairing_codes(spark, sf01).collect()}
    assert got == want


def test_seed_catalog_is_repeatable(spark):
    from marquee.operators.loads import seed_catalog
    from marquee import schemas
    stored = spark.createDataFrame([(1, "ongoing"), (2, "finished"), (3, "cancelled")], "id long, name string")
    once = seed_catalog(stored, schemas.EVENT_STATES)
    twice = seed_catalog(once, schemas.EVENT_STATES)
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())
    assert sorted(r.name for r in once.collect()) == sorted(schemas.EVENT_STATES)
    assert {r.name: r.id for r in once.collect()}["draft"] == 4


def test_approval_modes(spark):
    # A pending order with a cancelled ticket and a pending payment.
    import datetime as dt
    from marquee.operators.payments import approve_orders
    from marquee.sources.tables import Tables
    t = dt.datetime(2024, 3, 1)
    db = Tables(spark, "unused").replace(
        order_details=spark.createDataFrame([(1, 10, 100, None, 1, 5.0, 0.0, None, None)],
                                            "id long, order_id long, ticket_id long, reservation_id long, quantity int,"
                                            " unit_price double, discount double, type_ticket_id long, table_id long"),
        tickets=spark.createDataFrame([(100, 7, 3, 3, t, t)], "id long, user_id long, type_ticket_id long, "
                                      "ticket_state_id long, created_at timestamp_ntz, updated_at timestamp_ntz"),
        reservations=spark.createDataFrame([], "id long, reservation_state_id long, user_id long, reserved_at timestamp_ntz,"
                                           " table_id long, event_id long, expires_at timestamp_ntz,"
                                           " created_at timestamp_ntz, updated_at timestamp_ntz"),
        payments=spark.createDataFrame([(50, 1, 5.0, 10, t, "pending", None, None)],
                                       "id long, payment_method_id long, amount double, order_id long,"
                                       " created_at timestamp_ntz, status string, voucher_url string,"
                                       " reference_number string"),
        venue_orders=spark.createDataFrame([(10, 7, t, 5.0, "pending", None, t, t)],
                                           "id long, user_id long, ordered_at timestamp_ntz, total double, status string,"
                                           " admin_msg_id long, created_at timestamp_ntz, updated_at timestamp_ntz"))
    approved = spark.createDataFrame([(10,)], "order_id long")
    got = {}
    for mode in ["reaction", "manual", "guarded"]:
        _, tables = approve_orders(db, approved, mode)
        got[mode] = (tables["tickets"].first().ticket_state_id, tables["payments"].first().status)
    assert got == {"reaction": (1, "verified"), "manual": (1, "pending"), "guarded": (3, "verified")}


def test_lifecycle_options(spark, sf01, tmp_path):
    from marquee.operators import lifecycle as L
    from marquee.operators.loads import upsert_users
    from marquee.sources.tables import Tables
    db = Tables(spark, sf01)
    plain = L.cancel_events(db)
    freeing = L.cancel_events(db, release_tables=True, skip_closed=True)
    assert "dico_tables" in freeing.tables and "dico_tables" not in plain.tables
    closed = {r.request_id for r in freeing.result.filter("reason = 'event_closed'").collect()}
    stored = {r.id: r.event_state_id for r in db.venue_events.collect()}
    for r in plain.result.filter("status = 'accepted'").collect():
        assert (r.request_id in closed) == (stored[r.event_id] in (4, 5))
    checked = L.set_event_states(db, validate=True).result
    assert "invalid_moves" in checked.columns
    names_only = {r.telegram_id: r for r in upsert_users(db, update_contacts=False)[0].collect()}
    users = {r.id: r for r in db.users.collect()}
    for r in names_only.values():
        if r.outcome == "updated":
            assert r.email == users[r.user_id].email and r.phone_number == users[r.user_id].phone_number
