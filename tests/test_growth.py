"""Requests that name many events, tables or holds at once, on small tables made up for these tests."""

import datetime as dt
import json
from decimal import Decimal
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.types import StructField, StructType

from marquee import schemas
from marquee.operators import lifecycle, loads, lookup, scan
from marquee.sources.tables import Tables
from marquee.sources.updates import parse_updates, photo_receipts
from marquee.sources.writers import write_parquet

START = dt.datetime(2024, 5, 1)


def _db(spark, calls, **tables):
    """Tables with the given rows (columns left out are null) and one request a minute: (tool, arguments, sender)."""
    rows = [(n, START + dt.timedelta(minutes=n), "admin", sender, tool, json.dumps(args))
            for n, (tool, args, sender) in enumerate(calls, 1)]
    db = Tables(spark, "").replace(tool_calls=spark.createDataFrame(rows, schemas.TABLES["tool_calls"]))
    for name, given in tables.items():
        schema = StructType([StructField(field.name, field.dataType) for field in schemas.TABLES[name]])
        db = db.replace(**{name: spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in given], schema)})
    return db


def _events(*names, state=1):
    return [{"id": n, "name": name, "event_state_id": state} for n, name in enumerate(names, 1)]


@pytest.mark.parametrize("direct", [0, 100])
def test_texts_find_the_same_events_with_and_without_the_index(spark, monkeypatch, direct):
    monkeypatch.setattr(lookup, "DIRECT_MATCH_MAX_EVENTS", direct)
    db = _db(spark, [], venue_events=_events("Noche de Gala", "NOCHE DE GALA", "Gala 100%", "Año_Nuevo", None))
    expected = {"gala": (3, 1), "de g": (2, 1), "noche%gala": (2, 1), "o_n": (1, 4), "100\\%": (1, 3), "a": (4, 1), "ano": (0, None)}
    texts = spark.createDataFrame([(t,) for t in [*expected, "gala", None]], "search_text string")
    found = lookup.resolve_texts(texts, db.venue_events).collect()
    assert {r.search_text: (r.match_count, r.event_id) for r in found} == expected
    names = db.venue_events.selectExpr("lower(name) name").filter("name is not null").distinct()
    assert lookup._matching_names(spark.createDataFrame([("gala",)], "needle string"), names).count() == 2


@pytest.mark.parametrize("direct", [0, 100])
def test_comparing_texts_with_names_is_spread_over_tasks(spark, monkeypatch, direct):
    monkeypatch.setattr(lookup, "DIRECT_MATCH_MAX_EVENTS", direct)
    monkeypatch.setattr(lookup, "PAIRS_PER_TASK", 5)
    needles = spark.createDataFrame([("gala",), ("noche",), ("neón",), ("noche de",)], "needle string").coalesce(1)
    names = spark.createDataFrame([(f"noche de gala {n}",) for n in range(10)], "name string").coalesce(1)
    found = lookup._matching_names(needles, names)
    assert found.count() == 30
    assert found.rdd.getNumPartitions() > 4


@pytest.mark.parametrize("split", [False, True])
def test_threads_without_an_id_keep_their_state(spark, split):
    rows = [(chat, t, name, table, t == 9000) for chat in (None, 1)
            for t, name, table in [(0, "gala", 5), (10, None, None), (8000, None, 7), (9000, None, 8), (20000, None, None)]]
    df = spark.createDataFrame(rows, "chat long, t long, name string, table int, soft boolean").selectExpr("*", "false hard")
    df = scan.previous_values(df, ["chat"], ["t"], "t", ["t"], split=split)
    df = scan.carry_state(df, ["chat"], ["t"], ["name"], ["table"], "hard", "soft", split=split)
    for chat in (None, 1):
        found = sorted((r.t, r.prev_t, r.name, r.table) for r in df.collect() if r.chat == chat)
        assert found == [(0, None, "gala", 5), (10, 0, "gala", 5), (8000, 10, "gala", 7), (9000, 8000, "gala", None),
                         (20000, 9000, "gala", None)]


def test_thread_state_takes_one_sort(spark):
    df = spark.range(9).selectExpr("id % 2 chat", "id t", "'gala' name", "1 table", "false hard", "id = 3 soft")
    df = scan.previous_values(df, ["chat"], ["t"], "t", ["name"], split=False)
    df = scan.carry_state(df, ["chat"], ["t"], ["name"], ["table"], "hard", "soft", split=False)
    assert df._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1


def test_message_bodies_are_parsed_once(spark, sf001):
    texts = parse_updates(Tables(spark, sf001).webhook_hits).filter("kind = 'text'").select("text")
    assert texts._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_state_requests_are_kept_per_text(spark):
    published = [("set_event_state", {"event_name": "noche", "state": "published"}, 1)] * 30
    late = [("set_event_state", {"event_name": "gala", "state": "finished"}, 1)]
    db = _db(spark, published + late + published[:1], venue_events=_events("Noche de Gala", "Noche Neón", "Gala", state=4))
    assert lifecycle.state_requests(db).named.count() == 4
    for validate in (False, True):
        result = lifecycle.set_event_states(db, validate=validate).result.collect()
        assert {r.event_id: (r.new_state_id, r.requests, r.releases_tables) for r in result} == {
            1: (2, 32, True), 2: (2, 31, False), 3: (4, 1, False)}
    created = spark.createDataFrame([(1, START + dt.timedelta(minutes=29, seconds=30), 99)],
                                    "event_id long, created_ts timestamp_ntz, created_request_id long")
    result = lifecycle.set_event_states(db, created=created).result.collect()
    assert {r.event_id: r.requests for r in result} == {1: 3, 2: 31, 3: 1}


def test_named_events_are_looked_up_once_for_all_tables(spark, sf001):
    outcome = lifecycle.cancel_events(Tables(spark, sf001))
    assert not [f for df in [outcome.result, *outcome.tables.values()] for f in df.inputFiles() if "tool_calls" in f]


def test_many_users_cancel_in_one_group():
    requests = pd.DataFrame([(1, 1, 10, None, 7), (2, 1, 11, None, 7), (1, 2, 12, None, 7), (1, 3, 13, 101, None), (2, 4, 14, 102, None)],
                            columns=["user_id", "ts", "request_id", "reservation_id", "table_number"])
    live = pd.DataFrame([(1, 102, 5, 7), (1, 101, 5, 7), (2, 103, 6, 7)], columns=["user_id", "id", "table_id", "number"])
    found = lifecycle._fold_cancellations(requests, live)
    assert {r.request_id: r.reservation_id for r in found.itertuples() if r.status == "accepted"} == {10: 101, 11: 103, 12: 102}


def test_owners_cancel_their_holds_in_order(spark):
    calls = [("cancel_reservation", args, sender) for args, sender in [
        ({"table_number": 7}, 100), ({"reservation_id": 1}, 100), ({"reservation_id": 1}, 200), ({"table_number": 7}, 200),
        ({"table_number": 7}, 300)]]
    db = _db(spark, calls, users=[{"id": 1, "telegram_id": 100}, {"id": 2, "telegram_id": 200}],
             dico_tables=[{"id": 5, "number": 7, "table_state_id": 2}],
             reservations=[{"id": n, "user_id": n, "table_id": 5, "reservation_state_id": 1} for n in (1, 2)])
    outcome = lifecycle.cancel_reservations(db)
    assert {r.request_id: (r.reason, r.reservation_id) for r in outcome.result.collect()} == {
        1: (None, 1), 2: ("not_found", None), 3: ("not_found", None), 4: (None, 2), 5: ("unknown_user", None)}
    assert {r.reservation_state_id for r in outcome.tables["reservations"].collect()} == {3}


def test_prices_by_type_join_single_writes_and_new_tables(spark):
    calls = [("price_tables_by_type", {"table_type": "vip", "event_id": e, "price": p}, 1) for e, p in [(1, 10), (2, 20), (1, 30)]]
    db = _db(spark, calls, dico_tables=[{"id": n, "number": n, "table_type_id": 2} for n in (1, 2, 3, 4)],
             table_prices=[{"id": 8, "table_id": 1, "event_id": 1, "price": Decimal(5)}])
    types = loads.prices_by_type(db)
    assert types.count() == 2
    at = {n: START + dt.timedelta(minutes=n, seconds=30) for n in (1, 2, 3)}
    tables = spark.createDataFrame([(1, 2, None, None), (2, 2, None, None), (3, 2, at[2], 50), (4, 2, at[3], 51)],
                                   "table_id long, table_type_id long, created_ts timestamp_ntz, created_request_id long")
    writes = spark.createDataFrame([(2, 1, 7, at[3], 60), (1, 2, 7, at[1], 61), (4, 2, 9, at[3], 62)],
                                   "table_id long, event_id long, price int, ts timestamp_ntz, request_id long"
                                   ).selectExpr("table_id", "event_id", "cast(price as decimal(10,2)) price", "ts", "request_id")
    prices = loads.merge_prices_by_type(db.table_prices, types, tables, writes).collect()
    assert {(r.table_id, r.event_id): int(r.price) for r in prices} == {
        (1, 1): 30, (2, 1): 7, (3, 1): 30, (1, 2): 20, (2, 2): 20, (4, 2): 9}
    assert sorted(r.id for r in prices) == [8, 9, 10, 11, 12, 13]


def test_stored_prices_take_less_than_a_byte_each(spark, tmp_path):
    prices = spark.range(1, 200_001, numPartitions=1).selectExpr(
        "id", "id % 20000 + 1 table_id", "id div 20000 event_id", "cast(id div 20000 * 10 as decimal(10,2)) price")
    path = write_parquet(prices, str(tmp_path), "table_prices")
    assert sum(f.stat().st_size for f in Path(path).glob("*.parquet")) < 200_000
    assert spark.read.parquet(path).exceptAll(prices).isEmpty() and spark.read.parquet(path).count() == 200_000


def test_requests_for_one_event_are_not_gathered_in_one_task(spark):
    db = _db(spark, [], venue_events=_events("Noche de Gala"))
    asked = spark.createDataFrame([(1, "gala"), (2, "gala"), (3, None)], "request_id long, event_name string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = lookup.resolve_event_column(asked, "event_name", db.venue_events)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert {r.request_id: r.event_id for r in found.collect()} == {1: 1, 2: 1, 3: None}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_only_deliveries_that_may_have_a_photo_are_parsed(spark):
    # Bodies made up for this test; one spells "photo" with an escape.
    bodies = ['{"update_id": %d, "message": {"date": 5, "from": {"id": 7}, %s}}' % (n, rest) for n, rest in enumerate(
        ['"photo": [{"file_id": "a"}]', '"ph\\u006fto": [{"file_id": "b"}]', '"text": "a photo"', '"text": "hola"'])]
    hits = spark.createDataFrame([(n, "customer", START, body) for n, body in enumerate(bodies)],
                                 "hit_id long, channel string, received_at timestamp_ntz, body string")
    found = photo_receipts(hits)
    assert {r.update_id: r.file_id for r in found.collect()} == {0: "a", 1: "b"}
    assert "Contains(body" in found._jdf.queryExecution().optimizedPlan().toString()
