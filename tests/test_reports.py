"""Reports agree with plain SQL run by DuckDB over the same files."""

import pytest

from marquee.operators import reports as reports_ops
from marquee.plans import reference_sql, reports
from tests.compare import assert_same, duck

REPORTS = ["ticket_capacity", "ticket_availability", "open_events", "line_subtotals",
           "reservation_deadlines", "available_tables", "table_inventory", "order_history",
           "pending_orders", "recent_orders", "order_totals", "reconcile_order_totals",
           "order_payment_balance", "event_revenue", "event_dashboard", "resolve_events"]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_report_matches_sql(spark, request, name, scale):
    folder = request.getfixturevalue(scale)
    df = getattr(reports, name)(spark, folder)
    n = assert_same(df, duck(folder), reference_sql(name))
    if scale == "sf01":
        assert n > 0


QUALITY = ["check_rows", "check_unique", "check_foreign_keys", "double_bookings", "data_quality_report"]


@pytest.mark.parametrize("name", QUALITY)
@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_quality_matches_sql(spark, request, name, scale):
    from marquee.plans import quality
    folder = request.getfixturevalue(scale)
    df = getattr(quality, name)(spark, folder)
    n = assert_same(df, duck(folder), reference_sql(name))
    assert n > 0


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_event_overview_matches_model(spark, request, scale):
    from collections import Counter

    import pyarrow.parquet as pq
    folder = request.getfixturevalue(scale)
    ev, tb, pr, tt = [pq.read_table(f"{folder}/{n}.parquet").to_pylist()
                      for n in ["venue_events", "dico_tables", "table_prices", "type_tickets"]]
    names = {1: "standard", 2: "vip", 3: "private"}
    states = ["draft", "published", "ongoing", "finished", "cancelled"]

    def order(k):
        return (k[0] is None, k[0] or "", k[1] is None, k[1] or 0, k[2] is None, k[2] or 0)
    want = {}
    for e in ev:
        if e["event_state_id"] not in (1, 2, 3, 4, 5):
            continue
        c = Counter()
        for t in tb:
            prices = [p["price"] for p in pr if p["table_id"] == t["id"] and p["event_id"] == e["id"]] or [None]
            for p in prices:
                c[(names.get(t["table_type_id"]), t["capacity"], p)] += 1
        tables = [(k[0], k[1], k[2], n) for k, n in sorted(c.items(), key=lambda kv: order(kv[0]))]
        tiers = sorted((x["price"], x["id"], x["name"], x["available_quantity"]) for x in tt if x["event_id"] == e["id"])
        want[e["id"]] = (e["name"], states[e["event_state_id"] - 1], tables, [(i, n, p, q) for p, i, n, q in tiers])
    got = {r.event_id: (r.name, r.state, [tuple(x) for x in r.tables], [tuple(x) for x in r.tiers])
           for r in reports.event_overview(spark, folder).collect()}
    assert got == want


def _frames(spark, **rows):
    from marquee import schemas
    from marquee.sources.tables import Tables
    frames = {name: spark.createDataFrame(rows.get(name, []), schemas.TABLES[name]) for name in schemas.TABLES}
    return Tables(spark, "unused").replace(**frames)


def test_revenue_counts_each_payment_once(spark):
    # A two-ticket order paid 100 and three table-only orders paid 50 each, one event.
    import datetime as dt
    from decimal import Decimal as D
    t = dt.datetime(2024, 5, 1, 22)
    db = _frames(
        spark,
        venue_events=[(1, "Noche de prueba", None, t, t + dt.timedelta(hours=6), 3, t, t)],
        type_tickets=[(10, "General", 1, 100, None, D("50.00"))],
        tickets=[(100, 7, 10, 1, t, t), (101, 7, 10, 1, t, t)],
        venue_orders=[(1, 7, t, D("100.00"), "approved", None, t, t)] +
                     [(i, 8, t, D("50.00"), "approved", None, t, t) for i in (2, 3, 4)],
        reservations=[(20 + i, 2, 8, t, i, 1, None, t, t) for i in (1, 2, 3)],
        order_details=[(1, 1, 100, None, 1, D("50.00"), D("0.00"), 10, None),
                       (2, 1, 101, None, 1, D("50.00"), D("0.00"), 10, None)] +
                      [(2 + i, 1 + i, None, 20 + i, 1, D("50.00"), D("0.00"), None, i) for i in (1, 2, 3)],
        payments=[(1, 1, D("100.00"), 1, t, "verified", None, None)] +
                 [(1 + i, 1, D("50.00"), 1 + i, t, "verified", None, None) for i in (1, 2, 3)])
    row = reports_ops.event_revenue(db).first()
    assert (row.total_orders, row.tickets_sold, row.tables_reserved) == (1, 2, 3)
    assert row.collected_as_written == D("600.00") and row.collected == D("250.00")


def test_capacity_uses_the_override_and_counts_all_but_cancelled(spark):
    import datetime as dt
    from decimal import Decimal as D
    t = dt.datetime(2024, 5, 1)
    db = _frames(spark, type_tickets=[(10, "VIP", 1, 2, 4, D("80.00"))],
                 tickets=[(1, 7, 10, 5, t, t), (2, 7, 10, 2, t, t), (3, 7, 10, 3, t, t)])
    row = reports_ops.ticket_capacity(db).first()
    assert (row.capacity, row.sold, row.remaining) == (4, 2, 2)
