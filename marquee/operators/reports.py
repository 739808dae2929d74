"""Reports on events, stock, orders and revenue.

Each function takes the domain tables (a :class:`marquee.sources.tables.Tables`)
and returns a DataFrame.  Fact tables (tickets, order lines, payments,
orders) are always aggregated to their join key *before* they meet another
table, so a join never multiplies fact rows and the aggregation runs with a
map-side partial step; a hot key (a tier that sells a third of all tickets)
is reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee import schemas as S
from marquee.functions.columns import next_six_am, subtotal
from marquee.sources.tables import Tables, code_name
from marquee.operators.sizing import broadcast_if_small

OPEN_STATES = [S.EV_PUBLISHED, S.EV_ONGOING]


# --- projections ---------------------------------------------------------

def open_events(db: Tables) -> DataFrame:
    """Events in state published or ongoing, whatever their dates."""
    return (db.venue_events.filter(F.col("event_state_id").isin(OPEN_STATES))
            .select("id", "name", "description", "start_time", "end_time"))


def payment_methods(db: Tables) -> DataFrame:
    """Names of the payment methods the service accepts."""
    return db.spark.createDataFrame([(n,) for n in S.PAYMENT_METHODS], "name string")


def line_subtotals(db: Tables) -> DataFrame:
    """Subtotal of every order line."""
    return db.order_details.select("id", "order_id", subtotal().alias("subtotal"))


def reservation_deadlines(db: Tables) -> DataFrame:
    """First 06:00 strictly after each booking time."""
    return db.reservations.select("id", "reserved_at", next_six_am("reserved_at").alias("deadline"))


# --- stock ---------------------------------------------------------------

def sold_per_tier(tickets: DataFrame) -> DataFrame:
    """Non-cancelled tickets per tier (pending, active, used, expired, unknown)."""
    return (tickets.filter(F.col("ticket_state_id") != S.TK_CANCELLED)
            .groupBy("type_ticket_id").agg(F.count("*").alias("sold")))


def ticket_capacity(db: Tables) -> DataFrame:
    """Per tier: capacity (override first), tickets sold and tickets left."""
    tiers = db.type_tickets
    sold = sold_per_tier(db.tickets)
    capacity = F.coalesce("max_override", "available_quantity")
    return (tiers.join(sold, tiers["id"] == sold["type_ticket_id"], "left")
            .select(tiers["id"].alias("type_ticket_id"), "event_id", "name", "price",
                    capacity.alias("capacity"),
                    F.coalesce("sold", F.lit(0)).alias("sold"))
            .withColumn("remaining", F.col("capacity").cast("long") - F.col("sold")))


def ticket_availability(db: Tables) -> DataFrame:
    """Tiers of an event with tickets left, cheapest first."""
    cap = ticket_capacity(db)
    return (cap.filter(F.col("event_id").isNotNull() & (F.col("remaining") > 0))
            .select("event_id", "type_ticket_id", "name", "price", "capacity", "remaining")
            .orderBy("event_id", "price", "type_ticket_id"))


# --- tables --------------------------------------------------------------

def available_tables(db: Tables, table_type: str | None = None, exact: bool = False) -> DataFrame:
    """Free tables of every open event with that event's price.

    The result is one row per (open event, free table) pair by definition,
    so its size is the product of the two; the smaller side is broadcast
    after a size check.  Prices join on (table, event) afterwards.
    """
    events = open_events(db).select(F.col("id").alias("event_id"))
    tables = (db.dico_tables.filter(F.col("table_state_id") == S.TBL_AVAILABLE)
              .select(F.col("id").alias("table_id"), "number", "capacity",
                      code_name(F.col("table_type_id"), S.TABLE_TYPES).alias("table_type")))
    if table_type is not None:
        cond = (F.col("table_type") == table_type) if exact else \
            F.lower(F.col("table_type")).contains(table_type.lower())
        tables = tables.filter(cond)
    small_events, events = broadcast_if_small(events)
    if not small_events:
        _, tables = broadcast_if_small(tables)
    pairs = tables.crossJoin(events)
    prices = db.table_prices.select(F.col("id").alias("price_id"), "table_id", "event_id", "price")
    out = pairs.join(prices, ["table_id", "event_id"], "left")
    order = ["number"] if table_type is not None else ["table_type", "number"]
    return (out.select("event_id", "table_id", "number", "capacity", "table_type", "price_id", "price")
            .orderBy("event_id", *order))


def _inventory_groups(db: Tables) -> DataFrame:
    """(event_id, table_type_id, capacity, price, tables) over all event x table pairs.

    Never forms the pairs: priced pairs come from table_prices; the unpriced
    count of a (type, capacity) group is its table count minus the tables
    priced for that event.  Only the (type, capacity) combinations, a small
    set, meet the events table.
    """
    events = db.venue_events.select(F.col("id").alias("event_id")).distinct()
    tables = db.dico_tables.select(F.col("id").alias("table_id"), "table_type_id", "capacity")
    combos = tables.groupBy("table_type_id", "capacity").agg(F.count("*").alias("all_tables"))
    priced = (db.table_prices.select("table_id", "event_id", "price")
              .join(events, "event_id", "left_semi")
              .join(tables, "table_id"))
    priced_groups = (priced.groupBy("event_id", "table_type_id", "capacity", "price")
                     .agg(F.count("*").alias("tables")))
    priced_tables = (priced.groupBy("event_id", "table_type_id", "capacity")
                     .agg(F.count_distinct("table_id").alias("priced")))
    _, combos_b = broadcast_if_small(combos)
    unpriced = (events.crossJoin(combos_b)
                .join(priced_tables, ["event_id", "table_type_id", "capacity"], "left")
                .select("event_id", "table_type_id", "capacity",
                        F.lit(None).cast(S.MONEY).alias("price"),
                        (F.col("all_tables") - F.coalesce("priced", F.lit(0))).alias("tables"))
                .filter(F.col("tables") > 0))
    return priced_groups.unionByName(unpriced)


def table_inventory(db: Tables) -> DataFrame:
    """Per event: count of tables by (type, capacity, price), any table state."""
    return _inventory_groups(db).select("event_id", "table_type_id", "capacity", "price", "tables")


def event_overview(db: Tables) -> DataFrame:
    """Per event with a known state: state name, table groups and tiers."""
    events = (db.venue_events.filter(F.col("event_state_id").between(1, 5))
              .select(F.col("id").alias("event_id"), "name", "start_time", "end_time",
                      code_name(F.col("event_state_id"), S.EVENT_STATES).alias("state")))
    groups = (_inventory_groups(db)
              .withColumn("table_type", code_name(F.col("table_type_id"), S.TABLE_TYPES))
              .groupBy("event_id", "table_type", "capacity", "price")
              .agg(F.sum("tables").cast("long").alias("tables")))
    table_item = F.struct(
        F.struct(F.col("table_type").isNull(), F.col("table_type"),
                 F.col("capacity").isNull(), F.col("capacity"),
                 F.col("price").isNull(), F.col("price")).alias("k"),
        F.struct("table_type", "capacity", "price", "tables").alias("v"))
    tables = (groups.groupBy("event_id")
              .agg(F.sort_array(F.collect_list(table_item)).alias("items"))
              .select("event_id", F.transform("items", lambda x: x["v"]).alias("tables")))
    tier_item = F.struct(
        F.struct(F.col("price").isNull(), F.col("price"), F.col("id")).alias("k"),
        F.struct(F.col("id").alias("type_ticket_id"), "name", "price", "available_quantity").alias("v"))
    tiers = (db.type_tickets.filter(F.col("event_id").isNotNull())
             .groupBy("event_id")
             .agg(F.sort_array(F.collect_list(tier_item)).alias("items"))
             .select("event_id", F.transform("items", lambda x: x["v"]).alias("tiers")))
    empty_tables = F.array().cast("array<struct<table_type:string,capacity:int,price:decimal(10,2),tables:bigint>>")
    empty_tiers = F.array().cast("array<struct<type_ticket_id:bigint,name:string,price:decimal(10,2),available_quantity:int>>")
    return (events.join(tables, "event_id", "left").join(tiers, "event_id", "left")
            .select("event_id", "name", "start_time", "end_time", "state",
                    F.coalesce("tables", empty_tables).alias("tables"),
                    F.coalesce("tiers", empty_tiers).alias("tiers"))
            .orderBy(F.col("start_time").desc(), F.col("event_id").desc()))


# --- orders --------------------------------------------------------------

def order_history(db: Tables) -> DataFrame:
    """Every order line of every known buyer with tier, table and states, newest first."""
    o, u, d = db.venue_orders, db.users, db.order_details
    users = u.select(F.col("id").alias("user_id"), "telegram_id")
    orders = o.select(F.col("id").alias("order_id"), "user_id", "ordered_at", "total", "status")
    tickets = db.tickets.select(F.col("id").alias("ticket_id"), F.col("type_ticket_id").alias("tk_tier"),
                                "ticket_state_id")
    tiers = db.type_tickets.select(F.col("id").alias("tk_tier"), F.col("name").alias("tier_name"))
    res = db.reservations.select(F.col("id").alias("reservation_id"), F.col("table_id").alias("res_table"),
                                 "reservation_state_id")
    tables = db.dico_tables.select(F.col("id").alias("res_table"), F.col("number").alias("table_number"),
                                   "table_type_id")
    lines = d.select(F.col("id").alias("detail_id"), "order_id", "ticket_id", "reservation_id",
                     "unit_price", "discount", subtotal().alias("subtotal"))
    out = (lines.join(orders, "order_id").join(users, "user_id")
           .join(tickets, "ticket_id", "left").join(tiers, "tk_tier", "left")
           .join(res, "reservation_id", "left").join(tables, "res_table", "left"))
    return (out.select(
        "telegram_id", "user_id", "order_id", "ordered_at", "total", "status", "detail_id", "tier_name",
        code_name(F.col("ticket_state_id"), S.TICKET_STATES).alias("ticket_state"),
        "table_number",
        code_name(F.col("table_type_id"), S.TABLE_TYPES).alias("table_type"),
        code_name(F.col("reservation_state_id"), S.RESERVATION_STATES).alias("reservation_state"),
        "unit_price", "discount", "subtotal")
        .orderBy(F.col("ordered_at").desc(), F.col("order_id").desc(), "detail_id"))


def pending_orders(db: Tables) -> DataFrame:
    """Orders with status exactly 'pending', oldest first, with the buyer's name."""
    users = db.users.select(F.col("id").alias("user_id"), "username")
    return (db.venue_orders.filter(F.col("status") == "pending")
            .select(F.col("id").alias("order_id"), "user_id", "total", "ordered_at")
            .join(users, "user_id")
            .select("order_id", "total", "ordered_at", "username")
            .orderBy("ordered_at", "order_id"))


def recent_orders(db: Tables, k: int = 5) -> DataFrame:
    """Each user's k latest orders (ties to the higher id).

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a heavy buyer ships at most k rows per task.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("ordered_at").desc(), F.col("id").desc())
    return (db.venue_orders.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("user_id", F.col("id").alias("order_id"), "ordered_at", "total", "status", "rank"))


def line_totals(order_details: DataFrame) -> DataFrame:
    """(order_id, line_total, line_count) aggregated from the lines."""
    return (order_details.groupBy("order_id")
            .agg(F.sum(subtotal()).alias("line_total"), F.count("*").alias("line_count")))


def order_totals(db: Tables) -> DataFrame:
    """Every order's stored total next to the sum of its lines (0 without lines)."""
    lt = line_totals(db.order_details)
    o = db.venue_orders.select(F.col("id").alias("order_id"), F.col("total").alias("stored_total"))
    return (o.join(lt, "order_id", "left")
            .select("order_id", "stored_total",
                    F.coalesce("line_total", F.lit(0)).cast("decimal(20,2)").alias("line_total"),
                    F.coalesce("line_count", F.lit(0)).alias("line_count")))


def reconcile_order_totals(db: Tables) -> DataFrame:
    """Orders whose stored total differs from the sum of their lines."""
    lt = line_totals(db.order_details)
    o = db.venue_orders.select(F.col("id").alias("order_id"), "user_id", F.col("total").alias("stored_total"))
    out = (o.join(lt, "order_id", "left")
           .withColumn("line_total", F.coalesce("line_total", F.lit(0)).cast("decimal(20,2)")))
    return (out.filter(F.col("stored_total") != F.col("line_total"))
            .select("order_id", "user_id", "stored_total", "line_total",
                    (F.col("stored_total") - F.col("line_total")).cast("decimal(21,2)").alias("difference")))


def order_payment_balance(db: Tables) -> DataFrame:
    """Per order: payments count, verified and pending money, unpaid balance."""
    p = db.payments
    agg = (p.groupBy("order_id")
           .agg(F.count("*").alias("payment_count"),
                F.sum(F.when(F.col("status") == "verified", F.col("amount"))).alias("verified_paid"),
                F.sum(F.when(F.col("status") == "pending", F.col("amount"))).alias("pending_paid")))
    o = db.venue_orders.select(F.col("id").alias("order_id"), "total")
    zero = F.lit(0).cast("decimal(20,2)")
    out = (o.join(agg, "order_id", "left")
           .select("order_id", "total",
                   F.coalesce("payment_count", F.lit(0)).alias("payment_count"),
                   F.coalesce(F.col("verified_paid").cast("decimal(20,2)"), zero).alias("verified_paid"),
                   F.coalesce(F.col("pending_paid").cast("decimal(20,2)"), zero).alias("pending_paid")))
    return out.withColumn("balance", (F.col("total") - F.col("verified_paid")).cast("decimal(21,2)"))


# --- revenue -------------------------------------------------------------

def _event_tickets(db: Tables) -> DataFrame:
    """(event_id, ticket_id) for tickets whose tier belongs to an event."""
    tiers = db.type_tickets.filter(F.col("event_id").isNotNull()).select(
        F.col("id").alias("type_ticket_id"), "event_id")
    return (db.tickets.select(F.col("id").alias("ticket_id"), "type_ticket_id")
            .join(tiers, "type_ticket_id").select("event_id", "ticket_id"))


def _event_order_lines(db: Tables, event_tickets: DataFrame) -> DataFrame:
    """(event_id, order_id, ticket_lines) for every order reaching an event.

    ``ticket_lines`` counts the order's lines naming a ticket of the event
    (0 when the order reaches it only through a reservation line).  One
    pass over the lines, aggregated to (event, order) before any join.
    """
    lines = db.order_details.select("order_id", "ticket_id", "reservation_id")
    by_ticket = (lines.join(event_tickets, "ticket_id")
                 .groupBy("event_id", "order_id").agg(F.count("*").alias("ticket_lines")))
    res = db.reservations.filter(F.col("event_id").isNotNull()).select(
        F.col("id").alias("reservation_id"), "event_id")
    by_res = (lines.join(res, "reservation_id").select("event_id", "order_id").distinct()
              .withColumn("ticket_lines", F.lit(0).cast("long")))
    return (by_ticket.unionByName(by_res).groupBy("event_id", "order_id")
            .agg(F.sum("ticket_lines").alias("ticket_lines")))


def _verified_per_order(db: Tables) -> DataFrame:
    return (db.payments.filter(F.col("status") == "verified")
            .groupBy("order_id").agg(F.sum("amount").alias("paid")))


def _money_per_event(db: Tables, event_tickets: DataFrame) -> DataFrame:
    """Per event: orders with ticket lines, the as-written sum and each verified payment once."""
    eo = _event_order_lines(db, event_tickets)
    orders = db.venue_orders.select(F.col("id").alias("order_id")).distinct().withColumn("_exists", F.lit(True))
    paid = _verified_per_order(db)
    joined = eo.join(orders, "order_id", "left").join(paid, "order_id", "left")
    return joined.groupBy("event_id").agg(
        F.count_if((F.col("ticket_lines") > 0) & F.col("_exists").isNotNull()).alias("total_orders"),
        F.sum(F.col("paid") * F.col("ticket_lines").cast("decimal(20,0)")).alias("raw_paid"),
        F.sum("paid").alias("collected"))


def event_revenue(db: Tables) -> DataFrame:
    """Per event: orders, tickets, reservations and verified money, as written and counted once.

    ``collected_as_written`` keeps the original report's arithmetic: each
    verified payment is summed once per ticket line of its order and then
    multiplied by max(1, reservations).  ``collected`` counts each verified
    payment once per event its order reaches through a ticket or
    reservation line.
    """
    ev = db.venue_events.select(F.col("id").alias("event_id"), "name")
    et = _event_tickets(db)
    tickets_sold = et.groupBy("event_id").agg(F.count_distinct("ticket_id").alias("tickets_sold"))
    tables_reserved = (db.reservations.filter(F.col("event_id").isNotNull())
                       .groupBy("event_id").agg(F.count_distinct("id").alias("tables_reserved")))
    money = _money_per_event(db, et)
    zero = F.lit(0).cast("decimal(38,2)")
    out = (ev.join(money, "event_id", "left").join(tickets_sold, "event_id", "left")
           .join(tables_reserved, "event_id", "left"))
    reserved = F.coalesce("tables_reserved", F.lit(0))
    return out.select(
        "event_id", "name",
        F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
        F.coalesce("tickets_sold", F.lit(0)).alias("tickets_sold"),
        reserved.alias("tables_reserved"),
        F.coalesce((F.col("raw_paid") * F.greatest(reserved, F.lit(1)).cast("decimal(20,0)")).cast("decimal(38,2)"),
                   zero).alias("collected_as_written"),
        F.coalesce(F.col("collected").cast("decimal(38,2)"), zero).alias("collected"))


def event_dashboard(db: Tables) -> DataFrame:
    """One sales line per event: tier stock, live holds and verified money collected."""
    ev = db.venue_events.select(F.col("id").alias("event_id"), "name", "event_state_id")
    sold = sold_per_tier(db.tickets)
    tiers = (db.type_tickets.filter(F.col("event_id").isNotNull())
             .join(sold, F.col("id") == F.col("type_ticket_id"), "left")
             .groupBy("event_id")
             .agg(F.count("*").alias("tier_count"),
                  F.sum(F.coalesce("max_override", "available_quantity").cast("long")).alias("capacity"),
                  F.sum(F.coalesce("sold", F.lit(0))).alias("sold")))
    live = (db.reservations.filter(F.col("event_id").isNotNull()
                                   & F.col("reservation_state_id").isin(S.RES_PENDING, S.RES_CONFIRMED))
            .groupBy("event_id").agg(F.count("*").alias("live_reservations")))
    collected = _money_per_event(db, _event_tickets(db)).select("event_id", "collected")
    out = ev.join(tiers, "event_id", "left").join(live, "event_id", "left").join(collected, "event_id", "left")
    z = F.lit(0).cast("long")
    return out.select(
        "event_id", "name", "event_state_id",
        F.coalesce("tier_count", z).alias("tier_count"),
        F.coalesce("capacity", z).alias("capacity"),
        F.coalesce("sold", z).alias("sold"),
        (F.coalesce("capacity", z) - F.coalesce("sold", z)).alias("remaining"),
        F.coalesce("live_reservations", z).alias("live_reservations"),
        F.coalesce(F.col("collected").cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)")).alias("collected"))
