"""Who is expected at an event, and how many tickets it will have sold by its start."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee import schemas as S
from marquee.sources.tables import Tables

HORIZON_DAYS = 30
_HOUR = 3600


def guest_lists(db: Tables) -> DataFrame:
    """Per ongoing event and guest: tickets left and used, and the tables confirmed for them.

    Tickets and reserved tables are rows of one kind here, so one aggregation by
    guest counts both and neither multiplies the other.
    """
    events = db.venue_events.filter(F.col("event_state_id") == S.EV_ONGOING).select(F.col("id").alias("event_id"))
    tiers = db.type_tickets.join(events, "event_id", "left_semi").select(F.col("id").alias("type_ticket_id"), "event_id")
    state, nothing = F.col("ticket_state_id"), F.lit(None).cast("int")
    tickets = (db.tickets.filter(state.isin(S.TK_ACTIVE, S.TK_USED)).join(tiers, "type_ticket_id")
               .select("event_id", "user_id", (state == S.TK_ACTIVE).alias("left"), (state == S.TK_USED).alias("used"),
                       nothing.alias("number"), nothing.alias("capacity")))
    tables = (db.reservations.filter(F.col("reservation_state_id") == S.RES_CONFIRMED).join(events, "event_id", "left_semi")
              .select("event_id", "user_id", "table_id").distinct()
              .join(db.dico_tables.select(F.col("id").alias("table_id"), "number", "capacity"), "table_id")
              .select("event_id", "user_id", F.lit(False).alias("left"), F.lit(False).alias("used"), "number", "capacity"))
    guests = tickets.unionByName(tables).groupBy("event_id", "user_id").agg(
        F.count_if("left").alias("tickets_left"), F.count_if("used").alias("tickets_used"),
        F.sort_array(F.collect_set("number")).alias("table_numbers"), F.coalesce(F.sum("capacity"), F.lit(0)).alias("seats"))
    return (guests.join(db.users.select(F.col("id").alias("user_id"), "username"), "user_id", "left")
            .select("event_id", "user_id", "username", "tickets_left", "tickets_used", "table_numbers", "seats"))


def forecast_ticket_sales(db: Tables, as_of: str, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """``(event_id, sold, forecast)`` for the events of the next days: tickets sold, and expected by the start.

    Earlier events tell which share of its tickets an event has usually sold so
    many hours before the start, and how many tickets an event sells.  The second
    keeps a few early sales from being blown up: the sales still to come are the
    mean of a gamma distribution of demand, updated by what has been sold.  Only
    tickets made before ``as_of`` are read.  With no earlier sales the forecast
    is what has been sold.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    events = db.venue_events.select(F.col("id").alias("event_id"), "start_time")
    sales = (db.tickets.filter(F.col("created_at") < now).select("type_ticket_id", "created_at")
             .join(db.type_tickets.select(F.col("id").alias("type_ticket_id"), "event_id"), "type_ticket_id"))
    most = horizon_days * 24
    hours_left = F.floor((F.unix_seconds(F.col("start_time").cast("timestamp"))
                          - F.unix_seconds(F.col("created_at").cast("timestamp"))) / _HOUR)
    past = (sales.join(events.filter(F.col("start_time") <= now), "event_id").filter("created_at <= start_time")
            .groupBy("event_id", F.least(hours_left, F.lit(most)).alias("hours")).agg(F.count("*").alias("n")))
    totals = past.groupBy("event_id").agg(F.sum("n").alias("total"))
    typical = totals.agg(F.avg("total").alias("mean"), F.var_pop("total").alias("spread"))
    # One row for each hour of the horizon, however many tickets there are.
    earlier = Window.orderBy(F.desc("hours"))
    curve = (past.groupBy("hours").agg(F.sum("n").alias("n"))
             .withColumn("share", F.sum("n").over(earlier) / F.sum("n").over(Window.partitionBy())))
    due = (F.unix_seconds(F.col("start_time").cast("timestamp")) - F.unix_seconds(now.cast("timestamp"))) / _HOUR
    coming = (events.filter((F.col("start_time") > now) & (F.col("start_time") <= now + F.expr(f"INTERVAL {horizon_days} DAYS")))
              .withColumn("due", F.ceil(due))
              .join(sales.groupBy("event_id").agg(F.count("*").alias("sold")), "event_id", "left")
              .withColumn("sold", F.coalesce("sold", F.lit(0))))
    # The share sold at least that long before the start: that of the next hour with any sales.
    shares = F.broadcast(curve.agg(F.sort_array(F.collect_list(F.struct("hours", "share"))).alias("curve")).crossJoin(typical))
    reached = F.try_element_at(F.filter("curve", lambda c: c["hours"] >= F.col("due")), F.lit(1))["share"]
    share = F.coalesce(reached, F.lit(0.0))
    shape = F.least(F.coalesce(F.try_divide(F.col("mean") * F.col("mean"), F.col("spread")), F.lit(1.0)), F.lit(10.0))
    expected = (1 - share) * (F.col("sold") + shape) / (shape / F.col("mean") + share)
    return (coming.crossJoin(shares)
            .select("event_id", "sold", (F.col("sold") + F.coalesce(expected, F.lit(0.0))).alias("forecast")))
