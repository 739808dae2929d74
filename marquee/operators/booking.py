"""Ticket sales and table holds from request tables.

Selling is a greedy fill per tier: requests in order, each filled whole or
rejected when it does not fit the stock left.  That is not a running sum
(with 5 left, 3, 4 and 2 give accept, reject, accept), but it resolves in
a few distributed rounds:

* every unresolved request whose running total fits the stock is accepted
  (a prefix per tier);
* the first one that does not fit is rejected, and the stock drops by the
  accepted prefix; every later request larger than the new stock can never
  fit and is rejected;
* the rest go to the next round.

After the first round the stock is below the size of a rejected request,
so the rounds are few; running totals use the bucketed scan so a tier that
takes a third of all requests is still spread over many tasks.  If a
pathological input needs more rounds than ``MAX_ROUNDS``, the remaining
tiers are finished exactly by an ordered fold per tier.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import schemas as S
from marquee.functions.columns import like_contains, next_six_am
from marquee.operators import lookup
from marquee.operators.scan import epoch_seconds, needs_split, running_total
from marquee.operators.sizing import broadcast_if_small, materialize
from marquee.sources.requests import requests_of
from marquee.sources.tables import Tables

ORDER = ["ts", "request_id"]
MAX_ROUNDS = 40


def _order_key():
    return F.struct(*[F.col(c) for c in ORDER])


def _fold_fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Exact ordered greedy fill of one key's remaining requests."""
    rows = rows.sort_values(ORDER)
    left = int(rows["stock"].iloc[0])
    out = []
    for r in rows.itertuples(index=False):
        ok = r.qty <= left
        if ok:
            left -= r.qty
        out.append((r.request_id, ok))
    return pd.DataFrame(out, columns=["request_id", "accepted"])


def greedy_fill(cands: DataFrame, stock: DataFrame, key: str) -> DataFrame:
    """(request_id, accepted) for requests competing for the stock of their key.

    ``cands`` has key, ts, request_id and qty (>= 1); ``stock`` has key and
    stock.  Requests are served in (ts, request_id) order.
    """
    cur = (cands.join(stock, key, "left")
           .withColumn("stock", F.coalesce("stock", F.lit(0)).cast("long"))
           .withColumn("_t", epoch_seconds(F.col("ts"))))
    decided = [cur.filter(F.col("qty") > F.col("stock")).select("request_id", F.lit(False).alias("accepted"))]
    cur = materialize(cur.filter(F.col("qty") <= F.col("stock")))
    split = needs_split(cur, [key])
    rounds = 0
    while not cur.isEmpty():
        if rounds >= MAX_ROUNDS:
            rest = (cur.groupBy(key).applyInPandas(_fold_fill, "request_id long, accepted boolean"))
            decided.append(rest)
            break
        rounds += 1
        cur = running_total(cur, [key], ORDER, "_t", F.col("qty"), "cs", split=split)
        fits = F.col("cs") <= F.col("stock")
        decided.append(cur.filter(fits).select("request_id", F.lit(True).alias("accepted")))
        first_miss = (cur.filter(~fits).groupBy(key)
                      .agg(F.min_by(F.struct(_order_key().alias("o"), (F.col("cs") - F.col("qty")).alias("before"),
                                             F.col("request_id").alias("rid")), _order_key()).alias("f")))
        decided.append(first_miss.select(F.col("f.rid").alias("request_id"), F.lit(False).alias("accepted")))
        after = (cur.filter(~fits).join(first_miss, key)
                 .filter(_order_key() > F.col("f.o"))
                 .withColumn("stock", F.col("stock") - F.col("f.before"))
                 .drop("f", "cs"))
        decided.append(after.filter(F.col("qty") > F.col("stock")).select("request_id", F.lit(False).alias("accepted")))
        cur = materialize(after.filter(F.col("qty") <= F.col("stock")))
    out = decided[0]
    for d in decided[1:]:
        out = out.unionByName(d)
    return out


@dataclass
class Sale:
    outcome: DataFrame   # one row per request
    accepted: DataFrame  # accepted requests with user, tier, quantity, price


def _users(db: Tables) -> DataFrame:
    return lookup.user_by_chat(db.users)


def allocate_tickets(db: Tables) -> Sale:
    """Sell tickets from buy requests in order, never beyond a tier's stock."""
    # Read once, as the name lookup, the tiers and the outcome all build on the arguments.
    req = materialize(requests_of(db.tool_calls, "buy_tickets").select(
        *ORDER, "telegram_id", "event_name", "ticket_type", "quantity")).join(_users(db), "telegram_id", "left")
    req = lookup.resolve_event_column(req, "event_name", db.venue_events)
    tiers = db.type_tickets.filter(F.col("event_id").isNotNull()).select(
        F.col("id").alias("tier_id"), F.col("event_id").alias("_ev"), F.col("name").alias("tier_name"),
        F.col("price").alias("tier_price"))
    req = materialize(req)
    # Lowest-id tier of the event whose name contains the typed type, once per event and type.
    typed = req.filter(F.col("event_id").isNotNull() & F.col("ticket_type").isNotNull()).select(
        "event_id", "ticket_type").distinct()
    tier_of = (typed.join(tiers, typed["event_id"] == tiers["_ev"])
               .filter(like_contains(F.col("tier_name"), F.col("ticket_type")))
               .groupBy("event_id", "ticket_type").agg(F.min_by(F.struct("tier_id", "tier_price"), F.col("tier_id")).alias("t"))
               .select("event_id", "ticket_type", F.col("t.tier_id").alias("type_ticket_id"),
                       F.col("t.tier_price").alias("price")))
    _, tier_of = broadcast_if_small(materialize(tier_of))
    req = req.join(tier_of, ["event_id", "ticket_type"], "left")
    qty_ok = F.coalesce(F.col("quantity") >= 1, F.lit(False))
    early = (F.when(F.col("user_id").isNull(), "unknown_user")
             .when(F.col("event_id").isNull(), "unknown_event")
             .when(F.col("type_ticket_id").isNull(), "unknown_tier")
             .when(~qty_ok, "invalid_quantity"))
    req = materialize(req.withColumn("early", early))

    sold = (db.tickets.filter(F.col("ticket_state_id") != S.TK_CANCELLED)
            .groupBy("type_ticket_id").agg(F.count("*").alias("sold")))
    # One row per tier, used by every round and by the final running stock.
    stock = materialize(
        db.type_tickets.select(F.col("id").alias("type_ticket_id"),
                               F.coalesce("max_override", "available_quantity").cast("long").alias("cap"))
        .join(sold, "type_ticket_id", "left")
        .select("type_ticket_id", "cap", (F.col("cap") - F.coalesce("sold", F.lit(0))).alias("stock")))
    cands = req.filter(F.col("early").isNull()).select(
        "type_ticket_id", *ORDER, F.col("quantity").alias("qty"))
    decided = materialize(greedy_fill(cands, stock.select("type_ticket_id", "stock"), "type_ticket_id"))

    with_tier = (req.filter(F.col("type_ticket_id").isNotNull())
                 .join(decided, "request_id", "left")
                 .withColumn("_sold_qty", F.when(F.col("accepted"), F.col("quantity")).otherwise(F.lit(0)))
                 .withColumn("_t", epoch_seconds(F.col("ts"))))
    with_tier = running_total(with_tier, ["type_ticket_id"], ORDER, "_t", F.col("_sold_qty"), "_taken",
                              split=needs_split(req, ["type_ticket_id"]))
    with_tier = (with_tier.join(stock.select("type_ticket_id", "stock"), "type_ticket_id", "left")
                 .withColumn("remaining_after", F.coalesce("stock", F.lit(0)) - F.col("_taken"))
                 .select("request_id", "accepted", "remaining_after"))
    out = materialize(req.join(with_tier, "request_id", "left"))
    reason = F.coalesce(F.col("early"), F.when(~F.coalesce("accepted", F.lit(False)), F.lit("sold_out")))
    outcome = out.select(
        "request_id", F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
        reason.alias("reason"), "type_ticket_id", F.col("quantity").try_cast("int").alias("quantity"),
        "remaining_after")
    accepted = (out.filter(F.col("early").isNull() & F.col("accepted"))
                .select("request_id", "ts", "user_id", "type_ticket_id", "quantity", "price"))
    return Sale(outcome, accepted)


def reserve_tables(db: Tables) -> Sale:
    """Book tables in request order; the first valid request per free table wins."""
    req = materialize(requests_of(db.tool_calls, "reserve_table").select(
        *ORDER, "telegram_id", "event_name", "table_number")).join(_users(db), "telegram_id", "left")
    req = lookup.resolve_event_column(req, "event_name", db.venue_events)
    by_number = (db.dico_tables.groupBy(F.col("number").cast("long").alias("table_number"))
                 .agg(F.min_by(F.struct(F.col("id").alias("table_id"), "table_state_id"), F.col("id")).alias("t"))
                 .select("table_number", "t.table_id", "t.table_state_id"))
    live = (db.reservations.filter(F.col("reservation_state_id").isin(S.RES_PENDING, S.RES_CONFIRMED))
            .select("table_id").distinct().withColumn("_held", F.lit(True)))
    req = (req.join(by_number, "table_number", "left").join(live, "table_id", "left"))
    early = (F.when(F.col("user_id").isNull(), "unknown_user")
             .when(F.col("event_id").isNull(), "unknown_event")
             .when(F.col("table_id").isNull(), "unknown_table"))
    req = materialize(req.withColumn("early", early))
    free = (F.col("table_state_id") == S.TBL_AVAILABLE) & F.col("_held").isNull()
    winners = (req.filter(F.col("early").isNull() & free).groupBy("table_id")
               .agg(F.min_by("request_id", _order_key()).alias("request_id"))
               .withColumn("_won", F.lit(True)).drop("table_id"))
    req = req.join(winners, "request_id", "left")
    reason = F.coalesce(F.col("early"), F.when(F.col("_won").isNull(), F.lit("table_taken")))
    prices = (db.table_prices.groupBy("table_id", "event_id")
              .agg(F.min_by("price", F.col("id")).alias("_price")))
    req = materialize(req.join(prices, ["table_id", "event_id"], "left").withColumn("reason", reason))
    ok = F.col("reason").isNull()
    outcome = req.select(
        "request_id", F.when(ok, "accepted").otherwise("rejected").alias("status"), "reason", "table_id",
        F.when(ok, F.col("event_id")).alias("event_id"),
        F.when(ok, next_six_am("ts")).alias("expires_at"),
        F.when(ok, F.coalesce("_price", F.lit(0).cast(S.MONEY))).alias("price"))
    accepted = (req.filter(ok).select("request_id", "ts", "user_id", "table_id", "event_id",
                                      next_six_am("ts").alias("expires_at"),
                                      F.coalesce("_price", F.lit(0).cast(S.MONEY)).alias("price")))
    return Sale(outcome, accepted)


def number_in_order(df: DataFrame, start: int, out: str, width: F.Column | None = None,
                    order: list[str] = ORDER, time_col: str = "ts") -> DataFrame:
    """New dense ids after ``start`` in ``order`` (default (ts, request_id)).

    ``width`` (default 1) ids are taken per row; ``out`` is the first id of
    the row.  The running count is bucketed by time, so no single task
    numbers the whole input.
    """
    width = width if width is not None else F.lit(1)
    df = df.withColumn("_w", width.cast("long")).withColumn("_t", epoch_seconds(F.col(time_col)))
    df = running_total(df, [], order, "_t", F.col("_w"), "_cum")
    return df.withColumn(out, F.lit(start) + F.col("_cum") - F.col("_w") + 1).drop("_w", "_t", "_cum")


def max_id(df: DataFrame, col: str = "id") -> int:
    """Highest id of a table (0 when empty); one aggregate over the id column."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0
