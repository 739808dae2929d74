"""Admin and registration requests that add or update catalogue rows.

New rows take ids after the table's highest id, numbered in request order
with the bucketed running count (no single task numbers everything).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee import schemas as S
from marquee.operators import lookup
from marquee.operators.booking import ORDER, max_id, number_in_order
from marquee.operators.changes import apply_changes
from marquee.operators.scan import epoch_seconds, running_total
from marquee.operators.sizing import broadcast_if_small, materialize
from marquee.sources.requests import requests_of
from marquee.sources.tables import Tables, code_of

TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _order():
    return F.struct(*[F.col(c) for c in ORDER])


#: More tables than this in one request are a slip of the keyboard, which would fill the table with rows.
MAX_NEW_TABLES = 100_000


def _fits(value, kind):
    """Whether a given value can be stored as this type; a missing one can."""
    return value.isNull() | value.try_cast(kind).isNotNull()


def _status(reason):
    return F.when(reason.isNull(), "accepted").otherwise("rejected")


def assign_ids(db: Tables) -> DataFrame:
    """Ids for new user rows, one per registration request, in request order."""
    req = requests_of(db.tool_calls, "register_user").select(*ORDER)
    return number_in_order(req, max_id(db.users), "new_id").select("request_id", "ts", "new_id")


def upsert_users(db: Tables, update_contacts: bool = True) -> tuple[DataFrame, DataFrame]:
    """Registrations merged per chat id: create customers, update known users.

    A known user takes the new name and, with ``update_contacts``, any
    non-null email and phone; without it only the name changes.
    Returns (outcome per telegram_id, new users table).
    """
    req = requests_of(db.tool_calls, "register_user")
    fields = ["username", "email", "phone_number"]
    merged = req.groupBy("telegram_id").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), _order())).alias(c) for c in fields],
        F.min_by("ts", _order()).alias("first_ts"), F.min_by("request_id", _order()).alias("first_request"),
        F.max("ts").alias("last_ts"))
    known = lookup.user_by_chat(db.users)
    merged = materialize(merged.join(known, "telegram_id", "left"))
    existing = db.users.select(F.col("id").alias("user_id"), *[F.col(c).alias("old_" + c) for c in fields],
                               "type_user_id")
    kept = fields if update_contacts else ["username"]
    updated = (merged.filter(F.col("user_id").isNotNull()).join(existing, "user_id")
               .select("telegram_id", "user_id", "last_ts",
                       *[(F.coalesce(F.col(c), F.col("old_" + c)) if c in kept else F.col("old_" + c)).alias(c)
                         for c in fields], "type_user_id", *["old_" + c for c in fields]))
    fresh = merged.filter(F.col("user_id").isNull())
    complete = F.col("username").isNotNull() & F.col("email").isNotNull() & F.col("phone_number").isNotNull()
    created = number_in_order(
        fresh.filter(complete).select("telegram_id", *fields, F.col("first_ts").alias("ts"),
                                      F.col("first_request").alias("request_id")),
        max_id(db.users), "user_id")
    rejected = fresh.filter(~complete)
    outcome = (updated.select("telegram_id", F.lit("updated").alias("outcome"), "user_id", *fields, "type_user_id")
               .unionByName(created.select("telegram_id", F.lit("created").alias("outcome"), "user_id", *fields,
                                           F.lit(S.CUSTOMER).cast("long").alias("type_user_id")))
               .unionByName(rejected.select("telegram_id", F.lit("rejected").alias("outcome"),
                                            F.lit(None).cast("long").alias("user_id"), *fields,
                                            F.lit(None).cast("long").alias("type_user_id"))))
    differs = ~F.struct(*fields).eqNullSafe(F.struct(*(F.col("old_" + c).alias(c) for c in fields)))
    changes = updated.filter(differs).select(F.col("user_id").alias("id"), *fields, F.col("last_ts").alias("updated_at"))
    users = apply_changes(db.users, changes, fields + ["updated_at"])
    new_rows = created.select(F.col("user_id").alias("id"), "username", F.lit(S.CUSTOMER).cast("long").alias("type_user_id"),
                              "email", "phone_number", "telegram_id", F.col("ts").alias("created_at"),
                              F.col("ts").alias("updated_at"))
    return outcome, users.unionByName(new_rows)


def create_events(db: Tables, state: int = S.EV_ONGOING) -> tuple[DataFrame, DataFrame]:
    """Events from admin requests; bad timestamps and non-positive durations are rejected."""
    req = requests_of(db.tool_calls, "create_event")

    def parse(c):
        return F.when(F.col(c).rlike(TIMESTAMP_TEXT),
                      F.try_to_timestamp(F.col(c), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz"))
    req = req.withColumn("_start", parse("start_time")).withColumn("_end", parse("end_time"))
    reason = (F.when(F.col("_start").isNull() | F.col("_end").isNull(), "bad_timestamp")
              .when(F.col("_start") >= F.col("_end"), "bad_range"))
    req = materialize(req.withColumn("reason", reason))
    acc = number_in_order(req.filter(F.col("reason").isNull()), max_id(db.venue_events), "created_id")
    out = req.join(acc.select("request_id", "created_id"), "request_id", "left")
    ok = F.col("reason").isNull()
    outcome = out.select("request_id", _status(F.col("reason")).alias("status"), "reason", "created_id",
                         F.when(ok, F.col("name")).alias("name"), F.when(ok, F.col("_start")).alias("start_time"),
                         F.when(ok, F.col("_end")).alias("end_time"),
                         F.when(ok, F.lit(state).cast("long")).alias("event_state_id"))
    new_rows = acc.select(F.col("created_id").alias("id"), "name", "description",
                          F.col("_start").alias("start_time"), F.col("_end").alias("end_time"),
                          F.lit(state).cast("long").alias("event_state_id"),
                          F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    return outcome, db.venue_events.unionByName(new_rows)


def create_tables(db: Tables) -> tuple[DataFrame, DataFrame]:
    """Table ranges from admin requests.

    A range is rejected when any of its numbers exists or was created by an
    earlier accepted request.  Overlaps with stored numbers are found by a
    range join against the few requests; overlaps between requests are
    resolved in rounds: a request that overlaps no earlier undecided
    request is decided, and one that overlaps an earlier accepted request
    is rejected.  So is one with numbers too large to store or more than
    ``MAX_NEW_TABLES`` tables.
    """
    req = requests_of(db.tool_calls, "create_table_range")
    type_id = code_of(F.col("table_type"), S.TABLE_TYPES)
    req = req.withColumn("type_id", type_id)
    # A reversed range (or one without bounds) creates nothing and is accepted.
    empty = F.coalesce(F.col("last") < F.col("first"), F.lit(True))
    storable = _fits(F.col("first"), "int") & _fits(F.col("last"), "int") & _fits(F.col("capacity"), "int")
    large = ~empty & (~storable | (F.col("last") - F.col("first") >= MAX_NEW_TABLES))
    req = req.withColumn("reason", F.when(F.col("type_id").isNull(), "unknown_type").when(large, "out_of_range"))
    ranges = req.filter(F.col("reason").isNull() & ~empty).select("request_id", *[F.col(c).alias("r_" + c) for c in ORDER],
                                                                   "first", "last")
    _, small = broadcast_if_small(ranges)
    numbers = db.dico_tables.select(F.col("number").cast("long").alias("n")).distinct()
    clash = (numbers.join(small, (F.col("n") >= F.col("first")) & (F.col("n") <= F.col("last")))
             .select("request_id").distinct().withColumn("_stored", F.lit(True)))
    cand = materialize(ranges.join(clash, "request_id", "left_anti"))
    decided = _resolve_overlaps(cand)
    req = req.join(clash, "request_id", "left").join(decided, "request_id", "left")
    reason = (F.coalesce(F.col("reason"), F.when(F.col("_stored"), F.lit("number_taken")),
                         F.when(F.col("accepted") == F.lit(False), F.lit("number_taken"))))
    req = materialize(req.withColumn("reason", reason))
    acc = req.filter(F.col("reason").isNull() & ~empty).withColumn("count", F.col("last") - F.col("first") + 1)
    acc = number_in_order(acc, max_id(db.dico_tables), "created_id", F.col("count"))
    out = req.join(acc.select("request_id", "created_id", "count"), "request_id", "left")
    outcome = out.select("request_id", _status(F.col("reason")).alias("status"), "reason", "created_id",
                         F.coalesce("count", F.lit(0)).cast("long").alias("tables_created"))
    new_rows = acc.select(F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("i"), "created_id", "first",
                          "type_id", "capacity").select(
        (F.col("created_id") + F.col("i")).alias("id"), (F.col("first") + F.col("i")).cast("int").alias("number"),
        F.col("type_id").alias("table_type_id"), F.col("capacity").try_cast("int").alias("capacity"),
        F.lit(S.TBL_AVAILABLE).cast("long").alias("table_state_id"))
    return outcome, db.dico_tables.unionByName(new_rows)


def _resolve_overlaps(cand: DataFrame) -> DataFrame:
    """(request_id, accepted) for ranges where a later range loses to an earlier accepted overlap."""
    decided = []
    cur = cand
    while not cur.isEmpty():
        a = cur.alias("a")
        b = cur.alias("b")
        earlier = (a.join(b, (F.struct("b.r_ts", "b.request_id") < F.struct("a.r_ts", "a.request_id"))
                          & (F.col("b.first") <= F.col("a.last")) & (F.col("a.first") <= F.col("b.last")))
                   .select(F.col("a.request_id").alias("request_id")).distinct())
        free = cur.join(earlier, "request_id", "left_anti")
        decided.append(free.select("request_id", F.lit(True).alias("accepted")))
        f = free.alias("f")
        c = cur.alias("c")
        lost = (c.join(f, (F.struct("f.r_ts", "f.request_id") < F.struct("c.r_ts", "c.request_id"))
                       & (F.col("f.first") <= F.col("c.last")) & (F.col("c.first") <= F.col("f.last")))
                .select(F.col("c.request_id").alias("request_id")).distinct())
        decided.append(lost.select("request_id", F.lit(False).alias("accepted")))
        cur = materialize(cur.join(free, "request_id", "left_anti").join(lost, "request_id", "left_anti"))
    out = cand.limit(0).select("request_id", F.lit(True).alias("accepted"))
    for d in decided:
        out = out.unionByName(d)
    return out


def create_table_batches(db: Tables, created: DataFrame | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Batches of tables by type name, numbered after the highest number; optional pricing.

    A request for more than ``MAX_NEW_TABLES`` tables creates none, like one for
    zero; a price too large to store prices none.
    """
    req = requests_of(db.tool_calls, "create_table_batch")
    lowered = F.lower(F.col("table_type"))
    known = code_of(lowered, S.TABLE_TYPES)
    new_names = (req.filter(known.isNull() & F.col("table_type").isNotNull())
                 .groupBy(lowered.alias("type_name")).agg(F.min(_order()).alias("_first"))
                 .withColumn("ts", F.col("_first.ts")).withColumn("request_id", F.col("_first.request_id")))
    new_types = number_in_order(new_names, len(S.TABLE_TYPES), "new_type_id").select("type_name", "new_type_id")
    req = (req.join(new_types, lowered == F.col("type_name"), "left")
           .withColumn("table_type_id", F.coalesce(known, F.col("new_type_id"))))
    req = lookup.resolve_event_column(req, "event_name", db.venue_events, "priced_event_id", created=created)
    req = req.withColumn("n", F.when(F.col("count").between(1, MAX_NEW_TABLES), F.col("count")).otherwise(0))
    req = req.withColumn("_t", epoch_seconds(F.col("ts")))
    req = running_total(req, [], ORDER, "_t", F.col("n"), "_cum")
    top = db.dico_tables.agg(F.max("number")).first()[0] or 0
    req = materialize(req.withColumn("first_number", (F.lit(top) + F.col("_cum") - F.col("n") + 1).cast("int"))
                      .withColumn("last_number", (F.lit(top) + F.col("_cum")).cast("int")))
    first_id = max_id(db.dico_tables)
    req = number_in_order(req, first_id, "first_table_id", F.col("n"))
    priced = F.col("price").try_cast(S.MONEY).isNotNull() & F.col("priced_event_id").isNotNull()
    outcome = req.select("request_id", "table_type_id", "first_number", "last_number",
                         F.when(priced, F.col("priced_event_id")).alias("priced_event_id"))
    rows = req.filter(F.col("n") > 0).select(
        "ts", "request_id", "first_table_id", "first_number", "table_type_id", "capacity", "price", "priced_event_id", priced.alias("_p"),
        F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"))
    rows = materialize(rows.withColumn("id", F.col("first_table_id") + F.col("i")))
    tables = rows.select("id", (F.col("first_number") + F.col("i")).cast("int").alias("number"), "table_type_id",
                         F.col("capacity").try_cast("int").alias("capacity"),
                         F.lit(S.TBL_AVAILABLE).cast("long").alias("table_state_id"))
    # New tables have no stored prices, so every priced table is a new pair.
    priced_rows = rows.filter("_p").select(F.col("id").alias("table_id"), F.col("priced_event_id").alias("event_id"),
                                           F.col("price").try_cast(S.MONEY).alias("price"), "ts", "request_id")
    priced_rows = number_in_order(priced_rows, max_id(db.table_prices), "price_id",
                                  order=["ts", "request_id", "table_id"])
    prices = db.table_prices.unionByName(priced_rows.select(F.col("price_id").alias("id"), "table_id", "event_id",
                                                            "price"))
    type_rows = new_types.select(F.col("new_type_id").alias("id"), F.col("type_name").alias("name"))
    return outcome, {"dico_tables": db.dico_tables.unionByName(tables), "table_prices": prices,
                     "table_types": type_rows}


def _visible(df: DataFrame, created_tables: DataFrame | None) -> DataFrame:
    """Rows whose table existed when the request was made (``created_tables``: id, created_ts, created_request_id)."""
    if created_tables is None:
        return df
    return (df.join(created_tables.withColumnRenamed("id", "table_id"), "table_id", "left")
            .filter(F.col("created_ts").isNull()
                    | (F.struct(F.col("created_ts"), F.col("created_request_id"))
                       < F.struct(F.col("ts"), F.col("request_id"))))
            .drop("created_ts", "created_request_id"))


def price_writes_by_number(db: Tables, created: DataFrame | None = None,
                           created_tables: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """set_table_price requests as (table_id, event_id, price, ts, request_id) writes, and outcomes.

    ``created`` / ``created_tables`` hide events and tables added in the same
    run from requests made before them.
    """
    req = requests_of(db.tool_calls, "set_table_price")
    req = lookup.resolve_event_column(req, "event_name", db.venue_events, created=created)
    if created_tables is None:
        by_number = (db.dico_tables.groupBy(F.col("number").cast("long").alias("table_number"))
                     .agg(F.min("id").alias("table_id")))
        req = req.join(by_number, "table_number", "left")
    else:
        numbered = db.dico_tables.select(F.col("id").alias("table_id"), F.col("number").cast("long").alias("table_number"))
        cands = _visible(req.select("request_id", "ts", "table_number").join(numbered, "table_number"), created_tables)
        req = req.join(cands.groupBy("request_id").agg(F.min("table_id").alias("table_id")), "request_id", "left")
    reason = F.when(F.col("event_id").isNull(), "unknown_event").when(F.col("table_id").isNull(), "unknown_table").when(
        ~_fits(F.col("price"), S.MONEY), "out_of_range")
    req = materialize(req.withColumn("reason", reason))
    outcomes = req.select("request_id", _status(F.col("reason")).alias("status"), "reason")
    writes = req.filter(F.col("reason").isNull()).select(
        "table_id", "event_id", F.col("price").try_cast(S.MONEY).alias("price"), "ts", "request_id")
    return writes, outcomes


def last_price_writes(writes: DataFrame) -> DataFrame:
    """Per (table, event) the latest write: (table_id, event_id, price, last_request_id, ts)."""
    return (writes.groupBy("table_id", "event_id")
            .agg(F.max_by(F.struct("price", "request_id", "ts"), _order()).alias("w"))
            .select("table_id", "event_id", F.col("w.price").alias("price"),
                    F.col("w.request_id").alias("last_request_id"), F.col("w.ts").alias("ts")))


def upsert_table_prices(db: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per (table, event) the last accepted price request wins. Returns (pairs, outcomes, table_prices)."""
    writes, outcomes = price_writes_by_number(db)
    win = last_price_writes(writes)
    prices = merge_prices(db.table_prices, win)
    ids = prices.groupBy("table_id", "event_id").agg(F.min("id").alias("price_id"))
    pairs = win.join(ids, ["table_id", "event_id"]).select("table_id", "event_id", "price", "price_id",
                                                            "last_request_id")
    return pairs, outcomes, prices


def merge_prices(stored: DataFrame, win: DataFrame) -> DataFrame:
    """Merge per-pair winning prices into table_prices.

    Existing pairs keep their ids and take the new price; new pairs get ids
    after the highest, in the order of their winning request.
    """
    keys = ["table_id", "event_id"]
    existing = stored.groupBy(*keys).agg(F.min("id").alias("id"))
    w = win.join(existing, keys, "left")
    fresh = number_in_order(w.filter(F.col("id").isNull()).withColumn("request_id", F.col("last_request_id")),
                            max_id(stored), "new_id")
    upd = w.filter(F.col("id").isNotNull()).select("id", "price")
    # Every stored row of a pair takes the new price (a pair stored twice keeps both ids).
    upd_all = stored.select("id", *keys).join(w.filter(F.col("id").isNotNull()).select(*keys, "price"), keys)
    updated = apply_changes(stored, upd_all.select("id", "price").union(upd).dropDuplicates(["id"]), ["price"])
    return updated.unionByName(fresh.select(F.col("new_id").alias("id"), *keys, "price"))


def prices_by_type(db: Tables) -> DataFrame:
    """Per table type and event the last price_tables_by_type request: (table_type_id, event_id, price, ts, request_id).

    Earlier ones leave nothing, as the last reaches every table that they did.
    Unknown types and prices too large to store write nothing.
    """
    req = requests_of(db.tool_calls, "price_tables_by_type")
    req = req.withColumn("table_type_id", code_of(F.col("table_type"), S.TABLE_TYPES))
    req = req.filter(F.col("table_type_id").isNotNull() & F.col("event_id").isNotNull() & _fits(F.col("price"), S.MONEY))
    return (req.groupBy("table_type_id", "event_id")
            .agg(F.max_by(F.struct(F.col("price").try_cast(S.MONEY).alias("price"), "ts", "request_id"), _order()).alias("w"))
            .select("table_type_id", "event_id", "w.*"))


#: Rows that one task writes when requests are spread out to their tables, on average.
PAIRS_PER_TASK = 4_000_000


def _spread(types: DataFrame, pairs: int) -> DataFrame:
    return types.repartition(pairs // PAIRS_PER_TASK + 1, "table_type_id", "event_id")


def _tables_by_type(tables: DataFrame) -> DataFrame:
    """One row per type with all its tables, small enough to send to every task."""
    return F.broadcast(materialize(tables.groupBy("table_type_id").agg(
        F.sort_array(F.collect_set(F.struct(*[c for c in tables.columns if c != "table_type_id"]))).alias("tables"))))


def merge_prices_by_type(stored: DataFrame, types: DataFrame, tables: DataFrame, writes: DataFrame | None = None) -> DataFrame:
    """table_prices with the prices per type (from :func:`prices_by_type`) and ``writes`` to single tables.

    ``tables`` has table_id and table_type_id, and for tables added in the same
    run created_ts and created_request_id, which hide them from earlier
    requests.  Pairs of a table and an event number far more than either, so only
    those with a price or write of their own are joined; the rest are made from
    the requests as they are written, with ids known beforehand.
    """
    keys, added = ["table_type_id", "event_id"], "created_ts" in tables.columns
    known = stored.select("table_id", "event_id")
    if writes is not None:
        known = known.union(writes.select("table_id", "event_id"))
    reached = known.distinct().join(tables, "table_id").join(types, keys)
    reached = (reached.filter(lookup.visible()) if added else reached).select("table_id", "event_id", "price", "ts", "request_id")
    wins = last_price_writes(reached if writes is None else reached.unionByName(writes))
    merged = materialize(merge_prices(stored, materialize(wins)))

    since = F.struct("created_ts", "created_request_id") if added else F.struct(
        F.lit(None).cast("timestamp_ntz").alias("created_ts"), F.lit(None).cast("long").alias("created_request_id"))
    tables = materialize(tables.groupBy("table_type_id", "table_id").agg(F.min(since).alias("since")))
    types = materialize(_count_visible(types, tables.select("table_type_id", "since.*")))
    taken = (merged.select("table_id", "event_id").join(tables.select("table_type_id", "table_id", "since.*"), "table_id")
             .join(types, keys).filter(lookup.visible()).groupBy(*keys).agg(F.collect_set("table_id").alias("taken")))
    types = types.join(taken, keys, "left").withColumn("taken", F.coalesce("taken", F.array().cast("array<bigint>")))
    types = types.withColumn("n", F.col("visible") - F.size("taken"))
    types = materialize(number_in_order(materialize(types), max_id(merged), "first_id", F.col("n")))
    pairs = types.agg(F.sum("n")).first()[0] or 0
    # Oldest first, so what a request reaches is the beginning of the list.
    by_type = F.broadcast(materialize(tables.groupBy("table_type_id").agg(
        F.sort_array(F.collect_list(F.struct("since", "table_id"))).alias("t")).select("table_type_id", F.col("t.table_id").alias("tables"))))
    fresh = F.sort_array(F.array_except(F.slice("tables", F.lit(1), F.col("visible").cast("int")), F.col("taken")))
    new = (_spread(types.filter("n > 0"), pairs).join(by_type, "table_type_id")
           .select("first_id", "event_id", "price", F.posexplode(fresh).alias("i", "table_id")))
    return merged.unionByName(new.select((F.col("first_id") + F.col("i")).alias("id"), "table_id", "event_id", "price"))


def _count_visible(types: DataFrame, tables: DataFrame) -> DataFrame:
    """``types`` with ``visible``: how many tables of the type were there when the request was made."""
    stored = F.lit("0001-01-01").cast("timestamp_ntz")
    steps = types.withColumn("new", F.lit(0)).unionByName(tables.select(
        "table_type_id", F.coalesce("created_ts", stored).alias("ts"), F.coalesce("created_request_id", F.lit(0)).alias("request_id"),
        F.lit(1).alias("new")), allowMissingColumns=True).withColumn("_t", epoch_seconds(F.col("ts")))
    return running_total(steps, ["table_type_id"], ORDER, "_t", F.col("new"), "visible").filter("new = 0").drop("new", "_t")


def price_tables_by_type(db: Tables) -> tuple[DataFrame, DataFrame]:
    """One price for every table of a type for an event; the last request per pair wins."""
    types = materialize(prices_by_type(db))
    tables = db.dico_tables.select(F.col("id").alias("table_id"), "table_type_id").distinct()
    by_type = _tables_by_type(tables)
    pairs = types.join(by_type, "table_type_id").agg(F.sum(F.size("tables"))).first()[0] or 0
    touched = _spread(types, pairs).join(by_type, "table_type_id").select(
        F.explode("tables.table_id").alias("table_id"), "event_id", "price", F.col("request_id").alias("last_request_id"))
    return touched, merge_prices_by_type(db.table_prices, types, tables)


def create_ticket_types(db: Tables, created: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Tiers added to events named in requests; repeated names allowed."""
    req = requests_of(db.tool_calls, "create_ticket_type")
    req = lookup.resolve_event_column(req, "event_name", db.venue_events, created=created)
    storable = _fits(F.col("price"), S.MONEY) & _fits(F.col("quantity"), "int")
    req = materialize(req.withColumn("reason", F.when(F.col("event_id").isNull(), "unknown_event").when(~storable, "out_of_range")))
    acc = number_in_order(req.filter(F.col("reason").isNull()), max_id(db.type_tickets), "created_id")
    out = req.join(acc.select("request_id", "created_id"), "request_id", "left")
    ok = F.col("reason").isNull()
    outcome = out.select("request_id", _status(F.col("reason")).alias("status"), "reason", "created_id",
                         F.when(ok, F.col("event_id")).alias("event_id"),
                         F.when(ok, F.col("ticket_name")).alias("name"),
                         F.when(ok, F.col("quantity").try_cast("int")).alias("available_quantity"),
                         F.when(ok, F.col("price").try_cast(S.MONEY)).alias("price"))
    new_rows = acc.select(F.col("created_id").alias("id"), F.col("ticket_name").alias("name"), "event_id",
                          F.col("quantity").try_cast("int").alias("available_quantity"),
                          F.lit(None).cast("int").alias("max_override"), F.col("price").try_cast(S.MONEY).alias("price"))
    return outcome, db.type_tickets.unionByName(new_rows)


def seed_catalog(existing: DataFrame, names: list[str]) -> DataFrame:
    """A code list with any missing names added after the highest id; rerunning adds nothing.

    Names compare exactly; the list order decides the ids of new names.
    """
    spark = existing.sparkSession
    wanted = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "pos long, name string")
    missing = wanted.join(existing.select("name"), "name", "left_anti")
    start = max_id(existing)
    # A code list has a handful of names, so one ordered window is fine here.
    added = missing.select((F.lit(start) + F.row_number().over(Window.orderBy("pos"))).cast("long").alias("id"),
                           "name")
    return existing.select("id", "name").unionByName(added)
