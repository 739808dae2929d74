"""State changes of events, reservations, tables and tickets, applied in bulk.

A command of the service becomes a DataFrame of requests applied to a
snapshot of the tables.  Requests are taken once per ``request_id`` and in
``(ts, request_id)`` order.  Each function returns the per-request outcome
and the changed tables; the plans persist them.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict, deque
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee import schemas as S
from marquee.operators import lookup
from marquee.operators.changes import apply_changes
from marquee.operators.scan import epoch_seconds, previous_values, running_total
from marquee.operators.sizing import materialize
from marquee.sources.requests import requests_of
from marquee.sources.tables import Tables, code_of

ORDER = ["ts", "request_id"]
LIVE_RESERVATION = [S.RES_PENDING, S.RES_CONFIRMED]


@dataclass
class Outcome:
    """Per-request (or per-row) result plus new versions of changed tables."""
    result: DataFrame
    tables: dict[str, DataFrame]


def _ts(as_of: dt.datetime):
    return F.lit(as_of).cast("timestamp_ntz")


# --- scheduled sweeps -----------------------------------------------------

def finish_events(db: Tables, as_of: dt.datetime) -> Outcome:
    """Ongoing events whose end time has passed (end <= as_of) become finished."""
    ev = db.venue_events
    due = ev.filter((F.col("event_state_id") == S.EV_ONGOING) & (F.col("end_time") <= _ts(as_of)))
    result = due.select(F.col("id").alias("event_id"), "end_time",
                        F.col("event_state_id").alias("old_state_id"),
                        F.lit(S.EV_FINISHED).cast("long").alias("new_state_id"))
    changes = result.select(F.col("event_id").alias("id"), F.col("new_state_id").alias("event_state_id"))
    return Outcome(result, {"venue_events": apply_changes(ev, changes, ["event_state_id"])})


def release_tables_on_event_end(db: Tables, changes: DataFrame) -> Outcome:
    """Free the tables of live reservations of events that became finished or cancelled.

    ``changes`` has (event_id, old_state_id, new_state_id).  Reservations
    keep their state.
    """
    ended = changes.filter(F.col("old_state_id").isNotNull()
                           & (F.col("old_state_id") != F.col("new_state_id"))
                           & F.col("new_state_id").isin(S.EV_FINISHED, S.EV_CANCELLED)).select("event_id")
    return release_tables_of(db, ended)


def release_tables_of(db: Tables, ended: DataFrame) -> Outcome:
    """Free the tables of live reservations of the events in ``ended`` (event_id)."""
    ended = ended.select("event_id").distinct()
    held = (db.reservations.filter(F.col("reservation_state_id").isin(LIVE_RESERVATION))
            .select("event_id", "table_id").join(ended, "event_id").distinct())
    tables = db.dico_tables.select(F.col("id").alias("table_id"), F.col("table_state_id").alias("old_table_state_id"))
    result = held.join(tables, "table_id").select("event_id", "table_id", "old_table_state_id")
    freed = result.select(F.col("table_id").alias("id")).distinct().withColumn(
        "table_state_id", F.lit(S.TBL_AVAILABLE).cast("long"))
    return Outcome(result, {"dico_tables": apply_changes(db.dico_tables, freed, ["table_state_id"])})


def release_expired_reservations(db: Tables, as_of: dt.datetime) -> Outcome:
    """Confirmed holds whose deadline is strictly before as_of complete and free their tables."""
    res = db.reservations
    due = res.filter((F.col("reservation_state_id") == S.RES_CONFIRMED) & F.col("expires_at").isNotNull()
                     & (F.col("expires_at") < _ts(as_of)))
    result = due.select(F.col("id").alias("reservation_id"), "table_id", "expires_at")
    res_changes = result.select(F.col("reservation_id").alias("id"),
                                F.lit(S.RES_COMPLETED).cast("long").alias("reservation_state_id"))
    tbl_changes = result.select(F.col("table_id").alias("id")).distinct().withColumn(
        "table_state_id", F.lit(S.TBL_AVAILABLE).cast("long"))
    return Outcome(result, {
        "reservations": apply_changes(res, res_changes, ["reservation_state_id"]),
        "dico_tables": apply_changes(db.dico_tables, tbl_changes, ["table_state_id"]),
    })


def scheduled_sweep(db: Tables, as_of: dt.datetime) -> dict[str, DataFrame]:
    """finish_events, then release of their tables, then expiry of confirmed holds."""
    fin = finish_events(db, as_of)
    step1 = db.replace(**fin.tables)
    rel = release_tables_on_event_end(step1, fin.result)
    step2 = step1.replace(**rel.tables)
    exp = release_expired_reservations(step2, as_of)
    step3 = step2.replace(**exp.tables)
    return {"venue_events": step3.venue_events, "dico_tables": step3.dico_tables,
            "reservations": step3.reservations}


def state_changes(before: DataFrame, after: DataFrame, table_name: str, state_col: str) -> DataFrame:
    """(table_name, record_id, old_state_id, new_state_id) for rows whose state changed."""
    b = before.select("id", F.col(state_col).alias("old_state_id"))
    a = after.select("id", F.col(state_col).alias("new_state_id"))
    return (b.join(a, "id").filter(~F.col("old_state_id").eqNullSafe(F.col("new_state_id")))
            .select(F.lit(table_name).alias("table_name"), F.col("id").alias("record_id"),
                    "old_state_id", "new_state_id"))


# --- admin state changes -------------------------------------------------

# Event life cycle: allowed moves (any state may also move to cancelled).
EVENT_MOVES = {(S.EV_DRAFT, S.EV_PUBLISHED), (S.EV_PUBLISHED, S.EV_ONGOING), (S.EV_ONGOING, S.EV_FINISHED)}


#: An event's requests looked at first.  Most events release their tables within these.
FIRST_STEPS = 16


@dataclass
class StateRequests:
    """State requests kept per typed text, as one text can name thousands of events."""
    requests: DataFrame  # search_text, n (1, 2, ... within the text), ts, request_id, new_state
    named: DataFrame     # event_id, search_text, before and upto: the event's requests are those with before < n <= upto
    totals: DataFrame    # event_id, requests, last (ts, request_id, new_state)

    def steps(self, named: DataFrame, limit: int | None = None) -> DataFrame:
        """(event_id, ts, request_id, new_state, _t): the requests of each row of ``named``, or its first ``limit``."""
        upto = F.col("upto") if limit is None else F.least(F.col("upto"), F.col("before") + limit)
        return (named.select("event_id", "search_text", F.explode(F.sequence(F.col("before") + 1, upto)).alias("n"))
                .join(self.requests, ["search_text", "n"]).select("event_id", *ORDER, "new_state", "_t"))


def state_requests(db: Tables, created: DataFrame | None = None) -> StateRequests:
    """The state requests and the events they name.

    ``created`` (event_id, created_ts, created_request_id) hides events added
    in the same run from requests made before them.
    """
    req = requests_of(db.tool_calls, "set_event_state").filter(F.col("event_name").isNotNull()).select(
        F.col("event_name").alias("search_text"), *ORDER, code_of(F.col("state"), S.EVENT_STATES).alias("new_state"),
        F.lit(None).cast("long").alias("event_id"))
    pairs = materialize(lookup.matching_events(req, db.venue_events))
    if created is not None:
        req = req.unionByName(pairs.join(created, "event_id").select(
            "event_id", "search_text", F.col("created_ts").alias("ts"), F.col("created_request_id").alias("request_id"),
            F.lit(None).cast("long").alias("new_state")))
    is_request = F.col("event_id").isNull()
    req = materialize(running_total(req.withColumn("_t", epoch_seconds(F.col("ts"))), ["search_text"], ORDER, "_t",
                                    is_request.cast("long"), "n"))
    before = req.filter(~is_request).select("event_id", "search_text", F.col("n").alias("before"))
    req = req.filter(is_request).drop("event_id")
    per_text = req.groupBy("search_text").agg(F.count("*").alias("upto"), F.max(F.struct(*ORDER, "new_state")).alias("last"))
    named = materialize(pairs.join(before, ["event_id", "search_text"], "left").join(per_text, "search_text")
                        .withColumn("before", F.coalesce("before", F.lit(0))).filter(F.col("upto") > F.col("before")))
    totals = named.groupBy("event_id").agg(F.sum(F.col("upto") - F.col("before")).alias("requests"), F.max("last").alias("last"))
    return StateRequests(req, named, totals)


def _judged(steps: DataFrame, stored: DataFrame) -> DataFrame:
    """Per event: ``releases_tables`` and ``invalid_moves`` over steps that know the request before them."""
    prev = F.when(F.col("prev_request_id").isNull(), F.col("stored")).otherwise(F.col("prev_new_state"))
    releases = (prev.isNotNull() & ~prev.eqNullSafe(F.col("new_state"))
                & F.col("new_state").isin(S.EV_FINISHED, S.EV_CANCELLED))
    allowed = F.col("new_state") == S.EV_CANCELLED
    for a, b in sorted(EVENT_MOVES):
        allowed = allowed | ((prev == a) & (F.col("new_state") == b))
    return steps.join(stored, "event_id").groupBy("event_id").agg(
        F.max(F.coalesce(releases, F.lit(False))).alias("releases_tables"),
        F.count_if(~F.coalesce(allowed, F.lit(False))).alias("invalid_moves"))


def set_event_states(db: Tables, validate: bool = False, created: DataFrame | None = None,
                     requests: StateRequests | None = None) -> Outcome:
    """Apply state-change requests to every event whose name matches.

    Any transition is applied.  With ``validate`` the result also has
    ``invalid_moves``: the number of steps outside draft -> published ->
    ongoing -> finished (any -> cancelled), unknown state names included.
    An unknown state name sets the state to null, as the tool does.

    Counts and last states add up from the texts that name an event.  Whether
    it releases tables depends on the order of its requests: its first ones are
    looked at, and all of them only where these released nothing.  The previous
    state of each step then comes from a bucketed scan so an event named by a
    third of all requests is not one task.
    """
    found = requests or state_requests(db, created)
    stored = db.venue_events.select(F.col("id").alias("event_id"), F.col("event_state_id").alias("stored"))
    before = ["new_state", "request_id"]
    rest, judged = found.named, None
    if not validate:
        first = previous_values(found.steps(found.named, FIRST_STEPS), ["event_id"], ORDER, "_t", before, split=False)
        # Later rows may lack requests of another text between them.
        place = F.row_number().over(Window.partitionBy("event_id").orderBy(*ORDER))
        judged = materialize(_judged(first.withColumn("_i", place).filter(F.col("_i") <= FIRST_STEPS), stored))
        open_ = (judged.filter(~F.col("releases_tables")).join(found.totals, "event_id")
                 .filter(F.col("requests") > FIRST_STEPS).select("event_id"))
        rest = rest.join(open_, "event_id", "left_semi")
    every = _judged(previous_values(found.steps(rest), ["event_id"], ORDER, "_t", before), stored)
    judged = every if judged is None else judged.unionByName(every).groupBy("event_id").agg(
        F.max("releases_tables").alias("releases_tables"))
    result = materialize(found.totals.join(stored, "event_id").join(judged, "event_id").select(
        "event_id", F.col("stored").alias("old_state_id"), F.col("last.new_state").alias("new_state_id"), "requests",
        "releases_tables", *["invalid_moves"] * validate))
    changes = result.select(F.col("event_id").alias("id"), F.col("new_state_id").alias("event_state_id"))
    return Outcome(result, {"venue_events": apply_changes(db.venue_events, changes, ["event_state_id"])})


def cancel_events(db: Tables, release_tables: bool = False, skip_closed: bool = False,
                  created: DataFrame | None = None) -> Outcome:
    """Cancel events by name: live tickets and reservations first, then the event.

    By default tables stay reserved (the event's own cancellation frees
    nothing, since its reservations are already cancelled when the event
    changes state); ``release_tables`` frees the tables of the cancelled
    holds.  ``skip_closed`` rejects events already finished or cancelled
    ('event_closed'), as the stored procedure does.
    """
    req = requests_of(db.tool_calls, "cancel_event")
    req = lookup.resolve_event_column(req, "event_name", db.venue_events, created=created)
    if skip_closed:
        closed = db.venue_events.filter(F.col("event_state_id").isin(S.EV_FINISHED, S.EV_CANCELLED)).select(
            F.col("id").alias("event_id"), F.lit(True).alias("_closed"))
        req = req.join(closed, "event_id", "left")
    else:
        req = req.withColumn("_closed", F.lit(None).cast("boolean"))
    # The outcome and all three tables build on the named events.
    req = materialize(req.select(*ORDER, "event_id", "_closed"))
    first = (req.filter(F.col("event_id").isNotNull() & F.col("_closed").isNull()).groupBy("event_id")
             .agg(F.min_by("request_id", F.struct(*ORDER)).alias("request_id")))
    tiers = db.type_tickets.filter(F.col("event_id").isNotNull()).select(
        F.col("id").alias("type_ticket_id"), "event_id")
    cancel_events_ = first.select("event_id")
    tk = (db.tickets.filter(F.col("ticket_state_id").isin(S.TK_ACTIVE, S.TK_PENDING))
          .join(tiers, "type_ticket_id").join(cancel_events_, "event_id")
          .select("id", "event_id"))
    rs = (db.reservations.filter(F.col("reservation_state_id").isin(LIVE_RESERVATION))
          .join(cancel_events_, "event_id").select("id", "event_id"))
    tk_counts = tk.groupBy("event_id").agg(F.count("*").alias("tickets_cancelled"))
    rs_counts = rs.groupBy("event_id").agg(F.count("*").alias("reservations_cancelled"))
    firsts = first.join(tk_counts, "event_id", "left").join(rs_counts, "event_id", "left").select(
        "request_id", F.col("tickets_cancelled").alias("tc"), F.col("reservations_cancelled").alias("rc"))
    reason = (F.when(F.col("event_id").isNull(), "unknown_event")
              .when(F.col("_closed").isNotNull(), "event_closed"))
    ok = reason.isNull()
    result = (req.join(firsts, "request_id", "left")
              .select("request_id", F.when(ok, "accepted").otherwise("rejected").alias("status"),
                      reason.alias("reason"), "event_id",
                      F.when(ok, F.coalesce("tc", F.lit(0))).alias("tickets_cancelled"),
                      F.when(ok, F.coalesce("rc", F.lit(0))).alias("reservations_cancelled")))
    tk_changes = tk.select("id", F.lit(S.TK_CANCELLED).cast("long").alias("ticket_state_id"))
    rs_changes = rs.select("id", F.lit(S.RES_CANCELLED).cast("long").alias("reservation_state_id"))
    ev_changes = cancel_events_.select(F.col("event_id").alias("id"),
                                       F.lit(S.EV_CANCELLED).cast("long").alias("event_state_id"))
    tables = {
        "tickets": apply_changes(db.tickets, tk_changes, ["ticket_state_id"]),
        "reservations": apply_changes(db.reservations, rs_changes, ["reservation_state_id"]),
        "venue_events": apply_changes(db.venue_events, ev_changes, ["event_state_id"]),
    }
    if release_tables:
        freed = rs.join(db.reservations.select("id", "table_id"), "id").select(
            F.col("table_id").alias("id")).distinct().withColumn("table_state_id", F.lit(S.TBL_AVAILABLE).cast("long"))
        tables["dico_tables"] = apply_changes(db.dico_tables, freed, ["table_state_id"])
    return Outcome(result, tables)


def expire_tickets(db: Tables, as_of: dt.datetime) -> Outcome:
    """Active tickets of the events named in expiry requests become expired."""
    events = (requests_of(db.tool_calls, "expire_tickets").select("event_id")
              .filter(F.col("event_id").isNotNull()).distinct())
    tiers = db.type_tickets.select(F.col("id").alias("type_ticket_id"), "event_id").join(events, "event_id")
    tk = (db.tickets.filter(F.col("ticket_state_id") == S.TK_ACTIVE)
          .join(tiers, "type_ticket_id").select(F.col("id").alias("ticket_id"), "event_id"))
    result = tk.select("ticket_id", "event_id", _ts(as_of).alias("updated_at"))
    changes = result.select(F.col("ticket_id").alias("id"), F.lit(S.TK_EXPIRED).cast("long").alias("ticket_state_id"),
                            "updated_at").dropDuplicates(["id"])
    return Outcome(result, {"tickets": apply_changes(db.tickets, changes, ["ticket_state_id", "updated_at"])})


# --- door ------------------------------------------------------------------

def _scans(db: Tables) -> DataFrame:
    """Scan requests with the stored ticket, its tier's event and that event's state."""
    scans = requests_of(db.tool_calls, "scan_ticket").select(*ORDER, "ticket_id")
    tickets = db.tickets.select(F.col("id").alias("ticket_id"), "user_id", "type_ticket_id",
                                "ticket_state_id", F.lit(True).alias("_exists"))
    tiers = db.type_tickets.select(F.col("id").alias("type_ticket_id"), "event_id")
    events = db.venue_events.select(F.col("id").alias("event_id"), "event_state_id")
    return (scans.join(tickets, "ticket_id", "left").join(tiers, "type_ticket_id", "left")
            .join(events, "event_id", "left"))


def validate_entries(db: Tables) -> DataFrame:
    """Each scan judged against stored state only."""
    s = _scans(db)
    reason = (F.when(F.col("_exists").isNull(), "unknown_ticket")
              .when(F.col("ticket_state_id") != S.TK_ACTIVE, "not_active")
              .when(~F.coalesce(F.col("event_state_id") == S.EV_ONGOING, F.lit(False)), "event_not_ongoing"))
    return s.select("request_id", "ticket_id", reason.isNull().alias("valid"), reason.alias("reason"))


def check_in(db: Tables) -> Outcome:
    """First valid scan of an active ticket for an ongoing event marks it used.

    The holder's lowest-id confirmed reservation for that event gets its
    table occupied.  Only a ticket's first scan can succeed, so the ordered
    check reduces to "earliest scan per ticket" (a partial aggregate).
    """
    s = _scans(db)
    firsts = (s.groupBy("ticket_id").agg(F.min_by("request_id", F.struct(*ORDER)).alias("_first")))
    s = s.join(firsts, "ticket_id", "left")
    ongoing = F.coalesce(F.col("event_state_id") == S.EV_ONGOING, F.lit(False))
    active = F.coalesce(F.col("ticket_state_id") == S.TK_ACTIVE, F.lit(False))
    reason = (F.when(F.col("_exists").isNull(), "unknown_ticket")
              .when(~active, "not_active")
              .when(F.col("request_id") != F.col("_first"), "not_active")
              .when(~ongoing, "event_not_ongoing"))
    # A later scan of an active ticket at an event that is not ongoing is
    # still "event_not_ongoing": the first scan did not use the ticket.
    reason = F.when(F.col("_exists").isNotNull() & active & ~ongoing, "event_not_ongoing").otherwise(reason)
    s = s.withColumn("reason", reason)
    accepted = s.filter(F.col("reason").isNull())
    confirmed = (db.reservations.filter(F.col("reservation_state_id") == S.RES_CONFIRMED)
                 .groupBy("user_id", "event_id").agg(F.min_by("table_id", F.col("id")).alias("occupied_table_id")))
    accepted = accepted.join(confirmed, ["user_id", "event_id"], "left")
    result = (s.join(accepted.select("request_id", "occupied_table_id"), "request_id", "left")
              .select("request_id",
                      F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"),
                      "reason", "ticket_id", "event_id", "occupied_table_id"))
    tk_changes = accepted.select(F.col("ticket_id").alias("id"), F.lit(S.TK_USED).cast("long").alias("ticket_state_id"))
    tbl_changes = (accepted.filter(F.col("occupied_table_id").isNotNull())
                   .groupBy(F.col("occupied_table_id").alias("id"))
                   .agg(F.min_by("request_id", F.struct(*ORDER)).alias("request_id"))
                   .withColumn("table_state_id", F.lit(S.TBL_OCCUPIED).cast("long")))
    return Outcome(result, {
        "tickets": apply_changes(db.tickets, tk_changes, ["ticket_state_id"]),
        "dico_tables": apply_changes(db.dico_tables, tbl_changes, ["table_state_id"]),
        "_ticket_requests": accepted.select(F.col("ticket_id").alias("id"), "request_id"),
        "_table_requests": tbl_changes.select("id", "request_id"),
    })


# --- owners' cancellations -------------------------------------------------

_CANCEL_OUT = "request_id long, status string, reason string, reservation_id long, table_id long"


#: Requests folded together in one task at most, on average.
FOLDED_REQUESTS = 20_000


def _fold_cancellations(requests: pd.DataFrame, live: pd.DataFrame) -> pd.DataFrame:
    """Some users' cancellation requests against their live holds, in order."""
    requests = requests.sort_values(["ts", "request_id"])
    live = live.sort_values("id")
    open_ids, by_number = {}, defaultdict(deque)
    for user, hold, table, number in zip(live["user_id"], live["id"], live["table_id"], live["number"]):
        open_ids[user, hold] = table
        by_number[user, number].append(hold)
    out = []
    for r in requests.itertuples(index=False):
        target = None
        if not pd.isna(r.reservation_id):
            target = int(r.reservation_id)
        elif not pd.isna(r.table_number):
            holds = by_number.get((r.user_id, r.table_number), ())
            while holds and (r.user_id, holds[0]) not in open_ids:
                holds.popleft()
            target = holds[0] if holds else None
        if (r.user_id, target) in open_ids:
            out.append((r.request_id, "accepted", None, target, open_ids.pop((r.user_id, target))))
        else:
            out.append((r.request_id, "rejected", "not_found", None, None))
    return pd.DataFrame(out, columns=["request_id", "status", "reason", "reservation_id", "table_id"])


def cancel_reservations(db: Tables) -> Outcome:
    """Owners cancel live holds by reservation id or table number, in request order.

    A user's requests interact (a hold cancelled once cannot be found
    again), so each user's requests are folded together with that user's
    live holds.  A group holds many users, as most send a request or two.
    """
    req = requests_of(db.tool_calls, "cancel_reservation")
    users = lookup.user_by_chat(db.users)
    req = req.join(users, "telegram_id", "left")
    unknown = req.filter(F.col("user_id").isNull()).select(
        "request_id", F.lit("rejected").alias("status"), F.lit("unknown_user").alias("reason"),
        F.lit(None).cast("long").alias("reservation_id"), F.lit(None).cast("long").alias("table_id"))
    known = materialize(req.filter(F.col("user_id").isNotNull()).select(
        "user_id", *ORDER, "reservation_id", "table_number"))
    numbers = db.dico_tables.select(F.col("id").alias("table_id"), "number")
    live = (db.reservations.filter(F.col("reservation_state_id").isin(LIVE_RESERVATION))
            .join(known.select("user_id").distinct(), "user_id", "left_semi")
            .join(numbers, "table_id", "left").select("user_id", "id", "table_id", "number"))
    group = F.pmod(F.xxhash64("user_id"), F.lit(known.count() // FOLDED_REQUESTS + 1)).alias("group")
    folded = materialize(known.groupBy(group).cogroup(live.groupBy(group))
                         .applyInPandas(lambda a, b: _fold_cancellations(a, b), _CANCEL_OUT))
    result = unknown.unionByName(folded)
    accepted = folded.filter(F.col("status") == "accepted").join(
        known.select("request_id", *[F.col(c).alias("_" + c) for c in ORDER]), "request_id")
    res_changes = accepted.select(F.col("reservation_id").alias("id"),
                                  F.lit(S.RES_CANCELLED).cast("long").alias("reservation_state_id"), "request_id")
    tbl_changes = (accepted.groupBy(F.col("table_id").alias("id"))
                   .agg(F.max_by("request_id", F.struct("_ts", "request_id")).alias("request_id"))
                   .withColumn("table_state_id", F.lit(S.TBL_AVAILABLE).cast("long")))
    return Outcome(result, {
        "reservations": apply_changes(db.reservations, res_changes, ["reservation_state_id"]),
        "dico_tables": apply_changes(db.dico_tables, tbl_changes, ["table_state_id"]),
        "_reservation_requests": res_changes.select("id", "request_id"),
        "_table_requests": tbl_changes.select("id", "request_id"),
    })
