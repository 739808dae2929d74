"""Integrity checks over the domain tables.

Every check returns violations as ``(table_name, rule, record_id)``.  Each
table is scanned once per check family; repeated-key checks aggregate to
the key first (map-side partial counts) and only then find the offending
rows with a semi join, so a value repeated across a third of a table costs
one counter per task, not a sort of the whole table by that value.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import schemas as S
from marquee.sources.tables import Tables

VIOLATION_COLUMNS = ["table_name", "rule", "record_id"]

# Email shape the service enforces; \z so a trailing newline does not pass.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# Column length limits, in characters.
LENGTH_LIMITS = {
    "users": {"username": 255, "email": 255, "phone_number": 50},
    "venue_events": {"name": 300},
    "type_tickets": {"name": 200},
    "venue_orders": {"status": 20},
}

# Non-null references: (table, column) -> parent table, or the size of a code list.
FOREIGN_KEYS = [
    ("users", "type_user_id", len(S.USER_TYPES)),
    ("venue_events", "event_state_id", len(S.EVENT_STATES)),
    ("dico_tables", "table_type_id", len(S.TABLE_TYPES)),
    ("dico_tables", "table_state_id", len(S.TABLE_STATES)),
    ("type_tickets", "event_id", "venue_events"),
    ("table_prices", "table_id", "dico_tables"),
    ("table_prices", "event_id", "venue_events"),
    ("venue_orders", "user_id", "users"),
    ("reservations", "reservation_state_id", len(S.RESERVATION_STATES)),
    ("reservations", "user_id", "users"),
    ("reservations", "table_id", "dico_tables"),
    ("reservations", "event_id", "venue_events"),
    ("tickets", "user_id", "users"),
    ("tickets", "type_ticket_id", "type_tickets"),
    ("tickets", "ticket_state_id", len(S.TICKET_STATES)),
    ("order_details", "order_id", "venue_orders"),
    ("order_details", "ticket_id", "tickets"),
    ("order_details", "reservation_id", "reservations"),
    ("order_details", "type_ticket_id", "type_tickets"),
    ("order_details", "table_id", "dico_tables"),
    ("payments", "payment_method_id", len(S.PAYMENT_METHODS)),
    ("payments", "order_id", "venue_orders"),
]

UNIQUE_KEYS = [
    ("users", ["email"]), ("users", ["phone_number"]), ("users", ["telegram_id"]),
    ("dico_tables", ["number"]), ("table_prices", ["table_id", "event_id"]),
]

PRIMARY_KEY_TABLES = ["users", "venue_events", "dico_tables", "type_tickets", "table_prices",
                      "venue_orders", "reservations", "tickets", "order_details", "payments"]


def _rules_of(table: str, df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """One scan of ``df`` emitting a row per rule that is true (null passes)."""
    hits = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return df.select(F.lit(table).alias("table_name"), F.explode(hits).alias("rule"),
                     F.col("id").alias("record_id"))


def _length_rules(table: str) -> list[tuple[str, Column]]:
    limits = LENGTH_LIMITS.get(table, {})
    if not limits:
        return []
    cond = reduce(lambda a, b: a | b, [F.length(c) > n for c, n in limits.items()])
    return [("length", cond)]


def check_rows(db: Tables, as_of: dt.datetime) -> DataFrame:
    """Row-level CHECK rules and text lengths."""
    now = F.lit(as_of).cast("timestamp_ntz")
    specs = {
        "users": [("email_format", ~F.col("email").rlike(EMAIL_PATTERN)),
                  ("created_in_future", F.col("created_at") > now)],
        "venue_events": [("time_range", F.col("start_time") >= F.col("end_time"))],
        "type_tickets": [("override", F.col("max_override") <= F.col("available_quantity"))],
        "venue_orders": [("total_negative", F.col("total") < 0)],
        "order_details": [("discount_negative", F.col("discount") < 0)],
        "payments": [("amount_negative", F.col("amount") < 0)],
    }
    parts = [_rules_of(t, db[t], rules + _length_rules(t)) for t, rules in specs.items()]
    return reduce(DataFrame.unionByName, parts).distinct()


def check_unique(db: Tables) -> DataFrame:
    """Rows whose primary key or unique key value occurs more than once (nulls never collide)."""
    parts = []
    for table in PRIMARY_KEY_TABLES:
        parts.append(_repeated(db[table], table, ["id"], "primary_key"))
    for table, cols in UNIQUE_KEYS:
        parts.append(_repeated(db[table], table, cols, "unique:" + ",".join(cols)))
    return reduce(DataFrame.unionByName, parts).distinct()


def _repeated(df: DataFrame, table: str, cols: list[str], rule: str) -> DataFrame:
    keyed = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    dup_keys = keyed.groupBy(*cols).agg(F.count("*").alias("n")).filter(F.col("n") > 1).select(*cols)
    return (keyed.join(dup_keys, cols, "left_semi")
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    F.col("id").alias("record_id")))


def check_foreign_keys(db: Tables) -> DataFrame:
    """Non-null references to no parent row or to an unknown code.

    Code references of one table are checked in a single scan; each entity
    reference is an anti join reading two columns of the child table
    against the parent's id column.
    """
    parts = []
    code_rules: dict[str, list[tuple[str, Column]]] = {}
    parents: dict[str, DataFrame] = {}
    for table, col, parent in FOREIGN_KEYS:
        rule = "fk:" + col
        if isinstance(parent, int):
            code_rules.setdefault(table, []).append((rule, F.col(col).isNotNull() & ~F.col(col).between(1, parent)))
            continue
        if parent not in parents:
            parents[parent] = db[parent].select(F.col("id").alias("_parent"))
        child = db[table].filter(F.col(col).isNotNull()).select("id", col)
        bad = child.join(parents[parent], child[col] == F.col("_parent"), "left_anti")
        parts.append(bad.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                F.col("id").alias("record_id")))
    for table, rules in code_rules.items():
        parts.append(_rules_of(table, db[table], rules))
    return reduce(DataFrame.unionByName, parts).distinct()


def _live(col: Column) -> Column:
    """Live hold: neither cancelled nor completed; unknown or null states count as live."""
    return F.coalesce(~col.isin(S.RES_CANCELLED, S.RES_COMPLETED), F.lit(True))


def double_bookings(db: Tables) -> DataFrame:
    """Tables held by two or more live reservations, with their reservation ids."""
    live = db.reservations.filter(_live(F.col("reservation_state_id")))
    return (live.groupBy("table_id")
            .agg(F.count("*").alias("live_reservations"),
                 F.sort_array(F.collect_list("id")).alias("reservation_ids"))
            .filter(F.col("live_reservations") >= 2))


def double_booking_rows(db: Tables) -> DataFrame:
    """One violation per live reservation on a double-booked table."""
    live = db.reservations.filter(_live(F.col("reservation_state_id"))).select("id", "table_id")
    hot = (live.groupBy("table_id").agg(F.count("*").alias("n"))
           .filter(F.col("n") >= 2).select("table_id"))
    return (live.join(hot, "table_id", "left_semi")
            .select(F.lit("reservations").alias("table_name"), F.lit("double_booking").alias("rule"),
                    F.col("id").alias("record_id")))


def data_quality_report(db: Tables, as_of: dt.datetime) -> DataFrame:
    """All violations of all families, each once."""
    return (check_rows(db, as_of)
            .unionByName(check_unique(db))
            .unionByName(check_foreign_keys(db))
            .unionByName(double_booking_rows(db))
            .distinct())
