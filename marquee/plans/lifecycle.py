"""Jobs that change events, reservations, tables and tickets, and persist the result.

Each job reads a snapshot from ``folder``, applies its requests or sweep,
writes the new versions of the tables it changed (plus outcomes, stamps
and audit rows where the job keeps them) into a new run folder, and
returns its result read back from that folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import lifecycle as L
from marquee.operators.changes import audit_rows, restrict, stamp
from marquee.session import run_folder
from marquee.sources.tables import Tables
from marquee.sources.writers import write_and_read, write_parquet, write_tables

# The clock of the scheduled sweeps and door jobs.
AS_OF = dt.datetime(2025, 1, 1)

STAMPED = {"users", "venue_events", "venue_orders", "reservations", "tickets"}
STATE_COLUMN = {"venue_events": "event_state_id", "dico_tables": "table_state_id",
                "reservations": "reservation_state_id", "tickets": "ticket_state_id"}


def persist(spark: SparkSession, out: str, tables: dict[str, DataFrame]) -> None:
    """Write new versions of tables under ``out/tables`` (keys starting with '_' are helpers)."""
    write_tables(tables, os.path.join(out, "tables"))


def _stamped(db: Tables, tables: dict[str, DataFrame], as_of: dt.datetime) -> dict[str, DataFrame]:
    """Stamp updated_at on rows whose state column changed, for stamped tables."""
    out = dict(tables)
    for name, df in tables.items():
        if name in STAMPED and name in STATE_COLUMN:
            changed = L.state_changes(db[name], df, name, STATE_COLUMN[name]).select(F.col("record_id").alias("id"))
            out[name] = stamp(df, changed, as_of)
    return out


def finish_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Scheduled sweep: ongoing events past their end become finished; writes events and freed tables."""
    db = Tables(spark, folder)
    out = out or run_folder(spark, "finish_events")
    fin = L.finish_events(db, AS_OF)
    rel = L.release_tables_on_event_end(db.replace(**fin.tables), fin.result)
    persist(spark, out, _stamped(db, {**fin.tables, **rel.tables}, AS_OF))
    return write_and_read(spark, fin.result, out, "finished_events")


def release_tables_on_event_end(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Tables freed because their event finished in the sweep; writes the tables."""
    db = Tables(spark, folder)
    out = out or run_folder(spark, "release_tables_on_event_end")
    fin = L.finish_events(db, AS_OF)
    rel = L.release_tables_on_event_end(db.replace(**fin.tables), fin.result)
    persist(spark, out, rel.tables)
    return write_and_read(spark, rel.result, out, "released_tables")


def release_expired_reservations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Scheduled sweep: confirmed holds past their deadline complete; writes holds and tables."""
    db = Tables(spark, folder)
    out = out or run_folder(spark, "release_expired_reservations")
    exp = L.release_expired_reservations(db, AS_OF)
    persist(spark, out, _stamped(db, exp.tables, AS_OF))
    return write_and_read(spark, exp.result, out, "completed_reservations")


def _sweep(db: Tables) -> tuple[dict[str, DataFrame], DataFrame]:
    """Sweep result tables (stamped) and the net state changes."""
    tables = L.scheduled_sweep(db, AS_OF)
    changes = None
    for name, df in tables.items():
        part = L.state_changes(db[name], df, name, STATE_COLUMN[name])
        changes = part if changes is None else changes.unionByName(part)
    return _stamped(db, tables, AS_OF), changes


def run_scheduled_sweep(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Finish ended events, free their tables, complete expired holds; stamp and audit.

    Only rows that changed are compared and audited: the change list is
    small, so both versions are restricted to it before the row images are
    built.
    """
    db = Tables(spark, folder)
    out = out or run_folder(spark, "run_scheduled_sweep")
    tables, changes = _sweep(db)
    changes = write_and_read(spark, changes, out, "state_changes")
    persist(spark, out, tables)
    res_ids = changes.filter(F.col("table_name") == "reservations").select(F.col("record_id").alias("id"))
    audit = audit_rows(restrict(db.reservations, res_ids), restrict(tables["reservations"], res_ids),
                       "reservations", AS_OF)
    write_parquet(audit, out, "audit_logs")
    return changes


def audit_changes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Audit rows the sweep produces, added to the audit log (of its audited tables only reservations change)."""
    db = Tables(spark, folder)
    out = out or run_folder(spark, "audit_changes")
    tables, changes = _sweep(db)
    res_ids = changes.filter(F.col("table_name") == "reservations").select(F.col("record_id").alias("id"))
    rows = audit_rows(restrict(db.reservations, res_ids), restrict(tables["reservations"], res_ids),
                      "reservations", AS_OF)
    return write_and_read(spark, rows, out, "audit_logs")


def stamp_updates(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Changed events and reservations of the sweep get updated_at = as_of; writes the stamped tables."""
    db = Tables(spark, folder)
    out = out or run_folder(spark, "stamp_updates")
    tables, changes = _sweep(db)
    changes = write_and_read(spark, changes, out, "state_changes")
    persist(spark, out, {name: df for name, df in tables.items() if name in STAMPED})
    return (changes.filter(F.col("table_name").isin(sorted(STAMPED)))
            .select("table_name", "record_id", F.lit(AS_OF).cast("timestamp_ntz").alias("updated_at")))


def set_event_states(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Admin state changes applied to every matching event; writes events and freed tables."""
    db = Tables(spark, folder)
    out = out or run_folder(spark, "set_event_states")
    res = L.set_event_states(db)
    result = write_and_read(spark, res.result, out, "event_state_changes")
    rel = L.release_tables_of(db, result.filter("releases_tables"))
    persist(spark, out, _stamped(db, {**res.tables, **rel.tables}, AS_OF))
    return result


def cancel_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Event cancellations with their tickets and holds; writes the three tables."""
    db = Tables(spark, folder)
    out = out or run_folder(spark, "cancel_events")
    res = L.cancel_events(db)
    persist(spark, out, _stamped(db, res.tables, AS_OF))
    return write_and_read(spark, res.result, out, "outcomes")


def expire_tickets(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Active tickets of the named events become expired; writes the tickets."""
    db = Tables(spark, folder)
    out = out or run_folder(spark, "expire_tickets")
    res = L.expire_tickets(db, AS_OF)
    persist(spark, out, res.tables)
    return write_and_read(spark, res.result, out, "expired_tickets")


def validate_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Each door scan judged against the stored tables only."""
    return L.validate_entries(Tables(spark, folder))


def check_in(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Door scans in order: first valid scan uses the ticket and occupies the holder's table."""
    db = Tables(spark, folder)
    out = out or run_folder(spark, "check_in")
    res = L.check_in(db)
    persist(spark, out, _stamped(db, res.tables, AS_OF))
    return write_and_read(spark, res.result, out, "outcomes")


def _changed_with_requests(db: Tables, res: L.Outcome, names: list[tuple[str, str]]) -> DataFrame:
    parts = []
    for name, helper in names:
        ch = L.state_changes(db[name], res.tables[name], name, STATE_COLUMN[name])
        req = res.tables[helper].withColumnRenamed("id", "record_id")
        parts.append(ch.join(req, "record_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "record_id", "old_state_id", "new_state_id", "request_id")


def process_check_ins(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Door job: outcomes per scan, new tickets and tables, UPDATE audit rows for tickets."""
    db = Tables(spark, folder)
    out = out or run_folder(spark, "process_check_ins")
    res = L.check_in(db)
    write_parquet(res.result, out, "scan_outcomes")
    changed = write_and_read(spark, _changed_with_requests(
        db, res, [("tickets", "_ticket_requests"), ("dico_tables", "_table_requests")]), out, "changed_rows")
    tables = _stamped(db, res.tables, AS_OF)
    persist(spark, out, tables)
    ids = changed.filter(F.col("table_name") == "tickets").select(F.col("record_id").alias("id"))
    write_parquet(audit_rows(restrict(db.tickets, ids), restrict(tables["tickets"], ids), "tickets", AS_OF),
                  out, "audit_logs")
    return changed


def cancel_reservations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Owners' cancellations in order; writes holds and freed tables."""
    db = Tables(spark, folder)
    out = out or run_folder(spark, "cancel_reservations")
    res = L.cancel_reservations(db)
    persist(spark, out, _stamped(db, res.tables, AS_OF))
    return write_and_read(spark, res.result, out, "outcomes")


def process_cancellations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Owners' cancellations: outcomes, new reservations and tables, UPDATE audit rows."""
    db = Tables(spark, folder)
    out = out or run_folder(spark, "process_cancellations")
    res = L.cancel_reservations(db)
    write_parquet(res.result, out, "request_outcomes")
    changed = write_and_read(spark, _changed_with_requests(
        db, res, [("reservations", "_reservation_requests"), ("dico_tables", "_table_requests")]),
        out, "changed_rows")
    tables = _stamped(db, res.tables, AS_OF)
    persist(spark, out, tables)
    ids = changed.filter(F.col("table_name") == "reservations").select(F.col("record_id").alias("id"))
    write_parquet(audit_rows(restrict(db.reservations, ids), restrict(tables["reservations"], ids),
                             "reservations", AS_OF), out, "audit_logs")
    return changed
