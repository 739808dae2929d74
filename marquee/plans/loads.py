"""Registration and admin catalogue jobs: outcomes plus the grown or merged tables."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from marquee.operators import loads as L
from marquee.plans.lifecycle import persist
from marquee.session import run_folder
from marquee.sources.tables import Tables
from marquee.sources.writers import write_and_read, write_parquet


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids for new users, continuing after the highest, in request order."""
    return L.assign_ids(Tables(spark, folder))


def upsert_users(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Registrations merged per chat id; writes the users table."""
    out = out or run_folder(spark, "upsert_users")
    outcome, users = L.upsert_users(Tables(spark, folder))
    outcome = write_and_read(spark, outcome, out, "registrations")
    persist(spark, out, {"users": users})
    return outcome


def create_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Events from admin requests, with timestamp and range checks; writes the events table."""
    out = out or run_folder(spark, "create_events")
    outcome, events = L.create_events(Tables(spark, folder))
    outcome = write_and_read(spark, outcome, out, "outcomes")
    persist(spark, out, {"venue_events": events})
    return outcome


def create_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Table ranges from admin requests; writes the grown tables table."""
    out = out or run_folder(spark, "create_tables")
    outcome, tables = L.create_tables(Tables(spark, folder))
    outcome = write_and_read(spark, outcome, out, "outcomes")
    persist(spark, out, {"dico_tables": tables})
    return outcome


def create_table_batches(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Numbered table batches by type name, optionally priced; writes tables, prices and types."""
    out = out or run_folder(spark, "create_table_batches")
    outcome, tables = L.create_table_batches(Tables(spark, folder))
    outcome = write_and_read(spark, outcome, out, "outcomes")
    persist(spark, out, tables)
    return outcome


def upsert_table_prices(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per (table, event) the latest accepted price; writes the merged price table."""
    out = out or run_folder(spark, "upsert_table_prices")
    pairs, outcomes, prices = L.upsert_table_prices(Tables(spark, folder))
    write_parquet(outcomes, out, "request_outcomes")
    pairs = write_and_read(spark, pairs, out, "priced_pairs")
    persist(spark, out, {"table_prices": prices})
    return pairs


def price_tables_by_type(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One price for every table of a type for an event; writes the merged price table."""
    out = out or run_folder(spark, "price_tables_by_type")
    pairs, prices = L.price_tables_by_type(Tables(spark, folder))
    pairs = write_and_read(spark, pairs, out, "priced_pairs")
    persist(spark, out, {"table_prices": prices})
    return pairs


def create_ticket_types(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ticket tiers added to named events; writes the grown tier table."""
    out = out or run_folder(spark, "create_ticket_types")
    outcome, tiers = L.create_ticket_types(Tables(spark, folder))
    outcome = write_and_read(spark, outcome, out, "outcomes")
    persist(spark, out, {"type_tickets": tiers})
    return outcome
