"""Jobs around an event's guests: door lists, sales forecasts, refunds and registrations to look into."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import attendance, refunds, registrations
from marquee.session import run_folder
from marquee.sources.tables import Tables
from marquee.sources.writers import write_and_read

FORECAST_MOMENT = "2024-07-01 00:00:00"


def guest_lists(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Who is expected at each ongoing event.

    Writes ``guests``, which it returns, and under ``lists`` one folder for each event.
    """
    out = out or run_folder(spark, "guest_lists")
    guests = write_and_read(spark, attendance.guest_lists(Tables(spark, folder)), out, "guests")
    # Rebalancing puts an event's guests into one file, or into several where there are very many.
    guests.hint("rebalance", "event_id").write.partitionBy("event_id").parquet(os.path.join(out, "lists"))
    return guests


def forecast_ticket_sales(spark: SparkSession, folder: str, as_of: str = FORECAST_MOMENT) -> DataFrame:
    """Tickets that each event of the next 30 days will have sold by its start."""
    return attendance.forecast_ticket_sales(Tables(spark, folder), as_of)


def refund_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Money due back to buyers for cancelled tickets, tables and events."""
    return refunds.refunds_due(Tables(spark, folder))


def find_invented_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations with an address or number that the customer never wrote."""
    return registrations.invented_contacts(Tables(spark, folder).agent_steps)
