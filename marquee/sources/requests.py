"""Typed tool requests.

``tool_calls`` holds one row per request the agents issued, with the tool
arguments as a JSON object.  Redelivered requests repeat the same row, so
requests are taken once per ``request_id``.  Arguments are parsed with a
typed schema: a field whose JSON value has another type (``"3"`` for an
integer, ``3.5`` for an integer, an object for a number) reads as null,
which is how the checks below tell "a JSON integer" from text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.updates import is_json_text

# Argument schema of each tool, as the agents send them.
TOOL_ARGS = {
    "register_user": "username string, email string, phone_number string",
    "create_event": "name string, description string, start_time string, end_time string",
    "create_table_range": "first long, last long, table_type string, capacity long",
    "create_table_batch": "table_type string, count long, capacity long, price decimal(30,2), event_name string",
    "set_table_price": "event_name string, table_number long, price decimal(30,2)",
    "price_tables_by_type": "table_type string, event_id long, price decimal(30,2)",
    "create_ticket_type": "event_name string, ticket_name string, quantity long, price decimal(30,2)",
    "buy_tickets": "event_name string, ticket_type string, quantity long",
    "reserve_table": "event_name string, table_number long",
    "cancel_reservation": "table_number long, reservation_id long",
    "set_event_state": "event_name string, state string",
    "cancel_event": "event_name string",
    "approve_order": "order_id long",
    "scan_ticket": "ticket_id long",
    "expire_tickets": "event_id long",
    "issue_pairing_code": "code string",
    "redeem_pairing_code": "code string",
}

REQUEST_COLUMNS = ["request_id", "ts", "channel", "telegram_id", "tool"]


def requests_of(tool_calls: DataFrame, tool: str) -> DataFrame:
    """One row per request of ``tool`` with its arguments as typed columns.

    Identical repeats of a request are dropped; the aggregation that does it
    is partial on the map side, so repeats cost little shuffle.
    """
    schema = TOOL_ARGS[tool]
    rows = (tool_calls.filter(F.col("tool") == tool)
            .dropDuplicates(["request_id"])
            .withColumn("a", F.from_json("args", schema)))
    fields = [field.split() for field in schema.split(", ")]
    return rows.select(*REQUEST_COLUMNS, "args", *(
        (F.when(is_json_text(F.col("args"), name), F.col("a")[name]) if kind == "string" else F.col("a")[name]).alias(name)
        for name, kind in fields))

