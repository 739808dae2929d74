"""Declared schemas of the source tables and the code lists.

Every table is read with these names and types; nothing is inferred.  The
``nullable`` flag says which columns may be empty: a null anywhere else sends
the row to quarantine when tables are loaded.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
DOUBLE = T.DoubleType()


def _schema(*cols: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in cols])


TABLES: dict[str, T.StructType] = {
    "users": _schema(
        ("id", LONG, False), ("username", STR, False), ("type_user_id", LONG, False),
        ("email", STR, False), ("phone_number", STR, False), ("telegram_id", LONG, True),
        ("created_at", TS, False), ("updated_at", TS, False)),
    "venue_events": _schema(
        ("id", LONG, False), ("name", STR, False), ("description", STR, True),
        ("start_time", TS, False), ("end_time", TS, False), ("event_state_id", LONG, True),
        ("created_at", TS, False), ("updated_at", TS, False)),
    "dico_tables": _schema(
        ("id", LONG, False), ("number", INT, False), ("table_type_id", LONG, False),
        ("capacity", INT, False), ("table_state_id", LONG, False)),
    "type_tickets": _schema(
        ("id", LONG, False), ("name", STR, True), ("event_id", LONG, True),
        ("available_quantity", INT, False), ("max_override", INT, True), ("price", MONEY, False)),
    "table_prices": _schema(
        ("id", LONG, False), ("table_id", LONG, False), ("event_id", LONG, False),
        ("price", MONEY, False)),
    "venue_orders": _schema(
        ("id", LONG, False), ("user_id", LONG, False), ("ordered_at", TS, False),
        ("total", MONEY, False), ("status", STR, True), ("admin_msg_id", LONG, True),
        ("created_at", TS, False), ("updated_at", TS, False)),
    "reservations": _schema(
        ("id", LONG, False), ("reservation_state_id", LONG, False), ("user_id", LONG, False),
        ("reserved_at", TS, False), ("table_id", LONG, False), ("event_id", LONG, True),
        ("expires_at", TS, True), ("created_at", TS, False), ("updated_at", TS, False)),
    "tickets": _schema(
        ("id", LONG, False), ("user_id", LONG, False), ("type_ticket_id", LONG, False),
        ("ticket_state_id", LONG, False), ("created_at", TS, False), ("updated_at", TS, False)),
    "order_details": _schema(
        ("id", LONG, False), ("order_id", LONG, False), ("ticket_id", LONG, True),
        ("reservation_id", LONG, True), ("quantity", INT, False), ("unit_price", MONEY, False),
        ("discount", MONEY, False), ("type_ticket_id", LONG, True), ("table_id", LONG, True)),
    "payments": _schema(
        ("id", LONG, False), ("payment_method_id", LONG, False), ("amount", MONEY, False),
        ("order_id", LONG, False), ("created_at", TS, False), ("status", STR, True),
        ("voucher_url", STR, True), ("reference_number", STR, True)),
    "webhook_hits": _schema(
        ("hit_id", LONG, False), ("channel", STR, False), ("received_at", TS, False),
        ("host", STR, False), ("status_code", INT, False), ("duration_ms", DOUBLE, False),
        ("body", STR, False)),
    "tool_calls": _schema(
        ("request_id", LONG, False), ("ts", TS, False), ("channel", STR, False),
        ("telegram_id", LONG, False), ("tool", STR, False), ("args", STR, False)),
    "audit_logs": _schema(
        ("id", LONG, False), ("table_name", STR, False), ("record_id", LONG, False), ("action", STR, False),
        ("old_data", STR, True), ("new_data", STR, True), ("user_id", LONG, True), ("performed_at", TS, False)),
    "service_logs": _schema(("line_id", LONG, False), ("host", STR, False), ("line", STR, False)),
    "agent_steps": _schema(
        ("step_id", LONG, False), ("channel", STR, False), ("chat_id", LONG, False), ("update_id", LONG, False),
        ("ts", TS, False), ("kind", STR, False), ("text", STR, True), ("tool", STR, True), ("args", STR, True)),
}

# Tables written by the jobs themselves.
AUDIT_LOG = _schema(
    ("table_name", STR, False), ("record_id", LONG, False), ("action", STR, False),
    ("old_data", STR, True), ("new_data", STR, True), ("user_id", LONG, True),
    ("performed_at", TS, False))

PAIRING_CODES = _schema(
    ("id", LONG, False), ("code", STR, False), ("telegram_id", LONG, False),
    ("expires_at", TS, False), ("created_at", TS, True))

ADMIN_ACTIONS_LOG = _schema(
    ("id", LONG, False), ("admin_id", LONG, False), ("action", STR, False),
    ("payload", STR, True), ("ip_address", STR, True), ("user_agent", STR, True),
    ("created_at", TS, True))

ADMIN_PAYMENT_MSGS = _schema(
    ("order_id", LONG, False), ("admin_telegram_id", LONG, False),
    ("message_id", STR, False), ("created_at", TS, False))

# Code lists, ids counted from 1, in the order the service seeds them.
USER_TYPES = ["admin", "customer"]
EVENT_STATES = ["draft", "published", "ongoing", "finished", "cancelled"]
RESERVATION_STATES = ["pending", "confirmed", "cancelled", "completed"]
TABLE_STATES = ["available", "reserved", "occupied", "maintenance"]
TABLE_TYPES = ["standard", "vip", "private"]
TICKET_STATES = ["active", "used", "cancelled", "expired", "pending"]
PAYMENT_METHODS = ["nequi", "daviplata", "bancolombia"]

CODE_LISTS = {
    "type_users": USER_TYPES,
    "event_states": EVENT_STATES,
    "reservation_states": RESERVATION_STATES,
    "table_states": TABLE_STATES,
    "table_types": TABLE_TYPES,
    "ticket_states": TICKET_STATES,
    "payment_methods": PAYMENT_METHODS,
}

# Frequently used code values.
ADMIN, CUSTOMER = 1, 2
EV_DRAFT, EV_PUBLISHED, EV_ONGOING, EV_FINISHED, EV_CANCELLED = 1, 2, 3, 4, 5
RES_PENDING, RES_CONFIRMED, RES_CANCELLED, RES_COMPLETED = 1, 2, 3, 4
TBL_AVAILABLE, TBL_RESERVED, TBL_OCCUPIED, TBL_MAINTENANCE = 1, 2, 3, 4
TK_ACTIVE, TK_USED, TK_CANCELLED, TK_EXPIRED, TK_PENDING = 1, 2, 3, 4, 5


def required_columns(table: str) -> list[str]:
    return [f.name for f in TABLES[table].fields if not f.nullable]
