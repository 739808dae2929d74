"""Which tool an agent calls for a chat message, and with which arguments.

A message seldom says everything: "quiero 2 General" buys tickets for the event
that the chat spoke of before.  So the choice uses what the message says and,
where it is silent, the event and table that the chat's session remembers.  A
tool that changes something is chosen only with every argument it needs;
otherwise the one that shows the missing facts.  Each choice is compared with
the tool call the sender's agent issued next (the first logged call of that
sender within ten minutes after the message), which gives an agreement rate to
judge the rules by.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import contains_any
from marquee.operators.messages import labelled_messages, session_scan
from marquee.operators.scan import carry_state, epoch_seconds, time_bucket
from marquee.sources.updates import text_messages

MATCH_WINDOW_SECONDS = 600

CANCEL = r"\b(?:cancel|anul)"
ORDER_NUMBER = r"(?:orden|pedido)\s*#?\s*([0-9]+)"
NAMED_EVENT = r"(?iU)(?:\bpara|\bempieza|\bevento|[0-9] en)\s+(?![0-9]+ personas)(.+?)[?!.\s]*$"
MOVED_EVENT = r"(?iU)\bpasa\s+(.+?)\s+a\s+\w+[?!.\s]*$"
WANTED_TICKETS = r"(?iU)\bquiero\s+([0-9]+)\s+(?:(?:ticket|boleta|entrada)s?\s+)?(.+?)(?:\s+para\s.*)?[?!.\s]*$"
NEW_TICKETS = r"(?iU)([0-9]+)\s+(?:ticket|boleta|entrada)s?\s+(.+?)\s+a\s+\$?([0-9]+)"
NEW_TABLES = r"(?iU)\bcrea\w*\s+(?:lote de\s+)?([0-9]+)\s+mesas\s+(\w+)(?:\s+para\s+([0-9]+))?"
TABLE_PRICE = r"(?iU)(?:\bvale|\bprecio mesa [0-9]+)\s+\$?([0-9]+)"
EVENT_TIMES = r"(?iU)\bel\s+([0-9]+/[0-9]+/[0-9]+)\s+de\s+([0-9]+\s+[ap]m)\s+a\s+([0-9]+\s+[ap]m)"
PERSON = r"(?iU)\b(?:soy|me llamo)\s+([^,]+)"
EMAIL = r"([A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,})"
PHONE = r"(?iU)\b(?:cel\w*|tel\w*)\s+([+(]*[0-9][0-9 ()-]*[0-9])"

# Words that name an event's new state.
EVENT_STATE_WORDS = [("finished", r"finaliz|termin|cerrar"), ("published", r"public"), ("ongoing", r"en curso|en_curso")]


def _part(text: str, pattern: str, group: int = 1) -> Column:
    return F.nullif(F.btrim(F.regexp_extract(text, pattern, group)), F.lit(""))


def with_mentions(labelled: DataFrame) -> DataFrame:
    """Completes the event a message names, and keeps what it says itself beside what the session will remember."""
    named = F.coalesce("event_name", _part("text", MOVED_EVENT), _part("text", NAMED_EVENT))
    return labelled.withColumn("event_name", named).withColumn("own_event", named).withColumn("own_table", F.col("selected_table"))


def _choice(rules: list[tuple[str, Column, dict[str, Column]]]) -> Column:
    """Tool and arguments (JSON) of the first rule that holds."""
    def call(tool: str, args: dict[str, Column]) -> Column:
        given = F.to_json(F.struct(*(value.alias(name) for name, value in args.items()))) if args else F.lit("{}")
        return F.struct(F.lit(tool).alias("tool"), given.alias("args"))

    return reduce(lambda rest, rule: F.when(rule[1], call(rule[0], rule[2])).otherwise(rest), reversed(rules), F.lit(None))


def _admin_rules() -> list[tuple[str, Column, dict[str, Column]]]:
    norm, event, own = F.col("norm"), F.col("event_name"), F.col("own_event")
    order = _part("norm", ORDER_NUMBER).try_cast("long")
    state = reduce(lambda rest, s: F.when(norm.rlike(s[1]), s[0]).otherwise(rest), reversed(EVENT_STATE_WORDS), F.lit(None))
    tables, tickets, price = _part("text", NEW_TABLES), _part("text", NEW_TICKETS), _part("text", TABLE_PRICE)
    start, end = (F.try_to_timestamp(F.upper(F.concat_ws(" ", _part("text", EVENT_TIMES), _part("text", EVENT_TIMES, n))), F.lit("d/M/yyyy h a"))
                  for n in (2, 3))
    end = F.when(end <= start, end + F.expr("INTERVAL 1 DAY")).otherwise(end)
    stamp = "yyyy-MM-dd HH:mm:ss"
    return [
        ("approve_order", norm.rlike("apr[ou]") & order.isNotNull(), {"order_id": order}),
        ("list_pending_orders", norm.rlike("[oó]rdenes|pedidos|pendiente|apr[ou]"), {}),
        ("create_table_batch", tables.isNotNull(), {
            "table_type": F.lower(_part("text", NEW_TABLES, 2)), "count": tables.try_cast("long"),
            "capacity": _part("text", NEW_TABLES, 3).try_cast("long")}),
        ("create_event", norm.rlike(r"\bcrea") & own.isNotNull(), {
            "name": own, "start_time": F.date_format(start, stamp), "end_time": F.date_format(end, stamp)}),
        ("cancel_event", norm.rlike(CANCEL) & event.isNotNull(), {"event_name": event}),
        ("create_ticket_type", tickets.isNotNull() & event.isNotNull(), {
            "event_name": event, "ticket_name": _part("text", NEW_TICKETS, 2), "quantity": tickets.try_cast("long"),
            "price": _part("text", NEW_TICKETS, 3).try_cast("double")}),
        ("set_table_price", F.col("own_table").isNotNull() & price.isNotNull() & event.isNotNull(), {
            "event_name": event, "table_number": F.col("own_table"), "price": price.try_cast("double")}),
        ("set_event_state", state.isNotNull() & event.isNotNull(), {"event_name": event, "state": state}),
        ("list_all_events", F.lit(True), {}),
    ]


def _customer_rules() -> list[tuple[str, Column, dict[str, Column]]]:
    norm, event, table = F.col("norm"), F.col("event_name"), F.col("own_table")
    wanted = F.coalesce(_part("text", WANTED_TICKETS).try_cast("int"), F.col("quantity"))
    kind = F.coalesce(_part("text", WANTED_TICKETS, 2), F.col("ticket_type"))
    person, email, known_event = _part("text", PERSON), _part("text", EMAIL), {"event_name": event}
    remembered = F.coalesce(table, F.col("selected_table"))
    about_tickets = (F.col("queue") == "ticket_agent") | _part("text", WANTED_TICKETS).isNotNull()
    about_tables = F.col("queue") == "reservation_agent"
    return [
        ("register_user", person.isNotNull() | email.isNotNull(), {
            "username": person, "email": email, "phone_number": _part("text", PHONE)}),
        ("cancel_reservation", norm.rlike(CANCEL) & remembered.isNotNull(), {"table_number": remembered}),
        ("reserve_table", table.isNotNull() & event.isNotNull(), {"event_name": event, "table_number": table}),
        ("buy_tickets", about_tickets & event.isNotNull() & kind.isNotNull() & wanted.isNotNull(), {
            "event_name": event, "ticket_type": kind, "quantity": wanted}),
        ("list_tickets", about_tickets & event.isNotNull(), known_event),
        ("list_tables", about_tables & event.isNotNull(), known_event),
        ("payment_methods", norm.rlike("pagar|m[eé]todo|nequi|daviplata|bancolombia|cuenta"), {}),
        ("my_orders", contains_any(norm, ["pago", "pedido", "orden", "comprobante", "transferencia"]), {}),
        ("event_details", F.col("own_event").isNotNull(), known_event),
        ("list_events", ~norm.rlike("^(?:muchas )?gracias"), {}),
    ]


def choose_tools(states: DataFrame) -> DataFrame:
    """Adds ``tool`` and ``args`` (JSON); both are null where no tool is called for.

    ``states`` are the messages of :func:`with_mentions` after the session scan.
    """
    call = F.when(F.col("queue") == "admin_agent", _choice(_admin_rules())).otherwise(_choice(_customer_rules()))
    return states.withColumn("call", call).withColumn("tool", F.col("call.tool")).withColumn("args", F.col("call.args")).drop("call")


def next_tool_call(messages: DataFrame, tool_calls: DataFrame) -> DataFrame:
    """For each message, the sender's first tool call at or after it (within the window).

    An as-of join run backwards: calls and messages of one sender in
    descending time order, each message carrying the last call seen --
    the next one forward in time.  The scan is bucketed by hour.
    """
    calls = tool_calls.dropDuplicates(["request_id"]).select(
        F.col("telegram_id").alias("sender_id"), epoch_seconds(F.col("ts")).alias("_t"),
        F.lit(0).alias("_kind"), F.col("request_id").alias("_tie"),
        F.struct(F.col("tool").alias("observed_tool"), F.col("request_id").alias("observed_request_id"),
                 epoch_seconds(F.col("ts")).alias("observed_t")).alias("cand"),
        F.lit(None).cast("string").alias("channel"), F.lit(None).cast("long").alias("update_id"))
    msgs = messages.select("sender_id", F.col("date").alias("_t"), F.lit(1).alias("_kind"),
                           F.col("update_id").alias("_tie"),
                           F.lit(None).cast("struct<observed_tool:string,observed_request_id:bigint,observed_t:bigint>")
                           .alias("cand"), "channel", "update_id")
    both = (calls.unionByName(msgs).filter(F.col("sender_id").isNotNull() & F.col("_t").isNotNull())
            .withColumn("_neg", -F.col("_t")).withColumn("_negtie", -F.col("_tie"))
            .withColumn("_b", time_bucket(["sender_id"], F.col("_neg"))).withColumn("_no", F.lit(False)))
    scanned = carry_state(both, ["sender_id"], ["_neg", "_kind", "_negtie"], sticky=["cand"], resettable=[],
                          hard="_no", soft="_no")
    near = F.col("cand.observed_t") - F.col("_t") <= MATCH_WINDOW_SECONDS
    return (scanned.filter(F.col("_kind") == 1)
            .select("channel", "update_id",
                    F.when(near, F.col("cand.observed_tool")).alias("observed_tool"),
                    F.when(near, F.col("cand.observed_request_id")).alias("observed_request_id")))


def agent_tool_selection(hits: DataFrame, tool_calls: DataFrame) -> DataFrame:
    """Chosen tool and arguments per chat message, next to the tool call that followed it."""
    labelled = choose_tools(session_scan(with_mentions(labelled_messages(text_messages(hits)))))
    observed = next_tool_call(labelled, tool_calls)
    return (labelled.join(observed, ["channel", "update_id"], "left")
            .select("channel", "update_id", "chat_id", "queue", "tool", "args", "observed_tool",
                    "observed_request_id",
                    F.when(F.col("observed_tool").isNotNull(), F.col("observed_tool") == F.col("tool"))
                    .alias("agrees")))
