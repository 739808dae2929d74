"""Parsed chat updates from the webhook log.

Each ``webhook_hits`` row is one HTTP delivery to the customer or the admin
bot; its body is the raw update JSON.  ``parse_updates`` reads the body with
a typed schema (a body that is not an object with an integer ``update_id``
is *invalid*) and labels the update kind the way the bots dispatch it:

* ``command``  -- message text starting with ``/``
* ``text``     -- any other message text
* ``photo``    -- a non-empty photo list, customer channel only
* ``reaction`` -- ``message_reaction``, admin channel only
* ``callback`` -- ``callback_query``, admin channel only
* ``ignored``  -- edits, stickers, voice notes, kinds on the wrong channel
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_USER = "struct<id: long>"
UPDATE_SCHEMA = (
    "update_id long, "
    f"message struct<message_id: long, date: long, chat: {_USER}, `from`: {_USER}, text: string, "
    "photo: array<struct<file_id: string>>>, "
    f"edited_message struct<message_id: long, date: long, chat: {_USER}, `from`: {_USER}>, "
    f"message_reaction struct<message_id: long, date: long, chat: {_USER}, user: {_USER}, "
    "new_reaction: array<struct<type: string, emoji: string>>>, "
    f"callback_query struct<id: string, `from`: {_USER}, data: string>"
)

PARSED_COLUMNS = ["hit_id", "channel", "received_at", "update_id", "kind", "chat_id",
                  "sender_id", "sent_at", "text", "file_id"]


def epoch_to_ntz(col: Column) -> Column:
    """Epoch seconds as a wall-clock UTC timestamp without zone."""
    return F.timestamp_seconds(col).cast("timestamp_ntz")


def is_json_text(document: Column, field: str) -> Column:
    """Whether a field of a JSON document is a string, not a number or an object written like one."""
    value = F.try_variant_get(F.try_parse_json(document), f"$.{field}", "variant")
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def with_update(hits: DataFrame) -> DataFrame:
    """Adds ``u``, the parsed body; null where the whole body is not one JSON document.

    The typed reader alone would stop after the first object and turn numbers
    into text.
    """
    # As the only element of an array, a document with anything after it does not parse.
    alone = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    single = alone.isNotNull() & F.try_variant_get(alone, "$[1]", "variant").isNull()
    u = F.when(single, F.from_json("body", UPDATE_SCHEMA))
    parsed = hits.withColumn("u", u).withColumn("u", F.when(
        F.col("u.message.text").isNull() | is_json_text(F.col("body"), "message.text"), F.col("u")).otherwise(
        F.col("u").withField("message.text", F.lit(None).cast("string"))))
    # A filter on fields of a computed column would parse the body again for each
    # field that it names; it does not go below an explode.
    return parsed.select(*hits.columns, F.explode(F.array("u")).alias("u"))


def parse_updates(hits: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per delivery with its kind and the fields the jobs use (plus ``keep`` columns)."""
    u = F.col("u")
    msg, rea, cb = u["message"], u["message_reaction"], u["callback_query"]
    text = msg["text"]
    photo = msg["photo"]
    customer = F.col("channel") == "customer"
    admin = F.col("channel") == "admin"
    valid = F.coalesce(u["update_id"].isNotNull(), F.lit(False))
    kind = (F.when(~valid, "invalid")
            .when(text.startswith("/"), "command")
            .when(text.isNotNull(), "text")
            .when(customer & (F.size(photo) > 0), "photo")
            .when(admin & rea.isNotNull(), "reaction")
            .when(admin & cb.isNotNull(), "callback")
            .otherwise("ignored"))
    def parsed(col):
        # An invalid body yields no fields at all.
        return F.when(valid, col)
    return (with_update(hits)
            .select(
                "hit_id", "channel", "received_at",
                u["update_id"].alias("update_id"),
                kind.alias("kind"),
                parsed(F.coalesce(msg["chat"]["id"], rea["chat"]["id"], cb["from"]["id"])).alias("chat_id"),
                parsed(F.coalesce(msg["from"]["id"], rea["user"]["id"], cb["from"]["id"])).alias("sender_id"),
                parsed(epoch_to_ntz(F.coalesce(msg["date"], rea["date"]))).alias("sent_at"),
                parsed(text).alias("text"),
                parsed(F.try_element_at(photo, F.lit(-1))["file_id"]).alias("file_id"),
                "u", *keep))


def first_copy(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the earliest received copy per key (ties: lowest hit_id).

    ``min_by`` over a struct is a hash aggregate with a map-side partial
    step, so a hot key is pre-reduced before the shuffle.
    """
    cols = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(*keys)
            .agg(F.min_by(packed, F.struct("received_at", "hit_id")).alias("_r"))
            .select(*keys, "_r.*"))


def text_messages(hits: DataFrame) -> DataFrame:
    """Chat messages: string text not starting with '/', one per (channel, update_id).

    Columns: channel, update_id, hit_id, received_at, chat_id, sender_id,
    sent_at, date, text.
    """
    parsed = parse_updates(hits).filter(F.col("kind") == "text")
    parsed = parsed.select("channel", "update_id", "hit_id", "received_at", "chat_id",
                           "sender_id", "sent_at", F.col("u")["message"]["date"].alias("date"), "text")
    return first_copy(parsed, ["channel", "update_id"])


def photo_receipts(hits: DataFrame) -> DataFrame:
    """Customer photo updates, one per update_id (earliest copy)."""
    # Most deliveries are text and need no parsing; JSON may also spell a name with escapes.
    named = F.col("body").contains("photo") | F.col("body").contains("\\u00")
    parsed = parse_updates(hits.filter((F.col("channel") == "customer") & named)).filter(F.col("kind") == "photo")
    parsed = parsed.select("update_id", "hit_id", "received_at", "sender_id", "sent_at", "file_id")
    return first_copy(parsed, ["update_id"])


def photo_hits(hits: DataFrame) -> DataFrame:
    """Every customer delivery carrying a non-empty photo list, repeats included."""
    u = F.col("u")
    photo = u["message"]["photo"]
    return (with_update(hits)
            .filter((F.col("channel") == "customer") & (F.size(photo) > 0))
            .select("hit_id", "received_at",
                    F.try_element_at(photo, F.lit(-1))["file_id"].alias("reference")))


def reactions(hits: DataFrame) -> DataFrame:
    """Admin-channel reaction updates, one per update_id (earliest copy)."""
    u = F.col("u")
    rea = u["message_reaction"]
    rows = (with_update(hits)
            .filter((F.col("channel") == "admin") & rea.isNotNull() & u["update_id"].isNotNull())
            .select(u["update_id"].alias("update_id"), "hit_id", "received_at",
                    rea["message_id"].alias("message_id"),
                    rea["user"]["id"].alias("reactor_id"),
                    rea["date"].alias("date"),
                    rea["new_reaction"].alias("new_reaction")))
    return first_copy(rows, ["update_id"])


def thread_order(*extra: str) -> Window:
    """Message order within a chat thread: message date, then update id."""
    return Window.partitionBy("channel", "chat_id").orderBy("date", "update_id", *extra)
