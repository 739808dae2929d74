"""Contacts that an agent registered although the customer never wrote them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.sizing import materialize
from marquee.sources.documents import whole_json

CHAT = ["channel", "chat_id"]
KEY = 10  # characters that texts and values meet by
PHONE_DIGITS = 10


def _text_field(document: Column, field: str) -> Column:
    """A field of a variant if it is a string that is not empty."""
    value = F.try_variant_get(document, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.nullif(F.try_variant_get(document, f"$.{field}", "string"), F.lit("")))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def first_written(values: DataFrame, texts: DataFrame) -> DataFrame:
    """``(channel, chat_id, value, written_at)``: the first of a chat's texts that contains a value.

    ``values`` has channel, chat_id and value; ``texts`` channel, chat_id, step_id
    and text.  Values that no text contains are left out.  A text is cut into all
    pieces as long as a value's first characters, so the two meet by equality
    and a busy chat's texts are never tried against all of its values.
    """
    values = values.distinct().withColumn("key", F.left("value", F.lit(KEY)))
    lengths = [r[0] for r in values.select(F.length("key")).distinct().collect()]  # at most KEY numbers
    if not lengths:
        return values.select(*CHAT, "value", F.lit(None).cast("long").alias("written_at"))
    # A match of no width at every character, so pieces overlap and a long text takes one pass.
    pieces = [F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in lengths]
    keyed = texts.select(*CHAT, "step_id", F.explode(F.array_distinct(F.flatten(F.array(*pieces)))).alias("key"))
    met = keyed.join(values, [*CHAT, "key"]).select("step_id", "value")
    return (texts.join(met, "step_id").filter(F.contains("text", "value"))
            .groupBy(*CHAT, "value").agg(F.min("step_id").alias("written_at")))


def invented_contacts(steps: DataFrame) -> DataFrame:
    """Registrations with an e-mail address or phone number that no earlier text of the chat contains.

    Case does not matter in addresses.  Of phone numbers only the digits count,
    the last ten if there are more.
    """
    args = whole_json(F.col("args"))
    calls = materialize(
        steps.filter("kind = 'call' AND tool = 'register_user'")
        .select("step_id", "update_id", *CHAT, _text_field(args, "email").alias("email"), _text_field(args, "phone_number").alias("phone_number"))
        .withColumn("address", F.lower("email"))
        .withColumn("number", F.nullif(F.right(_digits(F.col("phone_number")), F.lit(PHONE_DIGITS)), F.lit(""))))
    texts = steps.filter("kind = 'message' AND text IS NOT NULL").join(calls.select(*CHAT).distinct(), CHAT, "left_semi")
    # Only a text with an @ can contain an address with one; few have it.
    written = F.lower("text")
    at = F.contains(F.col("address"), F.lit("@"))
    addresses = first_written(calls.filter(at).select(*CHAT, F.col("address").alias("value")),
                              texts.filter(F.contains("text", F.lit("@"))).select(*CHAT, "step_id", written.alias("text")))
    others = first_written(calls.filter(~at).select(*CHAT, F.col("address").alias("value")),
                           texts.select(*CHAT, "step_id", written.alias("text")))
    numbers = first_written(calls.filter("number IS NOT NULL").select(*CHAT, F.col("number").alias("value")),
                            texts.select(*CHAT, "step_id", _digits(F.col("text")).alias("text")))
    found = (calls.join(addresses.unionByName(others).toDF(*CHAT, "address", "address_at"), [*CHAT, "address"], "left")
             .join(numbers.toDF(*CHAT, "number", "number_at"), [*CHAT, "number"], "left"))

    def invented(value: str, key: str, written_at: str) -> Column:
        known = F.coalesce(F.col(written_at) < F.col("step_id"), F.lit(False))
        return F.when(F.col(key).isNotNull() & ~known, F.col(value)).alias(value)

    return (found.select("step_id", "update_id", "chat_id", invented("email", "address", "address_at"),
                         invented("phone_number", "number", "number_at"))
            .filter("email IS NOT NULL OR phone_number IS NOT NULL"))
