"""Accounts that belong to one person, found by shared e-mail addresses and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.components import smallest_reachable
from marquee.operators.sizing import broadcast_if_small, materialize

EMAIL = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"


def email_key(email: Column) -> Column:
    """An address without the space around it and in lower case; null unless it is well formed."""
    trimmed = F.btrim(email, F.lit(" \t\r\n"))
    return F.when(trimmed.rlike(EMAIL), F.lower(trimmed))


def phone_key(phone: Column) -> Column:
    """The digits of a phone number; null without any."""
    return F.nullif(F.regexp_replace(phone, "[^0-9]", ""), F.lit(""))


def merged_accounts(users: DataFrame) -> DataFrame:
    """``(user_id, customer_id, accounts)``: the lowest id among a person's accounts, and how many there are.

    Accounts that share an address or a number belong together, and so do those
    linked through others.  Each contact links its accounts to the first one
    with it, so a number that a million accounts share makes a million links,
    not all their pairs.
    """
    contacts = (users.select("id", F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), email_key(F.col("email")).alias("value")),
        F.struct(F.lit("phone").alias("kind"), phone_key(F.col("phone_number")).alias("value")))).alias("c"))
        .select("id", "c.*").filter("value IS NOT NULL"))
    shared = (contacts.groupBy("kind", "value").agg(F.min("id").alias("b"), F.max("id").alias("last"))
              .filter("b != last").drop("last"))
    links = contacts.join(shared, ["kind", "value"]).select(F.col("id").alias("a"), "b").filter("a != b")
    people = smallest_reachable(links).select("id", F.col("component").alias("customer_id"))
    accounts = materialize(users.select("id").join(people, "id", "left")
                           .select(F.col("id").alias("user_id"), F.coalesce("customer_id", "id").alias("customer_id")))
    sizes = accounts.groupBy("customer_id").agg(F.count("*").alias("accounts"))
    return accounts.join(sizes, "customer_id").select("user_id", "customer_id", "accounts")


def move_to_customer(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """``rows`` with ``user_id`` replaced by the account kept for that person; unknown users stay."""
    _, moved = broadcast_if_small(accounts.filter("user_id != customer_id").select("user_id", "customer_id").distinct())
    return (rows.join(moved, "user_id", "left").withColumn("user_id", F.coalesce("customer_id", "user_id"))
            .select(*rows.columns))
