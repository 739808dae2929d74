"""Applying a set of row changes to a table, and recording them.

Jobs compute *changes* -- new values of some columns keyed by ``id`` -- and
derive the new version of the table from them.  The change set is
usually far smaller than the table; it is checkpointed once, and broadcast
when a size check allows so the table streams past it without a shuffle;
beyond the bound a regular shuffle join takes over.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.sizing import broadcast_if_small, materialize


def apply_changes(table: DataFrame, changes: DataFrame, cols: list[str], key: str = "id") -> DataFrame:
    """``table`` with ``cols`` replaced from ``changes`` (one row per key) where a change exists."""
    # The change set is computed once (it may come from joins over large
    # tables), then sized; small sets are broadcast so the table is not
    # shuffled at all.
    renamed = materialize(changes.select(F.col(key), *[F.col(c).alias("_new_" + c) for c in cols],
                                         F.lit(True).alias("_changed")))
    _, renamed = broadcast_if_small(renamed)
    joined = table.join(renamed, key, "left")
    out = [F.when(F.col("_changed"), F.col("_new_" + c)).otherwise(F.col(c)).alias(c)
           if c in cols else F.col(c) for c in table.columns]
    return joined.select(*out)


def changed_rows(before: DataFrame, after: DataFrame, key: str = "id",
                 ignore: tuple[str, ...] = ("updated_at",)) -> DataFrame:
    """Keys whose row differs between ``before`` and ``after`` (null-safe), or exists on one side."""
    cols = [c for c in before.columns if c != key and c not in ignore]
    b = before.select(key, F.struct(*cols).alias("_b"))
    a = after.select(key, F.struct(*cols).alias("_a"))
    j = b.join(a, key, "full_outer")
    return j.filter(~F.col("_b").eqNullSafe(F.col("_a"))).select(key)


def stamp(table: DataFrame, changed_keys: DataFrame, as_of: dt.datetime, key: str = "id") -> DataFrame:
    """Set ``updated_at`` to ``as_of`` on the rows named by ``changed_keys``."""
    marks = changed_keys.select(key).distinct().withColumn("updated_at", F.lit(as_of).cast("timestamp_ntz"))
    return apply_changes(table, marks, ["updated_at"], key)


def _json_row(cols: list[str], prefix: str) -> Column:
    return F.to_json(F.struct(*[F.col(prefix + c).alias(c) for c in cols]), {"ignoreNullFields": "false"})


def audit_rows(before: DataFrame, after: DataFrame, table_name: str, as_of: dt.datetime,
               key: str = "id") -> DataFrame:
    """One audit row per inserted, deleted or changed row: net change, JSON row images.

    Only rows that differ reach the JSON rendering: the two versions are
    joined on the key and compared column by column first.
    """
    cols = before.columns
    b = before.select(*[F.col(c).alias("b_" + c) for c in cols], F.col(key).alias("_k"))
    a = after.select(*[F.col(c).alias("a_" + c) for c in cols], F.col(key).alias("_k"))
    j = b.join(a, "_k", "full_outer")
    bs = F.struct(*[F.col("b_" + c) for c in cols])
    as_ = F.struct(*[F.col("a_" + c) for c in cols])
    diff = j.filter(~bs.eqNullSafe(as_))
    action = (F.when(F.col("b_" + key).isNull(), "INSERT")
              .when(F.col("a_" + key).isNull(), "DELETE").otherwise("UPDATE"))
    return diff.select(
        F.lit(table_name).alias("table_name"), F.col("_k").alias("record_id"), action.alias("action"),
        F.when(F.col("b_" + key).isNotNull(), _json_row(cols, "b_")).alias("old_data"),
        F.when(F.col("a_" + key).isNotNull(), _json_row(cols, "a_")).alias("new_data"),
        F.lit(None).cast("long").alias("user_id"),
        F.lit(as_of).cast("timestamp_ntz").alias("performed_at"))


def insert_audit_rows(new_rows: DataFrame, table_name: str, as_of: dt.datetime, key: str = "id") -> DataFrame:
    """Audit rows for rows known to be new (no comparison needed)."""
    cols = new_rows.columns
    return new_rows.select(
        F.lit(table_name).alias("table_name"), F.col(key).alias("record_id"), F.lit("INSERT").alias("action"),
        F.lit(None).cast("string").alias("old_data"),
        F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}).alias("new_data"),
        F.lit(None).cast("long").alias("user_id"),
        F.lit(as_of).cast("timestamp_ntz").alias("performed_at"))


def restrict(df: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``df`` whose key is in ``keys`` (semi join; keys broadcast when small)."""
    _, k = broadcast_if_small(materialize(keys.select(key).distinct()))
    return df.join(k, key, "left_semi")
