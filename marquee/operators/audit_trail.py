"""What the audit trail tells: tables as they once stood, and where trail and tables disagree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.operators.scan import needs_split, previous_values
from marquee.operators.sizing import materialize
from marquee.sources.documents import is_json_object

#: Stored table of each name that the trail uses.
LOGGED_TABLES = {"orders": "venue_orders", "reservations": "reservations", "payments": "payments"}
_ORDER = "struct(performed_at, id)"


def usable_rows(trail: DataFrame) -> DataFrame:
    """Adds ``usable``: false where an insert or update does not say what the row became."""
    return trail.withColumn("usable", ~F.col("action").isin("INSERT", "UPDATE") | is_json_object(F.col("new_data")))


def records_as_of(trail: DataFrame, moment: str) -> DataFrame:
    """``(table_name, record_id, changed_at, data)`` of every record that existed at ``moment``.

    The last usable row up to then decides; where rows share a time, the one with the
    higher id.  ``trail`` has the column ``usable``.
    """
    last = F.max_by(F.struct("action", F.col("performed_at").alias("changed_at"), F.col("new_data").alias("data")), F.expr(_ORDER))
    return (trail.filter(F.col("performed_at") <= F.lit(moment).cast("timestamp_ntz")).filter("usable")
            .groupBy("table_name", "record_id").agg(last.alias("last"))
            .filter("last.action != 'DELETE'").select("table_name", "record_id", "last.changed_at", "last.data"))


def typed_records(records: DataFrame, logged: str) -> DataFrame:
    """The records of one logged table as rows of the stored table."""
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in schemas.TABLES[LOGGED_TABLES[logged]]])
    return records.filter(F.col("table_name") == logged).select(F.from_json("data", schema).alias("row")).select("row.*")


def _comparable(schema: T.StructType) -> T.StructType:
    """The schema with one type for all numbers, so that 5, 5.0 and 5.00 are the same value."""
    number = T.DecimalType(38, 10)
    return T.StructType([T.StructField(f.name, number if isinstance(f.dataType, T.NumericType) else f.dataType) for f in schema])


def _digest(row: Column | None, schema: T.StructType) -> Column:
    """Digest of a row's values; missing fields and nulls are the same.  ``row`` None takes the columns themselves."""
    values = [(F.col(f.name) if row is None else row[f.name]).cast(f.dataType).alias(f.name) for f in schema]
    return F.md5(F.to_json(F.struct(*values)))


def _image_digest(image: str) -> Column:
    """Digest of a logged image, read with the columns of its table."""
    found = F.lit(None).cast("string")
    for logged, stored in LOGGED_TABLES.items():
        schema = _comparable(schemas.TABLES[stored])
        found = F.when(F.col("table_name") == logged, _digest(F.from_json(image, schema), schema)).otherwise(found)
    return found


def trail_faults(trail: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, record_id, rule)``: every rule that a record breaks.

    not_logged
        stored, but never logged
    not_stored
        last logged as existing, but not stored
    not_deleted
        logged as deleted, but stored
    differs
        stored with other values than the last ones logged
    gap
        a change does not start from what the one before it left, or has none before it

    ``tables`` holds the stored tables by their own names.  Images are compared
    as digests of their typed values, which keeps the sort by record narrow.
    """
    before = Window.partitionBy("table_name", "record_id").orderBy("performed_at", "id")
    rows = (trail.filter(F.col("table_name").isin(*LOGGED_TABLES))
            .select("table_name", "record_id", "action", "performed_at", "id",
                    _image_digest("old_data").alias("old"), _image_digest("new_data").alias("new"))
            .withColumn("previous", F.lag("new").over(before)))
    broken = F.col("action").isin("UPDATE", "DELETE") & ~F.coalesce(F.col("old") == F.col("previous"), F.lit(False))
    logged = rows.groupBy("table_name", "record_id").agg(
        F.max_by(F.struct("action", "new"), F.expr(_ORDER)).alias("last"), F.max(broken).alias("gap"))
    stored = reduce(DataFrame.unionByName, [
        tables[name].select(F.lit(logged_name).alias("table_name"), F.col("id").alias("record_id"),
                            _digest(None, _comparable(schemas.TABLES[name])).alias("value"))
        for logged_name, name in LOGGED_TABLES.items()])
    stored = stored.groupBy("table_name", "record_id").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    deleted = F.col("last.action") == "DELETE"
    is_stored, is_logged = F.col("low").isNotNull(), F.col("last").isNotNull()
    same = (F.col("low") == F.col("last.new")) & (F.col("high") == F.col("last.new"))
    rules = {"not_logged": is_stored & ~is_logged, "not_stored": is_logged & ~deleted & ~is_stored,
             "not_deleted": is_stored & deleted, "differs": is_stored & ~deleted & ~same, "gap": F.col("gap")}
    return (logged.join(stored, ["table_name", "record_id"], "full")
            .select("table_name", "record_id", F.explode(F.array_compact(F.array(
                *(F.when(broken_rule, name) for name, broken_rule in rules.items())))).alias("rule")))


def status_periods(trail: DataFrame, split: bool | None = None) -> DataFrame:
    """``(table_name, record_id, status, valid_from, valid_to)``: every period a record spent in one status.

    ``trail`` has the column ``usable``.  Rows of one record at one instant count
    as the last of them; a deletion ends a period, and the record may come back
    later.  ``valid_to`` is null while the status lasts.  ``split`` cuts the
    history of a record with very many changes into hours, by default where one
    is that long.
    """
    record = ["table_name", "record_id"]
    status = (F.when(F.col("table_name") == "reservations", F.get_json_object("new_data", "$.reservation_state_id"))
              .otherwise(F.get_json_object("new_data", "$.status")))
    exists = F.col("action") != "DELETE"
    state = F.struct(exists.alias("exists"), F.when(exists, status).alias("status"))
    moments = materialize(trail.filter(F.col("action").isin("INSERT", "UPDATE", "DELETE")).filter("usable")
                          .groupBy(*record, "performed_at").agg(F.max_by(state, "id").alias("state")))
    split = needs_split(moments, record) if split is None else split
    timed = moments.withColumn("second", F.unix_seconds(F.col("performed_at").cast("timestamp")))
    changes = (previous_values(timed, record, ["performed_at"], "second", ["state"], split=split)
               .filter(~F.col("state").eqNullSafe(F.col("prev_state"))).drop("_b", "prev_state")
               .withColumn("back", -F.unix_micros(F.col("performed_at").cast("timestamp"))).withColumn("second", -F.col("second")))
    # Read backwards, the value before a change is the time of the next one.
    ended = previous_values(changes, record, ["back"], "second", ["performed_at"], split=split)
    return ended.filter("state.exists").select(*record, "state.status", F.col("performed_at").alias("valid_from"),
                                               F.col("prev_performed_at").alias("valid_to"))
