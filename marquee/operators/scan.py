"""Ordered state scans over long threads, split so one hot thread is not one task.

A chat's session state is a left fold over its messages: every field keeps
its last non-null value, some fields are cleared when the flow changes, and
everything is cleared when an idle session expires.  "Last non-null with
resets" is associative, so instead of sorting a whole thread inside one
window partition (a promoter chat can hold a tenth of all traffic) the scan
runs in two levels:

1. rows are cut into time buckets per thread; every window below is
   partitioned by (thread, bucket), so a hot thread spreads over many tasks;
2. one summary row per (thread, bucket) carries the bucket's end state;
   a window over these small summaries gives each bucket the state carried
   in from earlier buckets, which is joined back and combined.

The same two levels give the previous row of each row (for flow changes
and idle gaps) and running counts (session numbers).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600
# A key with more rows than this is split into time buckets; below it one
# window partition per key is cheaper (fewer shuffles and sorts).  A window
# holds all rows of its partition in memory, so this bounds a task's memory.
HOT_KEY_ROWS = 200_000


def needs_split(df: DataFrame, keys: list[str], limit: int | None = None) -> bool:
    """True when some key holds more than ``limit`` rows (one aggregate job).

    Run it on a materialized input: it reads the input once more.
    """
    if not keys:
        return True
    limit = HOT_KEY_ROWS if limit is None else limit
    top = df.groupBy(*keys).count().agg(F.max("count")).first()[0]
    return top is not None and top > limit


def time_bucket(keys: list[str], seconds: Column) -> Column:
    """The key's time bucket that a row lies in.

    One struct, as structs are equal where both lack the same fields: threads
    without an id, and messages without a date, keep their state too.
    """
    return F.struct(*keys, F.floor(seconds / BUCKET_SECONDS).alias("_bucket"))


def _over_buckets(keys: list[str]) -> Window:
    return Window.partitionBy(*[F.col("_b")[k] for k in keys]).orderBy("_b")


def previous_values(df: DataFrame, keys: list[str], order: list[str], time_col: str,
                    cols: list[str], split: bool = True) -> DataFrame:
    """Adds ``prev_<col>``: the value of the previous row of the thread, for each col.

    ``time_col`` is epoch seconds (long) and must be the first order column.
    Adds the bucket column ``_b`` as well (a single bucket when ``split``
    is off, for inputs without hot keys).
    """
    if not split:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn("_b", F.lit(0)).withColumns({"prev_" + c: F.lag(c).over(w) for c in cols})
    df = df.withColumn("_b", time_bucket(keys, F.col(time_col)))
    wb = Window.partitionBy("_b").orderBy(*order)
    order_key = F.struct(*order)
    summary = df.groupBy("_b").agg(*[F.max_by(c, order_key).alias("_end_" + c) for c in cols])
    carried = summary.select("_b", *[F.lag("_end_" + c).over(_over_buckets(keys)).alias("_in_" + c) for c in cols])
    df = df.withColumns({"_first": F.row_number().over(wb) == 1} | {"_lag_" + c: F.lag(c).over(wb) for c in cols})
    df = df.join(carried, "_b", "left")
    for c in cols:
        df = df.withColumn("prev_" + c, F.when(F.col("_first"), F.col("_in_" + c))
                           .otherwise(F.col("_lag_" + c)))
    return df.drop("_first", *["_lag_" + c for c in cols], *["_in_" + c for c in cols])


def running_count(df: DataFrame, keys: list[str], order: list[str], flag: str, out: str,
                  split: bool = True) -> DataFrame:
    """Adds ``out``: number of rows with ``flag`` true up to and including this row.

    Needs the bucket column ``_b`` from :func:`previous_values`.
    """
    if not split:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(out, F.sum(F.col(flag).cast("long")).over(w))
    wb = Window.partitionBy("_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = df.groupBy("_b").agg(F.sum(F.col(flag).cast("long")).alias("_n"))
    ws = _over_buckets(keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("_b", F.coalesce(F.sum("_n").over(ws), F.lit(0)).alias("_off"))
    return (df.withColumn("_in_bucket", F.sum(F.col(flag).cast("long")).over(wb))
            .join(offsets, "_b", "left")
            .withColumn(out, F.col("_off") + F.col("_in_bucket"))
            .drop("_in_bucket", "_off"))


def _last_since(value: Column, resets: str, w: Window) -> Column:
    """Last non-null ``value`` among the rows with as many ``resets`` as this one.

    It needs no window of its own per reset, so all fields share one sort.
    """
    last = F.last(F.when(value.isNotNull(), F.struct(F.col(resets).alias("at"), value.alias("value"))), ignorenulls=True).over(w)
    return F.when(last["at"].eqNullSafe(F.col(resets)), last["value"])


def _local_state(df: DataFrame, w: Window, sticky: list[str], resettable: list[str], hard: str, soft: str,
                 prefix: str = "") -> DataFrame:
    """Each field's state from the rows of the window alone, as ``prefix`` + field; adds the resets ``_h`` and ``_s``."""
    df = df.withColumns({"_h": F.sum(F.col(hard).cast("int")).over(w),
                         "_s": F.sum((F.col(hard) | F.col(soft)).cast("int")).over(w)})
    kept = {c: F.when(F.col(soft), F.lit(None)).otherwise(F.col(c)) for c in resettable}
    return df.withColumns({prefix + c: _last_since(F.col(c), "_h", w) for c in sticky}
                          | {prefix + c: _last_since(kept[c], "_s", w) for c in resettable})


def carry_state(df: DataFrame, keys: list[str], order: list[str], sticky: list[str],
                resettable: list[str], hard: str, soft: str, split: bool = True) -> DataFrame:
    """Replace each field by the thread's state after the row.

    * ``sticky`` fields keep their last non-null value; cleared before a
      ``hard`` row (whose own values then apply).
    * ``resettable`` fields likewise, and are also null on a ``soft`` row,
      even when that row sets them; later rows build up again.

    Needs ``_b`` from :func:`previous_values`.  ``hard`` and ``soft`` are
    boolean columns.  Without ``split`` the windows run per key only.
    """
    if not split:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return _local_state(df, w, sticky, resettable, hard, soft).drop("_h", "_s")
    wb = Window.partitionBy("_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    df = _local_state(df, wb, sticky, resettable, hard, soft, "_loc_")

    order_key = F.struct(*order)
    fields = sticky + resettable
    summary = df.groupBy("_b").agg(
        F.max(F.col(hard).cast("int")).alias("_bh"),
        F.max((F.col(hard) | F.col(soft)).cast("int")).alias("_bs"),
        *[F.max_by("_loc_" + c, order_key).alias("_end_" + c) for c in fields])
    w_all = _over_buckets(keys).rowsBetween(Window.unboundedPreceding, 0)
    summary = summary.withColumns({"_sh": F.sum("_bh").over(w_all), "_ss": F.sum("_bs").over(w_all)})
    summary = summary.withColumns({"_st_" + c: _last_since(F.col("_end_" + c), "_sh" if c in sticky else "_ss", w_all)
                                   for c in fields})
    carried = summary.select("_b", *[F.lag("_st_" + c).over(_over_buckets(keys)).alias("_in_" + c) for c in fields])

    df = df.join(carried, "_b", "left")
    for c in fields:
        df = df.withColumn(c, F.when(F.col("_h" if c in sticky else "_s") > 0, F.col("_loc_" + c))
                           .otherwise(F.coalesce(F.col("_loc_" + c), F.col("_in_" + c))))
    return df.drop("_h", "_s", *[p + c for c in fields for p in ("_loc_", "_in_")])


def running_total(df: DataFrame, keys: list[str], order: list[str], time_col: str,
                  value: Column, out: str, bucket_seconds: int | None = None, split: bool = True) -> DataFrame:
    """Adds ``out``: sum of ``value`` over the key's rows up to and including this row.

    Rows are cut into time buckets (``time_col`` in epoch seconds); each
    bucket sums on its own and a small window over per-bucket sums gives
    the offsets, so neither a hot key nor an empty key list (a global
    numbering) puts all rows into one task.
    """
    if not split and keys:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(out, F.sum(value).over(w))
    df = df.withColumn("_v", value).withColumn("_rb", F.floor(F.col(time_col) / (bucket_seconds or BUCKET_SECONDS)))
    wb = Window.partitionBy(*keys, "_rb").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_in_bucket", F.sum("_v").over(wb))
    per_bucket = df.groupBy(*keys, "_rb").agg(F.sum("_v").alias("_n"))
    ws = Window.partitionBy(*keys).orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, "_rb", F.coalesce(F.sum("_n").over(ws), F.lit(0)).alias("_off"))
    return (df.join(offsets, [*keys, "_rb"], "left")
            .withColumn(out, F.col("_off") + F.col("_in_bucket"))
            .drop("_in_bucket", "_off", "_v", "_rb"))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a wall-clock timestamp (for bucketing)."""
    return F.unix_seconds(ts.cast("timestamp"))
