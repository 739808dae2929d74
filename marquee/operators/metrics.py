"""Service metrics and alarms over the webhook deliveries.

Every delivery is one request: its status code and its whole request time.
Periods are one-minute tumbling windows aligned to whole minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.scan import running_total

PERCENTILES = [0.5, 0.9, 0.99]

# Alarm rules: name, metric, threshold, consecutive breaching minutes needed.
ALARMS = [
    ("errors_5xx", "errors_5xx", 5, 1),
    ("latency_p90", "p90_ms", 3000.0, 2),
]


def minute_of(ts: Column) -> Column:
    """Start of the whole minute holding ``ts`` (wall clock, no zone)."""
    return F.date_trunc("minute", ts).cast("timestamp_ntz")


def _counts() -> list[Column]:
    code = F.col("status_code")
    return [F.count("*").alias("requests"),
            F.count_if(code.between(400, 499)).alias("errors_4xx"),
            F.count_if(code.between(500, 599)).alias("errors_5xx")]


def service_metrics(hits: DataFrame) -> DataFrame:
    """Per minute: requests, 4xx, 5xx, exact p50/p90/p99 and max latency, hosts.

    Percentiles interpolate linearly at position p*(n-1), which is Spark's
    exact ``percentile``; its buffer holds one count per distinct latency
    value of the minute and merges map-side partials.
    """
    pct = F.percentile("duration_ms", F.array(*[F.lit(p) for p in PERCENTILES]))
    out = (hits.groupBy(minute_of(F.col("received_at")).alias("minute_start"))
           .agg(*_counts(), pct.alias("p"), F.max("duration_ms").alias("max_ms"),
                F.count_distinct("host").alias("hosts")))
    return out.select("minute_start", "requests", "errors_4xx", "errors_5xx",
                      F.col("p")[0].alias("p50_ms"), F.col("p")[1].alias("p90_ms"),
                      F.col("p")[2].alias("p99_ms"), "max_ms", "hosts")


def service_metrics_approx(hits: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per minute: exact counts and approximate percentiles with bounded memory.

    ``percentile_approx`` keeps a quantile summary whose rank error is at
    most n/accuracy and always returns one of the observed values.
    """
    pct = F.percentile_approx("duration_ms", PERCENTILES, accuracy)
    out = (hits.groupBy(minute_of(F.col("received_at")).alias("minute_start"))
           .agg(*_counts(), pct.alias("p")))
    return out.select("minute_start", "requests", "errors_4xx", "errors_5xx",
                      F.col("p")[0].alias("p50_ms"), F.col("p")[1].alias("p90_ms"),
                      F.col("p")[2].alias("p99_ms"))


def service_alarms(metrics: DataFrame) -> DataFrame:
    """Alarm firings from per-minute metrics.

    A rule needing two breaching minutes fires on a minute whose previous
    minute also has traffic and breaches; a minute without traffic breaks
    the run.  The previous minute is found with an equi-join on the minute
    key, not a window over the whole series.
    """
    parts = []
    for name, metric, threshold, periods in ALARMS:
        breached = metrics.filter(F.col(metric) > threshold).select(
            "minute_start", F.col(metric).cast("double").alias("value"))
        if periods == 2:
            before = breached.select((F.col("minute_start") + F.expr("INTERVAL 1 MINUTE")).alias("minute_start"))
            breached = breached.join(before, "minute_start", "left_semi")
        elif periods != 1:
            raise ValueError("only one- and two-period rules are defined")
        parts.append(breached.select(F.lit(name).alias("alarm"),
                                     F.col("minute_start").alias("period_start"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def peak_load(hits: DataFrame, pool: int = 10) -> DataFrame:
    """Per host and hour: requests, the most that were in flight at once, when, and how many met more than ``pool``.

    A request is in flight from its arrival until its duration has passed, and
    at least at the microsecond it arrives in.  Arrivals and ends are summed by
    host and instant first, then added up minute by minute, so a busy host's
    requests spread over many tasks.
    """
    arrived = F.unix_micros(F.col("received_at").cast("timestamp"))
    length = F.when(F.isnull("duration_ms") | F.isnan("duration_ms"), 0.0).otherwise(F.least("duration_ms", F.lit(1e12)))  # 30 years at most
    ended = arrived + F.greatest(F.round(length * 1000).cast("long"), F.lit(1))
    moments = (hits.select("host", F.explode(F.array(
        F.struct(arrived.alias("at"), F.lit(1).alias("step"), F.lit(1).alias("arrivals")),
        F.struct(ended.alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("arrivals")))).alias("m"))
        .groupBy("host", "m.at").agg(F.sum("m.step").alias("step"), F.sum("m.arrivals").alias("arrivals"))
        .withColumn("second", F.floor(F.col("at") / 1_000_000)))
    loads = running_total(moments, ["host"], ["at"], "second", F.col("step"), "load", bucket_seconds=60)
    at = F.timestamp_micros("at").cast("timestamp_ntz")
    return (loads.filter("arrivals > 0").withColumn("received_at", at)
            .groupBy("host", F.date_trunc("hour", "received_at").cast("timestamp_ntz").alias("hour_start"))
            .agg(F.sum("arrivals").alias("requests"), F.max("load").alias("peak"),
                 F.max_by("received_at", F.struct(F.col("load"), -F.col("at"))).alias("peak_at"),
                 F.sum(F.when(F.col("load") > pool, F.col("arrivals")).otherwise(0)).alias("over_pool")))
