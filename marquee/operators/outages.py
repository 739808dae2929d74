"""Outages of the service, and updates that failed for good: no copy of them ever got a successful answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.metrics import minute_of
from marquee.operators.sizing import broadcast_if_small, materialize
from marquee.sources.updates import with_update


def lost_updates(hits: DataFrame) -> DataFrame:
    """One row per (channel, update_id) without a 2xx answer to any copy, early or late.

    ``hit_id`` and ``last_status`` are those of the last copy received.
    """
    known = (with_update(hits).select("channel", F.col("u.update_id").alias("update_id"), "received_at", "hit_id", "status_code")
             .filter("update_id IS NOT NULL"))
    answered = F.col("status_code").between(200, 299)
    return (known.groupBy("channel", "update_id")
            .agg(F.count("*").alias("attempts"), F.min("received_at").alias("first_received_at"),
                 F.max(F.struct("received_at", "hit_id", "status_code")).alias("last"), F.max(answered).alias("answered"))
            .filter("NOT answered")
            .select("channel", "update_id", "attempts", "first_received_at", F.col("last.received_at").alias("last_received_at"),
                    "last.hit_id", F.col("last.status_code").alias("last_status")))


def bodies(lost: DataFrame, hits: DataFrame) -> DataFrame:
    """``(channel, update_id, body)`` to deliver again, one for each lost update."""
    _, chosen = broadcast_if_small(lost.select("hit_id", "update_id"))
    return hits.join(chosen, "hit_id").select("channel", "update_id", "body").dropDuplicates(["channel", "update_id"])


def down_minutes(hits: DataFrame, tolerated: int = 5) -> DataFrame:
    """``(minute, started_at, requests, failed)`` of every minute with more than ``tolerated`` failures.

    ``started_at`` is the first minute of the run of such minutes it is part of.
    The windows go over down minutes alone, of which a year has at most half a million.
    """
    minutes = (hits.groupBy(minute_of(F.col("received_at")).alias("minute"))
               .agg(F.count("*").alias("requests"), F.count_if(F.col("status_code").between(500, 599)).alias("failed"))
               .filter(F.col("failed") > tolerated))
    order = Window.orderBy("minute")
    follows = F.coalesce(F.lag("minute").over(order) == F.col("minute") - F.expr("INTERVAL 1 MINUTE"), F.lit(False))
    return (minutes.withColumn("opens", F.when(~follows, F.col("minute")))
            .withColumn("started_at", F.last("opens", ignorenulls=True).over(order)).drop("opens"))


def outage_report(hits: DataFrame) -> DataFrame:
    """Per outage: its time, requests and failures, and the texts, photos and reactions lost in it for good.

    An update is lost if a copy failed in the outage and no copy was ever
    answered with success.  Each counts once an outage, however often it was sent.
    """
    down = materialize(down_minutes(hits))
    known = with_update(hits).filter("u.update_id IS NOT NULL").withColumn("update_id", F.col("u.update_id"))
    answered = known.filter(F.col("status_code").between(200, 299)).select("channel", "update_id")
    customer, message = F.col("channel") == "customer", F.col("u.message")
    kinds = {"lost_texts": message["text"].isNotNull(), "lost_photos": customer & (F.size(message["photo"]) > 0),
             "lost_reactions": (F.col("channel") == "admin") & F.col("u.message_reaction").isNotNull()}
    lost = (known.filter(F.col("status_code").between(500, 599)).withColumn("minute", minute_of(F.col("received_at")))
            .join(broadcast_if_small(down.select("minute", "started_at"))[1], "minute")
            .groupBy("started_at", "channel", "update_id").agg(*(F.max(F.coalesce(k, F.lit(False))).alias(n) for n, k in kinds.items()))
            .join(answered, ["channel", "update_id"], "left_anti")
            .groupBy("started_at").agg(*(F.count_if(n).alias(n) for n in kinds)))
    runs = down.groupBy("started_at").agg((F.max("minute") + F.expr("INTERVAL 1 MINUTE")).alias("ended_at"),
                                          F.sum("requests").alias("requests"), F.sum("failed").alias("failed"))
    return (runs.join(lost, "started_at", "left")
            .select("started_at", "ended_at", "requests", "failed", *(F.coalesce(n, F.lit(0)).alias(n) for n in kinds)))
