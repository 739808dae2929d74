"""Jobs over the webhook log: parsing, replay suppression, service metrics and alarms.

These are the batch forms; :mod:`marquee.streaming` runs the same logic as
streams and its results are checked against these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import dedup, metrics
from marquee.sources import logs
from marquee.sources.tables import Tables
from marquee.sources.updates import PARSED_COLUMNS, parse_updates


def parsed_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery parsed and labelled (batch form)."""
    return parse_updates(Tables(spark, folder).webhook_hits).select(*PARSED_COLUMNS)


def dedup_fixed_ttl_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Replay suppression with a fixed window (batch form)."""
    return dedup.dedup_fixed_ttl(dedup.keyed_hits(Tables(spark, folder).webhook_hits))


def dedup_sliding_ttl_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Replay suppression with a renewing window (batch form)."""
    return dedup.dedup_sliding_ttl(dedup.keyed_hits(Tables(spark, folder).webhook_hits))


def service_metrics_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute service metrics (batch form)."""
    return metrics.service_metrics(Tables(spark, folder).webhook_hits)


def service_metrics_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute counts with approximate latency percentiles."""
    return metrics.service_metrics_approx(Tables(spark, folder).webhook_hits)


def service_alarms_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Alarm firings from the per-minute metrics (batch form)."""
    return metrics.service_alarms(metrics.service_metrics(Tables(spark, folder).webhook_hits))


def parse_request_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Time, level, logger, channel and duration of every entry in the service's log."""
    return logs.parse_request_logs(Tables(spark, folder).service_logs)


def peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """Requests in flight at once on each host in the busiest moment of every hour."""
    return metrics.peak_load(Tables(spark, folder).webhook_hits)
