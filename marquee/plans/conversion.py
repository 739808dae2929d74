"""Reports on how far customers, holds and receipts get."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import conversion
from marquee.sources.tables import Tables


def hold_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per event, the share of table holds that are paid and confirmed in time."""
    return conversion.hold_conversion(Tables(spark, folder))


def approval_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, the time from receipt to approval, with daily percentiles."""
    return conversion.approval_latency(Tables(spark, folder))


def customer_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by month of first contact, followed to order, payment and door."""
    return conversion.customer_funnel(Tables(spark, folder))
