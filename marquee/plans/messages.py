"""Chat message jobs over the webhook log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import messages
from marquee.sources.tables import Tables


def classify_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Conversation flow of every chat message."""
    return messages.classify_flows(Tables(spark, folder).webhook_hits)


def classify_intents(spark: SparkSession, folder: str) -> DataFrame:
    """Intent of every chat message."""
    return messages.classify_intents(Tables(spark, folder).webhook_hits)


def extract_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Booking slots mentioned in every chat message."""
    return messages.extract_slots(Tables(spark, folder).webhook_hits)


def route_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Agent queue of every chat message."""
    return messages.route_messages(Tables(spark, folder).webhook_hits)


def session_states(spark: SparkSession, folder: str) -> DataFrame:
    """Session state after every chat message, per thread."""
    return messages.session_states(Tables(spark, folder).webhook_hits)


def session_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Memory note of every thread's final session state."""
    return messages.session_summaries(Tables(spark, folder).webhook_hits)


def last_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Latest message and message count of every thread."""
    return messages.last_messages(Tables(spark, folder).webhook_hits)


def conversation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Whole ordered transcript of every thread."""
    return messages.conversation_history(Tables(spark, folder).webhook_hits)


def split_admin_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Admin-channel deliveries allowed or denied by the sender's user type."""
    db = Tables(spark, folder)
    return messages.split_admin_traffic(db.webhook_hits, db.users)


def stream_chat_sessions_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of the idle-expiring chat sessions."""
    return messages.stream_chat_sessions(Tables(spark, folder).webhook_hits)


def route_chat_messages_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of the routed, replay-filtered chat messages."""
    from marquee.operators import dedup
    hits = Tables(spark, folder).webhook_hits
    accepted = dedup.dedup_fixed_ttl(dedup.keyed_hits(hits)).filter("accepted")
    return messages.route_chat_messages(hits, accepted)
