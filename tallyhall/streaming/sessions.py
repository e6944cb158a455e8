"""Streaming jobs that maintain tables derived from checkout sessions.

Duplicates and join matches can arrive arbitrarily late, so there is no watermark and state grows
with the number of distinct rows. State is stored in RocksDB rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.times import SECONDS_PER_DAY
from tallyhall.plans.checkouts import checkout_matches
from tallyhall.plans.cleaning import clean, filter_derived_not_null
from tallyhall.plans.transactions import get_session_starts
from tallyhall.sources.stored import StoredTable
from tallyhall.streaming.running import StreamingJob, Sink

_SALT_BUCKETS = 1024


def follow_distinct_sessions(sessions: DataFrame, sink: Sink) -> StreamingJob:
    """Deduplicate by link, client and start time, and append new rows to ``distinct_sessions``."""
    table = StoredTable(sessions.sparkSession, sink.path("distinct_sessions"))
    deduplicated = _deduplicate_with_salt(get_session_starts(sessions))
    return StreamingJob(
        sink.start(deduplicated, table.append, state_on_disk=True), table.read
    )


def follow_checkout_matches(
    payments: DataFrame,
    sessions: DataFrame,
    sink: Sink,
    window_seconds: int = SECONDS_PER_DAY,
) -> StreamingJob:
    """Append a row to ``checkout_matches`` once a payment and its session have both arrived."""
    table = StoredTable(sessions.sparkSession, sink.path("checkout_matches"))
    session_starts = get_session_starts(sessions)
    session_starts = _deduplicate_with_salt(
        filter_derived_not_null(session_starts, session_starts.columns)
    )
    valid_payments = filter_derived_not_null(clean(payments), ["client_id", "created"])
    matches = checkout_matches(valid_payments, session_starts, window_seconds)
    return StreamingJob(
        sink.start(matches, table.append, state_on_disk=True), table.read
    )


def _deduplicate_with_salt(df: DataFrame) -> DataFrame:
    """Deduplicate within salt buckets first, then globally, to reduce skew from repeated rows."""
    salted = df.withColumn("_salt", F.spark_partition_id() % _SALT_BUCKETS)
    return salted.dropDuplicates().drop("_salt").dropDuplicates()
