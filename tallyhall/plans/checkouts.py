"""Checkout funnel analysis: conversion, payment attribution and abandonment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.times import SECONDS_PER_DAY, period_number, seconds_between
from tallyhall.operators.columns import add_optimizer_barrier
from tallyhall.operators.groups import aggregate_by_key
from tallyhall.operators.joins import lookup
from tallyhall.operators.sizes import reusable
from tallyhall.operators.timeline import flag_event_within, join_as_of
from tallyhall.plans.cleaning import clean, filter_derived_not_null
from tallyhall.plans.payments import latest_payments
from tallyhall.plans.transactions import (
    SESSION_KEYS,
    distinct_sessions,
    get_session_starts,
)


def compute_checkout_conversion(
    payments: DataFrame, sessions: DataFrame, window_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Compute the fraction of each link's sessions whose client paid within ``window_seconds``."""
    flagged_sessions = flag_event_within(
        filter_derived_not_null(
            distinct_sessions(sessions), ["link_id", "session_created"]
        ),
        filter_derived_not_null(clean(payments), ["client_id", "created"]),
        SESSION_KEYS,
        time="session_created",
        event_time="created",
        seconds=window_seconds,
        name="converted",
    )
    return flagged_sessions.groupBy("link_id").agg(
        F.expr("count(*) AS session_count"),
        F.expr("count(client_id) AS identified_sessions"),
        F.expr("count_if(converted) AS converted_sessions"),
        F.expr("count_if(converted) / count(*) AS conversion_rate"),
    )


def attribute_to_last_session(payments: DataFrame, sessions: DataFrame) -> DataFrame:
    """Attribute each payment to its client's most recent session on that link, with the delay."""
    payment_columns = ["row_ord", "client_id", "link_id", "created"]
    deduplicated_payments = add_optimizer_barrier(
        latest_payments(payments).select(*payment_columns), ["client_id", "created"]
    )
    attributed = join_as_of(
        reusable(deduplicated_payments),
        filter_derived_not_null(
            get_session_starts(sessions), ["client_id", "session_created"]
        ),
        SESSION_KEYS,
        time="created",
        event_time="session_created",
        count_name="earlier_sessions",
        spread_by=["row_ord"],
    )
    delay = seconds_between("session_created", "created").alias("delay_seconds")
    return attributed.select(
        *payment_columns, "session_created", delay, "earlier_sessions"
    )


def checkout_matches(
    payments: DataFrame,
    session_starts: DataFrame,
    window_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Join cleaned payments to the distinct ``session_starts`` in the preceding ``window_seconds``.

    The payment's time period is part of the join key, so a high-volume client's rows are
    distributed across tasks and compared only with rows close in time. Either side may be a
    streaming DataFrame.
    """
    period_seconds = max(window_seconds, 1)
    payment_period = period_number("created", period_seconds).alias("period")
    bucketed_payments = payments.select(
        "row_ord", "payment_id", *SESSION_KEYS, "created", payment_period
    )
    session_period = period_number("session_created", period_seconds)
    bucketed_sessions = session_starts.select(
        *SESSION_KEYS,
        "session_created",
        F.explode(F.array(session_period, session_period + 1)).alias("period"),
    )
    delay = seconds_between("session_created", "created").alias("delay_seconds")
    return (
        bucketed_payments.join(bucketed_sessions, [*SESSION_KEYS, "period"])
        .select(
            "row_ord", "session_created", "payment_id", *SESSION_KEYS, "created", delay
        )
        .filter(f"delay_seconds BETWEEN 0 AND {window_seconds}")
    )


def abandoned_checkouts(payments: DataFrame, sessions: DataFrame) -> DataFrame:
    """Find identified clients who opened a link's checkout but never paid through that link."""
    session_events = filter_derived_not_null(
        distinct_sessions(sessions), SESSION_KEYS
    ).selectExpr(
        *SESSION_KEYS,
        "1L AS session_count",
        "session_created AS last_session",
        "false AS paid",
    )
    payment_events = filter_derived_not_null(clean(payments), ["client_id"]).selectExpr(
        *SESSION_KEYS, "true AS paid"
    )
    client_link_activity = reusable(
        aggregate_by_key(
            session_events.unionByName(payment_events, allowMissingColumns=True),
            ["client_id", "link_id"],
            {"session_count": "sum", "last_session": "max", "paid": "max"},
        )
    )
    clients = client_link_activity.groupBy("client_id").agg(
        F.expr("max(paid) AS paid_elsewhere")
    )
    abandoned = client_link_activity.filter("NOT paid").drop("paid")
    return lookup(abandoned, clients, ["client_id"], spread_by=["link_id"])
