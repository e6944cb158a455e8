"""Client survival curves and churn features. The input is ``latest_payments``."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.functions.outcomes import lifetime_months
from tallyhall.functions.times import whole_days_between
from tallyhall.operators.columns import sql_text
from tallyhall.operators.medians import aggregate_with_median
from tallyhall.plans.cleaning import filter_derived_not_null
from tallyhall.sources.scratch import materialize

# A client with no payment for this many days is considered churned.
INACTIVITY_DAYS = 60

OVERALL_GROUP = "ALL"
CHURN_FEATURES = ("payments_count", "lifetime_months", "monthly_payment", "idle_days")


def client_survival(
    payments: DataFrame, inactivity_days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Compute Kaplan-Meier survival curves by each client's first postcode and overall.

    Each curve has one row per duration, in days, at which a client churns or is censored.
    Churn cannot be observed in the last ``inactivity_days`` of the data, so observation ends at
    the start of that period. Clients who paid after this cutoff are censored at the cutoff.
    """
    clients = materialize(
        filter_derived_not_null(payments, ["client_id", "created"])
        .groupBy("client_id")
        .agg(
            F.expr("min(created) AS first_payment"),
            F.expr("max(created) AS last_payment"),
            F.expr("min_by(postcode, nvl2(postcode, row_ord, NULL)) AS postcode"),
        )
    )
    max_payment_time = clients.selectExpr("string(max(last_payment))").first()[0]
    cutoff = F.lit(max_payment_time).cast("timestamp_ntz") - F.make_dt_interval(
        F.lit(inactivity_days)
    )
    has_churned = F.col("last_payment") <= cutoff
    event_counts = (
        clients.filter(F.col("first_payment") <= cutoff)
        .select(
            F.expr(
                f"explode(array_compact(array('{OVERALL_GROUP}', postcode))) AS postcode"
            ),
            whole_days_between("first_payment", F.least("last_payment", cutoff)).alias(
                "days"
            ),
            has_churned.alias("has_left"),
        )
        .groupBy("postcode", F.col("days").alias("duration_days"))
        .agg(F.expr("count(*) AS ended"), F.expr("count_if(has_left) AS left_clients"))
    )
    # Each window partition has one row per day. All at-risk clients can churn only on its last day.
    postcode_window = Window.partitionBy("postcode")
    at_risk = F.sum("ended").over(postcode_window.orderBy(F.desc("duration_days")))
    log_survival = F.sum(F.expr("log1p(-left_clients / at_risk)")).over(
        postcode_window.orderBy("duration_days")
    )
    return event_counts.withColumn("at_risk", at_risk).select(
        "postcode",
        "duration_days",
        "at_risk",
        "left_clients",
        F.expr("ended - left_clients AS censored_clients"),
        F.when(F.expr("left_clients < at_risk"), F.exp(log_survival))
        .otherwise(0)
        .alias("survival"),
    )


def lapse_features(
    payments: DataFrame,
    cutoffs: Mapping[str, date],
    inactivity_days: int = INACTIVITY_DAYS,
) -> DataFrame:
    """Build point-in-time churn features for the clients active at the cutoff of each ``stage``.

    The ``lapsed`` label marks clients with no payment in the ``inactivity_days`` from the cutoff.
    """
    stage_literals = (
        f"({sql_text(stage)}, TIMESTAMP_NTZ '{cutoff}')"
        for stage, cutoff in cutoffs.items()
    )
    inactivity_interval = f"INTERVAL {inactivity_days} DAYS"
    partial_features = (
        filter_derived_not_null(payments, ["client_id", "created"])
        .selectExpr(
            "*", f"inline(array({', '.join(stage_literals)})) AS (stage, cutoff)"
        )
        .filter(f"created < cutoff + {inactivity_interval}")
        .selectExpr(
            "stage",
            "cutoff",
            "client_id",
            "bigint(created < cutoff AND payment_id IS NOT NULL) AS payments_count",
            "if(created < cutoff, created, NULL) AS first_payment",
            "if(created < cutoff, created, NULL) AS last_payment",
            "if(created < cutoff, amount, NULL) AS amount",
            "int(created < cutoff) AS lapsed",
        )
    )
    aggs = dict(
        payments_count="sum", first_payment="min", last_payment="max", lapsed="min"
    )
    clients = aggregate_with_median(
        partial_features,
        ["stage", "cutoff", "client_id"],
        aggs,
        value="amount",
        name="monthly_payment",
    )
    return clients.filter(f"last_payment >= cutoff - {inactivity_interval}").select(
        "stage",
        "client_id",
        "payments_count",
        lifetime_months("first_payment", "last_payment").alias("lifetime_months"),
        "monthly_payment",
        whole_days_between("last_payment", "cutoff").alias("idle_days"),
        "lapsed",
    )
