"""Monthly client retention and churn metrics. The input is ``latest_payments``.

Payments are aggregated to one row per client and month before any window function, so window
partition size is bounded by the number of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.functions.times import (
    DAYS_PER_MONTH,
    SECONDS_PER_DAY,
    month_number,
    month_start,
    whole_days_between,
)
from tallyhall.operators.timeline import find_long_gaps, fill_missing_months
from tallyhall.plans.cleaning import filter_derived_not_null


def cohort_retention(payments: DataFrame) -> DataFrame:
    """Compute client retention by cohort (month of first payment) and month offset."""
    cohort_month = F.min("month_start").over(Window.partitionBy("client_id"))
    month_offset = month_number("month_start") - month_number("cohort_month")
    cohort_activity = (
        _aggregate_client_months(payments)
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", month_offset.alias("month_offset"))
        .agg(
            F.expr("count(*) AS active_clients"),
            F.expr("sum(gross_amount) AS gross_amount"),
        )
    )
    # Every client is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_clients").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_clients",
        "active_clients / cohort_size AS retention",
        "gross_amount",
    )


def monthly_client_churn(payments: DataFrame) -> DataFrame:
    """Count new, retained, returned and lapsed clients per month, including empty months."""
    last_seen = F.lag("month_start").over(
        Window.partitionBy("client_id").orderBy("month_start")
    )
    monthly_counts = (
        _aggregate_client_months(payments)
        .withColumn("last_seen", last_seen)
        .groupBy("month_start")
        .agg(
            F.expr("count(*) AS active_clients"),
            F.expr("count_if(last_seen IS NULL) AS new_clients"),
            F.expr(
                "count_if(last_seen = add_months(month_start, -1)) AS retained_clients"
            ),
            F.expr(
                "count_if(last_seen < add_months(month_start, -1)) AS returned_clients"
            ),
        )
    )
    prev_active_clients = F.lag("active_clients").over(Window.orderBy("month_start"))
    return (
        fill_missing_months(monthly_counts, [], "month_start")
        .withColumn("active_before", prev_active_clients)
        .selectExpr(
            *monthly_counts.columns,
            "coalesce(active_before - retained_clients, 0) AS lapsed_clients",
            "try_divide(active_before - retained_clients, active_before) AS churn_rate",
        )
    )


def payment_gaps(payments: DataFrame, min_days: int = 2 * DAYS_PER_MONTH) -> DataFrame:
    """Find gaps of at least ``min_days`` between a client's consecutive payments."""
    valid_payments = filter_derived_not_null(payments, ["client_id", "created"])
    gaps = find_long_gaps(
        valid_payments, ["client_id"], "created", min_days * SECONDS_PER_DAY
    )
    return gaps.withColumn(
        "gap_days", whole_days_between("gap_start", "gap_end")
    ).selectExpr("*", f"int(gap_days DIV {DAYS_PER_MONTH} - 1) AS skipped_months")


def _aggregate_client_months(payments: DataFrame) -> DataFrame:
    return (
        filter_derived_not_null(payments, ["client_id", "created"])
        .groupBy("client_id", month_start("created").alias("month_start"))
        .agg(F.expr("coalesce(sum(amount), 0) AS gross_amount"))
    )
