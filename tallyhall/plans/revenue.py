"""Revenue and refunds by link, class and month. The input is ``latest_payments``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.functions.schedule import weekday_number
from tallyhall.functions.times import month_start, seconds_between
from tallyhall.operators.joins import equi_join
from tallyhall.operators.medians import aggregate_with_median
from tallyhall.operators.sizes import reusable
from tallyhall.operators.timeline import fill_missing_months
from tallyhall.plans.cleaning import filter_derived_not_null
from tallyhall.plans.transactions import deduplicate_links


def build_revenue_aggs() -> list[Column]:
    """Build the ``payment_rows``, ``gross_amount`` and ``refunded_amount`` aggregates."""
    return [
        F.expr("count(*) AS payment_rows"),
        F.expr("coalesce(sum(amount), 0) AS gross_amount"),
        F.expr("coalesce(sum(amount_refunded), 0) AS refunded_amount"),
    ]


def revenue_by_link(payments: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate payments, clients, revenue and refunds per link, then join the link names."""
    totals = payments.groupBy("link_id").agg(
        *build_revenue_aggs(),
        F.expr("count(DISTINCT client_id) AS client_count"),
        F.expr("min(created) AS first_payment"),
        F.expr("max(created) AS last_payment"),
    )
    return totals.join(deduplicate_links(links), "link_id", "left").selectExpr(
        "link_id",
        "link_name",
        "payment_rows",
        "client_count",
        "gross_amount",
        "refunded_amount",
        "gross_amount - refunded_amount AS net_amount",
        "first_payment",
        "last_payment",
    )


def class_slot_demand(payments: DataFrame) -> DataFrame:
    """Compute payment and client counts, revenue and median amount per timetable slot."""
    slot_keys = ["class_type", "class_day", "class_time"]
    slot_payments = reusable(payments.select(*slot_keys, "client_id", "amount"))
    client_counts = slot_payments.groupBy(*slot_keys).agg(
        F.expr("count(DISTINCT client_id) AS client_count")
    )
    revenue = aggregate_with_median(
        slot_payments.selectExpr(
            "*", "1L AS payment_rows", "coalesce(amount, 0) AS gross_amount"
        ),
        slot_keys,
        {"payment_rows": "sum", "gross_amount": "sum"},
        value="amount",
        name="median_amount",
    )
    return equi_join(
        revenue, client_counts, slot_keys, "inner", match_nulls=True
    ).select(
        *slot_keys,
        weekday_number("class_day").alias("day_no"),
        "payment_rows",
        "client_count",
        "gross_amount",
        "median_amount",
    )


def refunds_by_class(payments: DataFrame) -> DataFrame:
    """Compute refund counts, amount, rate and median delay per class type and weekday."""
    keys = ["class_type", "class_day"]
    metric_exprs = {
        "payment_rows": "1L",
        "refunded_rows": "bigint(refunded)",
        "full_refunds": "bigint(refunded AND (amount <= amount_refunded) IS TRUE)",
        "refunded_amount": "if(refunded, amount_refunded, 0)",
    }
    partials = payments.withColumns(
        {
            "refunded": F.expr("(amount_refunded > 0) IS TRUE"),
            "delay": seconds_between("created", "refunded_at"),
        }
    ).selectExpr(
        *keys,
        *(f"{expr} AS {name}" for name, expr in metric_exprs.items()),
        "if(refunded AND delay >= 0, delay, NULL) AS delay",
    )
    totals = aggregate_with_median(
        reusable(partials),
        keys,
        dict.fromkeys(metric_exprs, "sum"),
        value="delay",
        name="median_delay_seconds",
    )
    return totals.selectExpr(
        *keys,
        *metric_exprs,
        "refunded_rows / payment_rows AS refund_rate",
        "median_delay_seconds",
    )


def monthly_revenue_by_postcode(payments: DataFrame) -> DataFrame:
    """Compute monthly revenue, change and running total per postcode, including empty months."""
    monthly_revenue = (
        filter_derived_not_null(payments, ["created"])
        .groupBy("postcode", month_start("created").alias("month_start"))
        .agg(*build_revenue_aggs())
    )
    postcode_window = Window.partitionBy("postcode").orderBy("month_start")
    return fill_missing_months(
        monthly_revenue, ["postcode"], "month_start"
    ).withColumns(
        {
            "gross_change": F.col("gross_amount")
            - F.lag("gross_amount").over(postcode_window),
            "running_gross": F.sum("gross_amount").over(postcode_window),
        }
    )
