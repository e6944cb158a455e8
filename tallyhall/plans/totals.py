"""Mergeable partial aggregates shared by all roll-ups.

Each payment is treated as a partial aggregate of one row. Payments, batches and stored summaries
all merge with the same aggregations, which lets the streaming jobs reuse the batch plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.functions import outcomes
from tallyhall.operators.columns import add_missing_columns
from tallyhall.operators.groups import aggregate_by_key
from tallyhall.operators.validation import require_columns
from tallyhall.plans.cleaning import filter_derived_not_null

TOTALS_AGGS = {
    "payments_count": "sum",
    "first_payment": "min",
    "last_payment": "max",
    "refunded_amount": "sum",
    "total_amount_paid": "sum",
}


def to_partial_totals(payments: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Convert each payment to a partial aggregate with ``keep_columns``. Refunds default to 0."""
    require_columns(
        payments, [*keep_columns, "payment_id", "created", "amount"], "transactions"
    )
    return add_missing_columns(payments, {"amount_refunded": "0"}).selectExpr(
        *keep_columns,
        "bigint(payment_id IS NOT NULL) AS payments_count",
        "created AS first_payment",
        "created AS last_payment",
        "coalesce(double(amount_refunded), 0) AS refunded_amount",
        "coalesce(double(amount), 0) AS total_amount_paid",
    )


def scale_totals(totals: DataFrame, factor: str) -> DataFrame:
    """Scale the additive totals as if each row occurred ``factor`` times."""
    sum_columns = (name for name, agg in TOTALS_AGGS.items() if agg == "sum")
    return totals.withColumns(
        {name: F.expr(f"{name} * {factor}") for name in sum_columns}
    )


def with_labels(totals: DataFrame) -> DataFrame:
    """Add the lifetime, outcome and missed-payment label to fully aggregated totals."""
    payments_count = totals["payments_count"]
    refunded_amount = totals["refunded_amount"]
    return totals.withColumns(
        {
            "lifetime_months": outcomes.lifetime_months(
                "first_payment", "last_payment"
            ),
            "outcome": outcomes.outcome(payments_count, refunded_amount),
            "missed_payment": outcomes.missed_payment(payments_count, refunded_amount),
        }
    )


def summarize(
    payments: DataFrame, keys: Sequence[str] = ("client_id", "postcode")
) -> DataFrame:
    """Aggregate cleaned payments into totals and labels per key, dropping rows with null keys."""
    return with_labels(
        aggregate_by_key(
            filter_derived_not_null(to_partial_totals(payments, keys), keys),
            keys,
            TOTALS_AGGS,
        )
    )
