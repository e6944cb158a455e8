"""Client lifetime and churn outcome labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhall.functions.times import DAYS_PER_MONTH, whole_days_between

OUTCOMES = ("Active", "Cancelled", "Refunded")


def lifetime_months(first_payment: Column | str, last_payment: Column | str) -> Column:
    """Convert whole days from first to last payment into 30-day months, to two decimal places."""
    return F.round(whole_days_between(first_payment, last_payment) / DAYS_PER_MONTH, 2)


def outcome(payments_count: Column, refunded_amount: Column) -> Column:
    """Return ``Refunded`` for a single refunded payment, ``Cancelled`` for several with no refund.

    All other clients are ``Active``. These labels are business-defined and do not depend on dates.
    """
    return (
        F.when((payments_count == 1) & (refunded_amount > 0), "Refunded")
        .when((payments_count > 1) & (refunded_amount == 0), "Cancelled")
        .otherwise("Active")
    )


def missed_payment(payments_count: Column, refunded_amount: Column) -> Column:
    """Return the target label: 1 if the client has any refund or exactly one payment."""
    return ((refunded_amount > 0) | (payments_count == 1)).cast("int")
