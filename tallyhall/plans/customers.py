"""Account-level (``customer_id``) analysis. Requires only the payments export."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhall.functions.outcomes import lifetime_months
from tallyhall.operators import columns, groups
from tallyhall.operators.correlation import (
    compute_pairwise_correlations,
    to_symmetric_matrix,
)
from tallyhall.operators.medians import aggregate_with_median
from tallyhall.operators.sizes import ensure_parallelism
from tallyhall.plans.cleaning import (
    CLASS_COLUMNS,
    DEFAULT_RULES,
    TIME_COLUMNS,
    EnrichmentRules,
    enrich_payments,
    tidy,
)
from tallyhall.plans.totals import TOTALS_AGGS, to_partial_totals
from tallyhall.settings import DenyList
from tallyhall.sources.layouts import PAYMENTS, get_column_header

NUMERIC_COLUMNS = (
    "payments_count",
    "lifetime_months",
    "total_amount_paid",
    "monthly_payment",
)
CATEGORICAL_COLUMNS = ("postcode_outward", *CLASS_COLUMNS)
ACCOUNT_AGGS = {
    **TOTALS_AGGS,
    **dict.fromkeys(CATEGORICAL_COLUMNS, "min"),
    "payment_rows": "sum",
}

UNIFIED_COLUMNS = (
    "row_ord",
    "payment_id",
    *TIME_COLUMNS,
    "amount",
    "amount_refunded",
    "customer_id",
    "checkout_line_item",
    *CLASS_COLUMNS,
    "postcode_outward",
)

_CHECKOUT_TEXT_COLUMN = "checkout_line_item"


def prepare_unified(
    payments: DataFrame,
    rules: EnrichmentRules = DEFAULT_RULES,
    deny_list: DenyList = DenyList(),
) -> DataFrame:
    """Clean and enrich payments, fill in class details for renewals and drop denied columns.

    Renewals have no checkout text, so they are filled with the account's first non-null
    checkout text.
    """
    prepared = clean_accounts(payments)
    if {"customer_id", _CHECKOUT_TEXT_COLUMN} <= set(prepared.columns):
        prepared = columns.add_optimizer_barrier(
            prepared, ["customer_id", _CHECKOUT_TEXT_COLUMN]
        )
        prepared = groups.fill_nulls_from_group(
            prepared, "customer_id", _CHECKOUT_TEXT_COLUMN, "row_ord"
        )
    prepared = enrich_payments(
        prepared, rules, _CHECKOUT_TEXT_COLUMN, "postcode_outward"
    )
    denied_columns = [
        name
        for name in prepared.columns
        if get_column_header(PAYMENTS, name) in deny_list
    ]
    return columns.drop_columns_case_sensitive(prepared, denied_columns)


def build_account_partials(
    payments: DataFrame, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Convert each raw payment to a partial aggregate for the account rollup.

    Skips the join that fills in checkout text. That join only copies an account's first text,
    so it cannot change the account's first class details.
    """
    return _to_account_partials(
        enrich_payments(
            clean_accounts(payments), rules, _CHECKOUT_TEXT_COLUMN, "postcode_outward"
        )
    )


def _to_account_partials(prepared: DataFrame) -> DataFrame:
    prepared = columns.add_missing_columns(
        prepared, dict.fromkeys(CATEGORICAL_COLUMNS, "string(NULL)")
    )
    tagged = groups.tag_with_order(prepared, CATEGORICAL_COLUMNS, "row_ord")
    partials = to_partial_totals(
        tagged, ["customer_id", "amount", *CATEGORICAL_COLUMNS]
    )
    return partials.selectExpr("*", "1L AS payment_rows")


def roll_up_accounts(partials: DataFrame) -> DataFrame:
    """Aggregate ``build_account_partials`` output by account. Null account IDs form one group."""
    accounts = aggregate_with_median(
        partials,
        ["customer_id"],
        ACCOUNT_AGGS,
        value="amount",
        weight="payment_rows",
        name="monthly_payment",
    )
    return groups.drop_order_tags(accounts, CATEGORICAL_COLUMNS).select(
        "customer_id",
        "payments_count",
        "first_payment",
        "last_payment",
        "total_amount_paid",
        "monthly_payment",
        *CATEGORICAL_COLUMNS,
        lifetime_months("first_payment", "last_payment").alias("lifetime_months"),
    )


def customer_rollup(
    payments: DataFrame, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Compute count, lifetime, spend, median payment and first postcode and class per account."""
    return roll_up_accounts(build_account_partials(payments, rules))


def rollup_of_unified(
    unified: DataFrame, payments: DataFrame, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``customer_rollup`` from stored ``prepare_unified`` output to avoid reparsing text.

    Falls back to the raw ``payments`` if a column is missing, e.g. because of a deny list.
    """
    if set(UNIFIED_COLUMNS) <= set(unified.columns):
        return roll_up_accounts(_to_account_partials(unified))
    return customer_rollup(payments, rules)


def compute_feature_correlations(rollup: DataFrame) -> DataFrame:
    """Compute the correlation of each unordered pair of numeric or categorical account features."""
    return compute_pairwise_correlations(rollup, NUMERIC_COLUMNS, CATEGORICAL_COLUMNS)


def compute_off_diagonal_correlations(rollup: DataFrame) -> DataFrame:
    """Return ``compute_feature_correlations`` without the diagonal."""
    return (
        compute_feature_correlations(rollup)
        .filter("position_a > position_b")
        .drop("pair_count")
    )


def correlation_matrix(rollup: DataFrame) -> DataFrame:
    """Return ``compute_feature_correlations`` for every ordered pair, including the diagonal."""
    return to_symmetric_matrix(compute_feature_correlations(rollup)).drop("pair_count")


def clean_accounts(payments: DataFrame) -> DataFrame:
    """Parse timestamps and normalize account IDs and checkout text. Idempotent."""
    parsed = columns.parse_timestamps(
        tidy(ensure_parallelism(payments, "row_ord")), TIME_COLUMNS
    )
    return columns.blanks_to_null(parsed, ["customer_id", _CHECKOUT_TEXT_COLUMN])
