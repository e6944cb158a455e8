"""Main analysis queries: transactions, client and account roll-ups, and the full pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhall.jobs.analysis import describe_results, run_analysis
from tallyhall.jobs.preparation import store_unified
from tallyhall.operators.columns import select_existing_columns
from tallyhall.plans import clients, customers
from tallyhall.plans import transactions as joins
from tallyhall.plans.cleaning import EnrichmentRules, clean, tidy
from tallyhall.plans.clients import CLIENT_KEYS
from tallyhall.plans.loading import (
    load_export_tables,
    load_payments_table,
    load_sessions_table,
)
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.layouts import LINKS
from tallyhall.sources.scratch import new_scratch_path
from tallyhall.sources.tables import read_exports, read_payments, read_table


def analytics_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the full analysis, write its eight outputs, and return the size and total of each."""
    output_dir = output_dir or new_scratch_path(spark, "analytics_run")
    results = run_analysis(spark, *read_exports(spark, data_dir), output_dir, settings)
    return describe_results(results)


def distinct_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate checkout sessions by link, client and start time, with source row counts."""
    return joins.distinct_sessions(load_sessions_table(spark, data_dir, settings))


def join_payment_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to every matching link row (the first join in ``transactions``)."""
    link_names = joins.get_link_names(read_table(spark, data_dir, LINKS))
    joined = joins.join_links(read_payments(spark, data_dir), link_names)
    return joined.select("row_ord", "payment_id", "link_id", "link_name")


def join_checkout_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join payments to sessions on link and client (the second join in ``transactions``)."""
    session_starts = distinct_sessions(spark, data_dir, settings)
    joined = joins.join_sessions(
        clean(load_payments_table(spark, data_dir, settings)), session_starts
    )
    return joined.select("row_ord", "link_id", "client_id", "session_created")


def transactions(
    spark: SparkSession,
    data_dir: str,
    rules: EnrichmentRules | None = None,
    all_columns: bool = False,
    match_nulls: bool = True,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join payments to their links and checkout sessions, adding postcode district and class.

    A payment is repeated for each matching link row and session time. ``all_columns`` includes
    the remaining non-empty payment columns. With ``match_nulls`` (the default), a payment with a
    null client ID matches every session on its link that also has a null client ID. ``rules``
    overrides the enrichment rules in ``settings``.
    """
    exports = load_export_tables(spark, data_dir, settings)
    joins.require_non_empty_exports(exports)
    rules = rules or EnrichmentRules.of(settings)
    if all_columns:
        return joins.build_full_transactions(exports, rules, match_nulls)
    joined = joins.transactions(exports, rules, match_nulls)
    return select_existing_columns(joined, joins.TRANSACTION_COLUMNS)


def transactions_first_session(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per payment, with its link name and earliest checkout session."""
    return joins.with_first_session(
        load_export_tables(spark, data_dir, settings)
    ).select(
        "row_ord",
        "payment_id",
        "created",
        "amount",
        "client_id",
        "link_id",
        "link_name",
        "session_created",
        "session_count",
    )


def client_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute lifetime, spend, outcome and missed-payment label per client and postcode."""
    return clients.client_summary(
        load_export_tables(spark, data_dir, settings), EnrichmentRules.of(settings)
    )


def client_summary_corrected(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the client summary, counting each payment once and including one-digit districts."""
    payments = load_payments_table(spark, data_dir, settings)
    return clients.build_corrected_client_summary(payments, settings.postcodes)


def lifetime_months(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each client's lifetime in months, with their first and last payment timestamps."""
    summary = client_summary(spark, data_dir, settings)
    return summary.select(
        *CLIENT_KEYS, "first_payment", "last_payment", "lifetime_months"
    )


def client_outcome(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each client's outcome and the payment count and refund total that determine it."""
    summary = client_summary(spark, data_dir, settings)
    return summary.select(*CLIENT_KEYS, "payments_count", "refunded_amount", "outcome")


def missed_payment_flag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the models' target label and the payment count and refund total that determine it."""
    summary = client_summary(spark, data_dir, settings)
    return summary.select(
        *CLIENT_KEYS, "payments_count", "refunded_amount", "missed_payment"
    )


def client_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return median payment and first class per client, including those outside the service area."""
    return clients.build_client_features(
        load_export_tables(spark, data_dir, settings), EnrichmentRules.of(settings)
    )


def model_dataset(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the client summary with each client's median payment and first class."""
    return clients.model_dataset(
        load_export_tables(spark, data_dir, settings), EnrichmentRules.of(settings)
    )


def load_unified_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw payments for the account-level analysis, converting NaN to null."""
    return tidy(read_payments(spark, data_dir))


def prepare_unified(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Clean payments by account and write them. Renewals inherit their account's first class."""
    output_dir = output_dir or new_scratch_path(spark, "prepare_unified")
    unified = store_unified(read_payments(spark, data_dir), output_dir, settings)
    return select_existing_columns(unified, customers.UNIFIED_COLUMNS)


def customer_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute payment count, lifetime, spend, median payment and first class per account.

    Guest payments are grouped into a single row.
    """
    return customers.customer_rollup(
        load_payments_table(spark, data_dir, settings), EnrichmentRules.of(settings)
    )
