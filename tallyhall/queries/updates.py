"""Incremental table updates from later exports. Rerun with the same ``output_dir`` to resume."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhall.jobs import updates
from tallyhall.jobs.publishing import MonthlyTransactions
from tallyhall.plans import versions
from tallyhall.plans.cleaning import EnrichmentRules
from tallyhall.plans.loading import load_export_tables, load_payments_table, load_table
from tallyhall.plans.transactions import JoinFanout
from tallyhall.session import run_concurrently
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.scratch import new_scratch_path
from tallyhall.sources.tables import UPDATES


def upsert_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert payment updates into a stored table that holds the latest version of each payment."""
    payments = updates.CurrentPayments(
        spark, output_dir or new_scratch_path(spark, "upsert_payments")
    )
    payments.start_from(load_payments_table(spark, data_dir, settings))
    payments.catch_up(load_table(spark, data_dir, UPDATES, settings), batches)
    return payments.table.read().select(
        "payment_id",
        "origin",
        "source_ord",
        "exported_at",
        "created",
        "amount",
        "amount_refunded",
        "client_id",
        "link_id",
        "zip",
        "payment_status",
    )


def refresh_client_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the client summary, then recompute only the clients affected by each update batch."""
    output_dir = output_dir or new_scratch_path(spark, "refresh_client_summary")
    exports = load_export_tables(spark, data_dir, settings)
    payments = updates.CurrentPayments(spark, output_dir)
    fanout, _ = run_concurrently(
        spark,
        JoinFanout.of(exports).stored,
        partial(payments.start_from, exports.payments),
    )
    summary = updates.IncrementalSummary(
        payments, fanout, output_dir, EnrichmentRules.of(settings)
    )
    summary.catch_up()
    updates_df = load_table(spark, data_dir, UPDATES, settings)
    payments.catch_up(updates_df, batches, after_each=summary.catch_up)
    return summary.table.read()


def outcome_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the clients who are added, removed or relabelled when the updates are merged."""
    updates_df = load_table(spark, data_dir, UPDATES, settings)
    exports = load_export_tables(spark, data_dir, settings)
    return versions.outcome_changes(exports, updates_df, EnrichmentRules.of(settings))


def publish_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write transactions in monthly partitions, rebuild only the latest, and describe the result."""
    output_dir = output_dir or new_scratch_path(spark, "publish_transactions")
    exports = load_export_tables(spark, data_dir, settings)
    transactions = MonthlyTransactions(
        spark, f"{output_dir}/transactions", EnrichmentRules.of(settings)
    )
    transactions.publish_all(exports)
    if latest_month := transactions.latest_month():
        transactions.publish_month(exports, latest_month)
    return transactions.describe()
