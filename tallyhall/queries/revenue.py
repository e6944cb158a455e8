"""Revenue breakdowns and client retention, computed from deduplicated payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhall.plans import retention, revenue, survival
from tallyhall.queries.cleaning import latest_payments
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.layouts import LINKS
from tallyhall.sources.tables import read_table


def revenue_by_link(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate payments, clients, revenue and refunds by payment link."""
    links_df = read_table(spark, data_dir, LINKS)
    return revenue.revenue_by_link(latest_payments(spark, data_dir, settings), links_df)


def class_slot_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate demand and revenue by class type, weekday and time."""
    return revenue.class_slot_demand(latest_payments(spark, data_dir, settings))


def monthly_revenue_by_postcode(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate revenue and refunds by postcode and month, with the change and running total."""
    return revenue.monthly_revenue_by_postcode(
        latest_payments(spark, data_dir, settings)
    )


def refunds_by_class(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute refund frequency, amount and time to refund by class type and weekday."""
    return revenue.refunds_by_class(latest_payments(spark, data_dir, settings))


def cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the clients in each monthly cohort who are still paying in later months."""
    return retention.cohort_retention(latest_payments(spark, data_dir, settings))


def monthly_client_churn(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count new, retained, returned and lapsed clients per month."""
    return retention.monthly_client_churn(latest_payments(spark, data_dir, settings))


def payment_gaps(
    spark: SparkSession,
    data_dir: str,
    min_days: int = 60,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find gaps in each client's history long enough to indicate a missed monthly payment."""
    return retention.payment_gaps(latest_payments(spark, data_dir, settings), min_days)


def client_survival(
    spark: SparkSession,
    data_dir: str,
    inactivity_days: int = survival.INACTIVITY_DAYS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate the client survival curve in days, treating active clients as right-censored."""
    return survival.client_survival(
        latest_payments(spark, data_dir, settings), inactivity_days
    )
