"""Approximate aggregations, for cases where exact results do not justify the shuffle cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhall.plans import estimates
from tallyhall.plans.cleaning import EnrichmentRules
from tallyhall.plans.loading import load_payments_table
from tallyhall.queries.analysis import client_summary
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.tables import read_exports, read_payments


def approx_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null and approximate distinct counts for every column of the three raw exports."""
    return estimates.profile_exports(read_exports(spark, data_dir))


def approx_monthly_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's median payment using bounded memory."""
    return estimates.estimate_median_payments(read_payments(spark, data_dir))


def approx_spend_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate percentiles of client spend and lifetime, per postcode and overall."""
    return estimates.estimate_spend_quantiles(client_summary(spark, data_dir, settings))


def approx_active_clients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate monthly, rolling three-month and cumulative paying client counts per postcode."""
    return estimates.active_clients(
        load_payments_table(spark, data_dir, settings), EnrichmentRules.of(settings)
    )
