"""Checkout conversion, attribution and abandonment queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhall.functions.times import SECONDS_PER_DAY
from tallyhall.plans import checkouts
from tallyhall.plans.loading import load_payments_table, load_sessions_table
from tallyhall.settings import DEFAULT_SETTINGS, Settings


def checkout_conversion(
    spark: SparkSession,
    data_dir: str,
    window_seconds: int = SECONDS_PER_DAY,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the checkout sessions per link whose client then pays within ``window_seconds``."""
    return checkouts.compute_checkout_conversion(
        *_load_payments_and_sessions(spark, data_dir, settings), window_seconds
    )


def payment_last_session(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Attribute each payment to its client's last session on that link and compute the delay."""
    return checkouts.attribute_to_last_session(
        *_load_payments_and_sessions(spark, data_dir, settings)
    )


def abandoned_checkouts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List known clients who opened a link's checkout but never paid through it, for follow-up."""
    return checkouts.abandoned_checkouts(
        *_load_payments_and_sessions(spark, data_dir, settings)
    )


def _load_payments_and_sessions(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    return load_payments_table(spark, data_dir, settings), load_sessions_table(
        spark, data_dir, settings
    )
