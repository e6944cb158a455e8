"""Identity resolution queries that map clients and accounts to payers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhall.plans import identity
from tallyhall.plans.loading import load_payments_table
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.tables import read_payments


def identity_crosswalk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map clients to the accounts they pay through, flagging mappings that are not one-to-one."""
    return identity.identity_crosswalk(load_payments_table(spark, data_dir, settings))


def resolve_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve emails and names connected by shared accounts to a single payer."""
    return identity.resolve_identities(read_payments(spark, data_dir))


def payer_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute lifetime, spend and outcome per payer, so an email change does not count as churn."""
    return identity.payer_summary(load_payments_table(spark, data_dir, settings))
