"""Data quality checks and profiles that catch problems in the exports before they affect results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhall.jobs import preparation
from tallyhall.operators import validation
from tallyhall.operators.reshaping import union_all
from tallyhall.plans import audits, exports
from tallyhall.plans.cleaning import EnrichmentRules
from tallyhall.plans.loading import load_export_tables
from tallyhall.plans.payments import QUALITY_CHECKS
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.csv_files import open_csv_files
from tallyhall.sources.scratch import new_scratch_path
from tallyhall.sources.tables import read_exports, read_payments


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CSV export files and records affected by each missing required header."""
    records_df = open_csv_files(spark, data_dir).records()
    return exports.summarize_missing_headers(
        exports.compute_file_statuses(exports.inspect_records(records_df))
    )


def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each of the three exports and whether it is non-empty."""
    tables = read_exports(spark, data_dir)._asdict()
    return union_all(
        validation.check_non_empty(df, name) for name, df in tables.items()
    )


def check_unique_key(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count duplicates of each join and aggregation key. With ``strict``, fail on any duplicate."""
    return audits.check_key_uniqueness(read_exports(spark, data_dir), strict)


def quality_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile the data type, nulls and exact distinct count of each transactions column."""
    return _load_transactions_profile(spark, data_dir, settings).drop("position")


def top_null_columns(
    spark: SparkSession,
    data_dir: str,
    top: int = 10,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the transactions columns with the most nulls."""
    return audits.get_top_null_columns(
        _load_transactions_profile(spark, data_dir, settings), top
    )


def quarantine_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write valid and invalid payments separately and return each invalid one's check results."""
    output_dir = output_dir or new_scratch_path(spark, "quarantine_payments")
    invalid_df = preparation.quarantine_payments(
        read_payments(spark, data_dir), output_dir, settings
    )
    return invalid_df.select("row_ord", "payment_id", *QUALITY_CHECKS)


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much join fan-out in ``transactions`` inflates payment counts and totals per link."""
    return audits.compute_join_fanout(read_exports(spark, data_dir))


def unmatched_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unused links, and links in payments or sessions that are missing from the links export."""
    return audits.find_unmatched_links(read_exports(spark, data_dir))


def unparsed_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items missing a parseable weekday or time, and count the payments each affects."""
    return audits.find_unparsed_line_items(read_payments(spark, data_dir))


def _load_transactions_profile(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return audits.profile_transactions(
        load_export_tables(spark, data_dir, settings), EnrichmentRules.of(settings)
    )
