"""Queries that run each cleaning and extraction step in isolation, to inspect its output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.functions import postcodes, schedule, times
from tallyhall.jobs import preparation
from tallyhall.operators import columns, groups
from tallyhall.plans import cleaning, payments
from tallyhall.plans.cleaning import (
    CLASS_COLUMNS,
    CLEAN_PAYMENT_COLUMNS,
    TIME_COLUMNS,
    EnrichmentRules,
)
from tallyhall.plans.loading import load_export_tables, load_payments_table
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.scratch import new_scratch_path
from tallyhall.sources.tables import read_payments, read_sessions


def prepare_primary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Clean and write the three exports, and report which columns were retained."""
    output_dir = output_dir or new_scratch_path(spark, "prepare_primary")
    return preparation.prepare_primary(
        load_export_tables(spark, data_dir, settings), output_dir
    )


def clean_payments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return payments with parsed timestamps, normalized email and name, and derived client ID."""
    contact_defaults = dict.fromkeys(["email", "customer_name"], "string(NULL)")
    cleaned = cleaning.clean(load_payments_table(spark, data_dir, settings))
    return columns.select_existing_columns(
        columns.add_missing_columns(cleaned, contact_defaults), CLEAN_PAYMENT_COLUMNS
    )


def latest_payments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the most recently exported version of each payment, with its postcode and class."""
    latest = payments.latest_payments(
        load_payments_table(spark, data_dir, settings), EnrichmentRules.of(settings)
    )
    latest = latest.drop("email", "customer_name")
    return columns.select_existing_columns(
        latest, [*CLEAN_PAYMENT_COLUMNS, "postcode", *CLASS_COLUMNS]
    )


def parse_timestamps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse payment and refund timestamps.

    Values that match neither the export format nor a format allowed by ``settings`` become null.
    """
    parsed = columns.parse_timestamps(
        load_payments_table(spark, data_dir, settings), TIME_COLUMNS
    )
    return columns.select_existing_columns(parsed, ["row_ord", *TIME_COLUMNS])


def parse_mixed_timestamps(
    spark: SparkSession, data_dir: str, fallback_format: str = times.DAY_FIRST_FORMAT
) -> DataFrame:
    """Parse payment and refund times to UTC, also accepting ISO 8601 and ``fallback_format``."""
    parsed = cleaning.accept_times(read_payments(spark, data_dir), fallback_format)
    return columns.select_existing_columns(parsed, ["row_ord", *TIME_COLUMNS])


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim account IDs and checkout line items, replacing blanks and placeholders with null."""
    text_columns = ["customer_id", "checkout_line_item"]
    cleaned = columns.blanks_to_null(read_payments(spark, data_dir), text_columns)
    return columns.select_existing_columns(cleaned, ["row_ord", *text_columns])


def standardize_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the email and name of each checkout session for matching."""
    cleaned = cleaning.standardize_customer(read_sessions(spark, data_dir))
    return columns.select_existing_columns(
        cleaned, ["session_id", "email", "customer_name"]
    )


def client_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each checkout session's client ID from its email, falling back to name, then null."""
    return cleaning.clean(read_sessions(spark, data_dir)).select(
        "session_id", "client_id"
    )


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop payment columns that contain only nulls and zeros, or only false."""
    return columns.drop_empty_columns(cleaning.tidy(read_payments(spark, data_dir)))


def select_available(
    spark: SparkSession,
    data_dir: str,
    wanted: Sequence[str] = ("link_id", "client_id", "created", "session_id"),
) -> DataFrame:
    """Select the ``wanted`` columns that exist in the sessions export, in the given order."""
    return columns.select_existing_columns(read_sessions(spark, data_dir), wanted)


def drop_null_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep payments with a non-null client ID and postcode, as the client summary requires."""
    keys = ["client_id", "postcode"]
    enriched = cleaning.enrich_payments(
        cleaning.clean(read_payments(spark, data_dir)), EnrichmentRules.of(settings)
    )
    return cleaning.filter_derived_not_null(enriched, keys).select("row_ord", *keys)


def enrich_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the class weekday, time and type from each payment's line item."""
    enriched = cleaning.enrich_class(read_payments(spark, data_dir), "line_item")
    return enriched.select("row_ord", *CLASS_COLUMNS)


def extract_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first weekday from each payment's checkout line item."""
    class_day = schedule.weekday("checkout_line_item")
    return read_payments(spark, data_dir).select(
        "row_ord", class_day.alias("class_day")
    )


def extract_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first am/pm time from each payment's checkout line item."""
    class_time = schedule.time_of_day("checkout_line_item")
    return read_payments(spark, data_dir).select(
        "row_ord", class_time.alias("class_time")
    )


def classify_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each payment's checkout line item as an ``ASC`` class or other."""
    class_type = schedule.class_type("checkout_line_item")
    return read_payments(spark, data_dir).select(
        "row_ord", class_type.alias("class_type")
    )


def outward_postcode(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract the district from each payment's card postcode, or null outside the service area."""
    district = postcodes.outward_postcode("zip", settings.postcodes)
    return load_payments_table(spark, data_dir, settings).select(
        "row_ord", district.alias("postcode")
    )


def repair_postcodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each payment's standard and repaired district, flagging those the repair recovers."""
    districts = load_payments_table(spark, data_dir, settings).select(
        "row_ord",
        postcodes.outward_postcode("zip", settings.postcodes).alias("postcode"),
        postcodes.repaired_postcode("zip", settings.postcodes).alias(
            "repaired_postcode"
        ),
    )
    return districts.selectExpr(
        "*", "postcode IS NULL AND repaired_postcode IS NOT NULL AS recovered"
    )


def first_value_per_key(
    spark: SparkSession, data_dir: str, group: str = "client_id", target: str = "zip"
) -> DataFrame:
    """Return the lookup used by ``fill_from_group``: by default, each client's first postcode."""
    df = _load_fill_input(spark, data_dir, group, target)
    return groups.get_first_value_per_key(df, group, target, "row_ord")


def fill_from_group(
    spark: SparkSession, data_dir: str, group: str = "client_id", target: str = "zip"
) -> DataFrame:
    """Fill nulls in ``target`` with the group's first value (by default, postcodes per client)."""
    df = _load_fill_input(spark, data_dir, group, target).withColumn(
        "had_gap", F.isnull(target)
    )
    return groups.fill_nulls_from_group(df, group, target, "row_ord").selectExpr(
        "row_ord",
        group,
        f"{target} AS filled_{target}",
        f"had_gap AND {target} IS NOT NULL AS was_filled",
    )


def _load_fill_input(
    spark: SparkSession, data_dir: str, group: str, target: str
) -> DataFrame:
    cleaned = columns.blanks_to_null(
        cleaning.clean(read_payments(spark, data_dir)), [target]
    )
    return columns.add_optimizer_barrier(cleaned, [group, target])
