"""Queries over raw CSV exports.

Here ``data_dir`` contains either CSV files, whose names identify their export type, or an
``export_files`` table that archives one such file per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhall.jobs import csv_intake
from tallyhall.plans import exports
from tallyhall.plans.exports import RECORD_KEY
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.csv_files import open_csv_files
from tallyhall.sources.layouts import PAYMENTS
from tallyhall.sources.scratch import new_scratch_path


def csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per CSV cell with its header. Records with too many fields are quarantined."""
    records = open_csv_files(spark, data_dir).records()
    csv_intake.quarantine(records, output_dir or new_scratch_path(spark, "csv_scan"))
    return exports.explode_cells(records).drop("export_kind")


def trim_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's raw column names and the normalized names used for matching."""
    return exports.get_header_mapping(open_csv_files(spark, data_dir).records())


def validate_exports(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that each file has records and its required columns; raise on failure if ``strict``."""
    statuses = exports.compute_file_statuses(
        exports.inspect_records(open_csv_files(spark, data_dir).records())
    )
    if strict:
        exports.require_valid_files(statuses)
    return statuses.select(
        "file_id",
        "export_kind",
        "record_count",
        "rejected_count",
        "missing_columns",
        "passed",
    )


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each export column from all its values, and flag empty columns."""
    return exports.infer_schema(open_csv_files(spark, data_dir).records())


def load_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load new files into one table per export type, and summarize those tables."""
    store = csv_intake.ExportStore(
        spark, output_dir or new_scratch_path(spark, "load_exports")
    )
    store.load(open_csv_files(spark, data_dir))
    return store.per_kind()


def load_payment_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all valid payment files to one typed table, matching columns by header."""
    output_dir = output_dir or new_scratch_path(spark, "load_payment_exports")
    return csv_intake.load_payments(open_csv_files(spark, data_dir), output_dir).select(
        *RECORD_KEY,
        "payment_id",
        "created",
        "refunded_at",
        "amount",
        "amount_refunded",
        "customer_id",
        "email",
        "customer_name",
        "link_id",
        "zip",
        "line_item",
        "checkout_line_item",
    )


def column_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's ID and refund, defaulting to 0 if its file has no refund column."""
    records = exports.filter_loadable_records(
        open_csv_files(spark, data_dir).records(), PAYMENTS
    )
    typed_payments = exports.build_typed_table(records, PAYMENTS)
    return typed_payments.select(*RECORD_KEY, "payment_id", "amount_refunded")


def drop_listed_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the payment files without deny-listed columns, and list the columns each retains."""
    output_dir = output_dir or new_scratch_path(spark, "drop_listed_columns")
    files = open_csv_files(spark, data_dir)
    return csv_intake.store_without_denied_columns(
        files, output_dir, settings.deny_list
    )


def exports_to_client_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Union the valid files from all venues, and write their transactions and client summary."""
    output_dir = output_dir or new_scratch_path(spark, "exports_to_client_summary")
    return csv_intake.summarize_clients(
        open_csv_files(spark, data_dir), output_dir, settings
    )


def exports_to_customer_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Union the valid payment files, and write the prepared payments and per-account roll-up."""
    output_dir = output_dir or new_scratch_path(spark, "exports_to_customer_rollup")
    return csv_intake.roll_up_customers(
        open_csv_files(spark, data_dir), output_dir, settings
    )
