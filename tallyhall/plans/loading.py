"""Load the stored exports using the configured timestamp format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhall.plans.cleaning import accept_times
from tallyhall.settings import Settings
from tallyhall.sources.layouts import PAYMENTS, SESSIONS
from tallyhall.sources.tables import Exports, read_exports, read_table


def load_table(
    spark: SparkSession, data_dir: str, name: str, settings: Settings
) -> DataFrame:
    return accept_times(read_table(spark, data_dir, name), settings.time_format)


def load_payments_table(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return load_table(spark, data_dir, PAYMENTS, settings)


def load_sessions_table(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return load_table(spark, data_dir, SESSIONS, settings)


def load_export_tables(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Exports:
    return read_exports(spark, data_dir).transform(accept_times, settings.time_format)
