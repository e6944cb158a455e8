"""Readers for previously ingested exports, stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhall.session import run_concurrently
from tallyhall.sources.folders import Folder
from tallyhall.sources.layouts import LINKS, PAYMENTS, SESSIONS

UPDATES = "payment_updates"
EXPORT_FILES = "export_files"


class Exports(NamedTuple):
    """The three raw input tables of an analysis. ``payments.row_ord`` defines the row order."""

    payments: DataFrame
    checkout_sessions: DataFrame
    payment_links: DataFrame

    def transform(self, func: Callable[..., DataFrame], *args: object) -> Exports:
        """Apply the same transformation to all three tables."""
        return Exports(*(func(table, *args) for table in self))


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Folder(spark, data_dir).has(f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAYMENTS)


def read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SESSIONS)


def read_exports(spark: SparkSession, data_dir: str) -> Exports:
    readers = (
        partial(read_table, spark, data_dir, name)
        for name in (PAYMENTS, SESSIONS, LINKS)
    )
    return Exports(*run_concurrently(spark, *readers))
