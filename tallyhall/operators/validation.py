"""Table-level validation. ``check_*`` functions return a report; ``require_*`` raise on failure."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.errors import DataValidationError
from tallyhall.operators.columns import quoted


def missing_columns(table: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the sorted names of required columns that are missing from the table."""
    return sorted(set(required).difference(table.columns))


def require_columns(table: DataFrame, required: Iterable[str], dataset: str) -> None:
    """Raise an error listing any missing required columns. Reads only the schema."""
    if missing := missing_columns(table, required):
        raise DataValidationError(
            f"{dataset} lacks required columns: {', '.join(missing)}"
        )


def require_rows(table: DataFrame, dataset: str) -> None:
    """Raise an error if the table has no rows or no columns. Reads at most one row."""
    if not table.columns or table.isEmpty():
        raise DataValidationError(f"{dataset} is empty")


def check_non_empty(table: DataFrame, dataset: str) -> DataFrame:
    """Return a single-row report with the row count and whether the table is non-empty."""
    return table.agg(
        F.lit(dataset).alias("dataset"),
        F.count("*").alias("row_count"),
        ((F.count("*") > 0) & F.lit(bool(table.columns))).alias("passed"),
    )


def check_unique_key(
    table: DataFrame, keys: Sequence[str], dataset: str, strict: bool = False
) -> DataFrame:
    """Return a single-row report counting duplicates, i.e. rows beyond the first for each key.

    Null keys compare equal. With ``strict``, the check runs eagerly and raises on any duplicate.
    """
    report = (
        table.groupBy(*map(quoted, keys))
        .agg(F.count("*").alias("_rows"))
        .agg(
            F.lit(dataset).alias("dataset"),
            F.lit(",".join(keys)).alias("key_columns"),
            F.expr("coalesce(sum(_rows), 0) AS row_count"),
            F.expr("coalesce(sum(_rows - 1), 0) AS violations"),
        )
        .selectExpr("*", "violations = 0 AS passed")
    )
    if strict and (violations := report.first().violations):
        raise DataValidationError(
            f"{dataset} repeats its key ({', '.join(keys)}) in {violations} rows"
        )
    return report
