"""Jobs that clean the exports and write them out for downstream use."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.errors import DataValidationError
from tallyhall.operators.columns import (
    build_non_empty_expr,
    drop_columns_case_sensitive,
    quoted,
)
from tallyhall.operators.reshaping import local_table
from tallyhall.operators.sizes import reusable, ensure_parallelism
from tallyhall.operators.validation import require_rows
from tallyhall.plans.cleaning import EnrichmentRules, accept_times, clean, tidy
from tallyhall.plans.customers import prepare_unified
from tallyhall.plans.payments import (
    ANY_QUALITY_ISSUE,
    QUALITY_CHECKS,
    flag_quality_issues,
)
from tallyhall.session import run_concurrently
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.stored import store
from tallyhall.sources.tables import Exports

# Sample size for ruling out most non-empty columns early. Affects performance only, not results.
SAMPLE_ROWS = 1000


def prepare_primary(exports: Exports, output_dir: str) -> DataFrame:
    """Clean the three exports, drop their empty columns and write them out.

    Returns one row per table and column, with whether the column was kept and its non-null count.
    """
    spark = exports.payments.sparkSession
    table_specs = zip(exports._fields, exports, (clean, clean, tidy))
    tasks = (partial(_prune_and_store, *spec, output_dir) for spec in table_specs)
    return local_table(
        spark,
        (
            row
            for column_stats in run_concurrently(spark, *tasks)
            for row in column_stats
        ),
        "dataset string, column_name string, kept boolean, row_count bigint, non_null_count bigint",
    )


def store_unified(
    payments: DataFrame, output_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Prepare payments by customer account and write them to ``prepare_unified``."""
    require_rows(payments, "payments")
    payments = accept_times(payments, settings.time_format)
    prepared_df = prepare_unified(
        payments, EnrichmentRules.of(settings), settings.deny_list
    )
    return store(prepared_df, output_dir, "prepare_unified")


def quarantine_payments(
    payments: DataFrame, output_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write valid raw payments to ``sound_payments`` and the rest, flagged, to ``flawed_payments``."""
    flagged_df = reusable(
        flag_quality_issues(
            payments, EnrichmentRules.of(settings), settings.time_format
        )
    )
    valid_df = flagged_df.filter(f"NOT ({ANY_QUALITY_ISSUE})").drop(*QUALITY_CHECKS)
    invalid_df, _ = run_concurrently(
        payments.sparkSession,
        partial(
            store, flagged_df.filter(ANY_QUALITY_ISSUE), output_dir, "flawed_payments"
        ),
        partial(store, valid_df, output_dir, "sound_payments"),
    )
    return invalid_df


def _prune_and_store(
    dataset: str,
    raw: DataFrame,
    cleaner: Callable[[DataFrame], DataFrame],
    output_dir: str,
) -> list[tuple]:
    """Clean and write a table without its empty columns, then count non-null values in the output."""
    empty_columns = _find_empty_columns(dataset, raw, cleaner)
    cleaned_df = cleaner(ensure_parallelism(raw, "row_ord"))
    stored_df = store(
        drop_columns_case_sensitive(cleaned_df, empty_columns), output_dir, dataset
    )
    row_count, *counts = stored_df.select(
        F.count("*"), *map(_count_non_null, stored_df.columns)
    ).first()
    non_null_counts = empty_columns | dict(zip(stored_df.columns, counts))
    return [
        (dataset, name, name not in empty_columns, row_count, non_null_counts[name])
        for name in cleaned_df.columns
    ]


def _find_empty_columns(
    dataset: str, raw: DataFrame, cleaner: Callable[[DataFrame], DataFrame]
) -> dict[str, int]:
    """Return the columns that are empty in every row after cleaning, with their non-null counts.

    A column that is populated in the sample is kept regardless of the remaining rows. Only the
    other columns, which are mostly empty and cheap to read, need a full table scan.
    """

    def find_empty(df: DataFrame, names: Collection[str]) -> dict[str, int]:
        fields = [field for field in df.schema if field.name in names]
        agg_exprs = (
            F.struct(
                _count_non_null(field.name),
                F.expr(build_non_empty_expr(field.name, field.dataType)),
            )
            for field in fields
        )
        row_count, *stats = df.select(F.count("*"), *agg_exprs).first()
        if not row_count:
            raise DataValidationError(f"{dataset} is empty")
        return {
            field.name: count
            for field, (count, has_data) in zip(fields, stats)
            if not has_data
        }

    sample_df = cleaner(raw.coalesce(1).limit(SAMPLE_ROWS))
    candidates = find_empty(sample_df, set(sample_df.columns) - {"client_id"})
    return candidates and find_empty(cleaner(raw), candidates)


def _count_non_null(name: str) -> Column:
    return F.count(quoted(name))
