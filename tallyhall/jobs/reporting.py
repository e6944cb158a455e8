"""Write the chart source tables and the data quality summary in a single run."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from tallyhall.operators.columns import trim_headers
from tallyhall.operators.reshaping import union_all
from tallyhall.operators.validation import require_columns
from tallyhall.plans import audits, clients, customers, reports
from tallyhall.plans.cleaning import EnrichmentRules, accept_times
from tallyhall.plans.transactions import PreparedExports, require_non_empty_exports
from tallyhall.session import run_concurrently
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.layouts import LAYOUTS
from tallyhall.sources.scratch import materialize
from tallyhall.sources.stored import store
from tallyhall.sources.tables import Exports

log = logging.getLogger(__name__)

# The key columns that uniquely identify a row in each report.
REPORT_KEYS = {
    "outcome_by_postcode": ("postcode",),
    "avg_payments_by_postcode": ("postcode",),
    "lifetime_vs_spend": ("client_id", "postcode"),
    "matrix_cells": ("row_key", "column_key"),
    "correlation_lower_triangle": ("feature_a", "feature_b"),
    "quality_profile": ("column_name",),
}


def publish_reports(
    exports: Exports, output_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> dict[str, DataFrame]:
    """Overwrite each of the six reports in its own subdirectory and return them keyed by name."""
    spark = exports.payments.sparkSession
    exports = exports.transform(trim_headers).transform(
        accept_times, settings.time_format
    )
    for export_name, df in exports._asdict().items():
        require_columns(
            df,
            (field.name for field in LAYOUTS[export_name] if field.required),
            export_name,
        )
    require_non_empty_exports(exports)

    rules = EnrichmentRules.of(settings)
    prepared = PreparedExports.of(exports, rules).shared()
    dataset, correlations, profile = run_concurrently(
        spark,
        lambda: materialize(clients.dataset_of(prepared)),
        lambda: customers.compute_off_diagonal_correlations(
            customers.customer_rollup(exports.payments, rules)
        ),
        lambda: materialize(audits.profile_prepared_exports(prepared)),
    )
    report_dfs = {
        "outcome_by_postcode": reports.outcome_by_postcode(dataset),
        "avg_payments_by_postcode": reports.rank_postcodes_by_avg_payments(dataset),
        "lifetime_vs_spend": reports.lifetime_vs_spend(dataset),
        "matrix_cells": reports.build_spend_heat_map(dataset),
        "correlation_lower_triangle": correlations,
        "quality_profile": profile.drop("position"),
    }
    tasks = (
        partial(store, report_df, output_dir, name)
        for name, report_df in report_dfs.items()
    )
    stored_reports = dict(zip(report_dfs, run_concurrently(spark, *tasks)))
    for column_stats in (
        profile.orderBy(-profile["null_count"], "position").drop("position").take(10)
    ):
        log.info("Column %s (%s): %d null, a share of %.3f; %d distinct", *column_stats)
    return stored_reports


def list_figures(stored_reports: dict[str, DataFrame]) -> DataFrame:
    """Unpivot the reports to one row per numeric cell, with its row keys and value (``figure``)."""

    def unpivot_report(name: str, df: DataFrame) -> DataFrame:
        key_a, key_b, *_ = *REPORT_KEYS[name], "string(NULL)"
        measures = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        stack_args = ", ".join(
            f"'{measure}', double({measure})" for measure in measures
        )
        return df.selectExpr(
            f"'{name}' AS report",
            f"{key_a} AS key_a",
            f"{key_b} AS key_b",
            f"stack({len(measures)}, {stack_args}) AS (measure, figure)",
        )

    return union_all(unpivot_report(*report) for report in stored_reports.items())
