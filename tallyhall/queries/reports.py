"""Reporting tables for charts: outcomes, spend and loyalty by postcode and class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhall.jobs import reporting
from tallyhall.plans import reports
from tallyhall.queries.analysis import (
    client_summary,
    client_summary_corrected,
    model_dataset,
)
from tallyhall.settings import DEFAULT_SETTINGS, SERVICE_AREA, Settings
from tallyhall.sources.scratch import new_scratch_path
from tallyhall.sources.tables import read_exports

# Published reports exclude one service area district and include three neighbouring districts.
REPORTED_AREA = (
    *(code for code in SERVICE_AREA if code != "SE22"),
    "E14",
    "SE27",
    "SW16",
)


def outcome_by_postcode(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count active, cancelled and refunded clients per postcode."""
    return reports.outcome_by_postcode(client_summary(spark, data_dir, settings))


def outcome_by_class(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate outcomes and missed-payment rates by class type and weekday, with subtotals."""
    return reports.outcome_by_class(model_dataset(spark, data_dir, settings))


def avg_payments_by_postcode(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank postcodes by the average number of payments per client."""
    return reports.rank_postcodes_by_avg_payments(
        client_summary(spark, data_dir, settings)
    )


def lifetime_vs_spend(
    spark: SparkSession,
    data_dir: str,
    group: str = "postcode",
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return lifetime and spend for each paying client with a lifetime of at least one day."""
    return reports.lifetime_vs_spend(client_summary(spark, data_dir, settings), group)


def lifetime_spend_grid(
    spark: SparkSession,
    data_dir: str,
    months: int = 1,
    spend: int = 50,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Bin ``lifetime_vs_spend`` into a 2D histogram so it can be plotted for any number of clients."""
    points_df = lifetime_vs_spend(spark, data_dir, settings=settings)
    return reports.bin_lifetime_spend(points_df, months=months, spend=spend)


def matrix_cells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return heat map cells of mean client spend by postcode and class weekday."""
    return reports.build_spend_heat_map(model_dataset(spark, data_dir, settings))


def top_clients_by_postcode(
    spark: SparkSession,
    data_dir: str,
    top: int = 10,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the highest-spending clients in each postcode, counting each payment once."""
    return reports.top_clients_by_postcode(
        client_summary_corrected(spark, data_dir, settings), top
    )


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(postcodes=REPORTED_AREA),
) -> DataFrame:
    """Write the tables for five charts and the data quality summary, and list their metrics."""
    output_dir = output_dir or new_scratch_path(spark, "publish_reports")
    published_reports = reporting.publish_reports(
        read_exports(spark, data_dir), output_dir, settings
    )
    return reporting.list_figures(published_reports)
