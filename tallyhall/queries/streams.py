"""Backfills that replay a stored table through each streaming job in micro-batches to completion.

Rerun a backfill with the same ``output_dir`` to resume it. For live input, start the jobs in
``tallyhall.streaming`` on your own stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhall.plans.cleaning import EnrichmentRules, accept_times
from tallyhall.plans.loading import load_export_tables
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.layouts import PAYMENTS, SESSIONS
from tallyhall.sources.scratch import new_scratch_path
from tallyhall.sources.tables import EXPORT_FILES, has_table, read_table, get_table_path
from tallyhall.streaming import exports, payments, sessions
from tallyhall.streaming.running import (
    Sink,
    replay_as_stream,
    estimate_state_partitions,
)


def stream_export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each CSV export in a landing folder or archive once, and report its load status."""
    if has_table(spark, data_dir, EXPORT_FILES):
        files_stream, sink = _prepare_backfill(
            spark, data_dir, output_dir, EXPORT_FILES, DEFAULT_SETTINGS
        )
        job = exports.stream_csv_archive(files_stream, sink)
    else:
        job = exports.stream_csv_folder(
            spark, data_dir, Sink(output_dir or new_scratch_path(spark, "stream"))
        )
    return job.finish().selectExpr(
        "file_id", "export_kind", "passed AS loaded", "records_stored", "filled_cells"
    )


def stream_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Clean the payments stream, join it to the static links and sessions, and enrich it."""
    payments_stream, sink = _prepare_backfill(
        spark, data_dir, output_dir, PAYMENTS, settings
    )
    _, *static_tables = load_export_tables(spark, data_dir, settings)
    return payments.follow_transactions(
        payments_stream, *static_tables, sink, EnrichmentRules.of(settings)
    ).finish()


def stream_client_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally update each client's totals, outcome and label as payments arrive."""
    payments_stream, sink = _prepare_backfill(
        spark, data_dir, output_dir, PAYMENTS, settings
    )
    _, *static_tables = load_export_tables(spark, data_dir, settings)
    return payments.follow_client_summary(
        payments_stream, *static_tables, sink, EnrichmentRules.of(settings)
    ).finish()


def stream_customer_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally update each customer's rollup, including the exact median, as payments arrive."""
    payments_stream, sink = _prepare_backfill(
        spark, data_dir, output_dir, PAYMENTS, settings
    )
    return payments.follow_customer_rollup(
        payments_stream, sink, EnrichmentRules.of(settings)
    ).finish()


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally update daily revenue per class type as new and updated payments arrive."""
    payments_stream, sink = _prepare_backfill(
        spark, data_dir, output_dir, PAYMENTS, settings
    )
    return payments.follow_daily_revenue(
        payments_stream, sink, EnrichmentRules.of(settings)
    ).finish()


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Track how many incoming payments are missing required values, per payment month."""
    payments_stream, sink = _prepare_backfill(
        spark, data_dir, output_dir, PAYMENTS, settings
    )
    return payments.stream_quality_metrics(
        payments_stream, sink, EnrichmentRules.of(settings)
    ).finish()


def stream_distinct_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Deduplicate the checkout sessions stream, regardless of how late duplicates arrive."""
    sessions_stream, sink = _prepare_backfill(
        spark, data_dir, output_dir, SESSIONS, settings
    )
    return sessions.follow_distinct_sessions(sessions_stream, sink).finish()


def stream_checkout_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join payments to sessions opened up to a day earlier, regardless of arrival order."""
    payments_stream, sink = _prepare_backfill(
        spark, data_dir, output_dir, PAYMENTS, settings
    )
    sessions_stream, _ = _prepare_backfill(
        spark, data_dir, sink.output_dir, SESSIONS, settings
    )
    return sessions.follow_checkout_matches(
        payments_stream, sessions_stream, sink
    ).finish()


def _prepare_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table: str,
    settings: Settings,
) -> tuple[DataFrame, Sink]:
    num_partitions = estimate_state_partitions(read_table(spark, data_dir, table))
    sink = Sink(
        output_dir or new_scratch_path(spark, "stream"), partitions=num_partitions
    )
    source_stream = replay_as_stream(
        spark, get_table_path(data_dir, table), sink.path(f"landing/{table}")
    )
    return accept_times(source_stream, settings.time_format), sink
