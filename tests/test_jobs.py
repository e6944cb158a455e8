"""Test batch job outputs, idempotent reruns and recovery after interruption."""

import csv
import logging
from datetime import datetime
from pathlib import Path

import pytest

from tallyhall import DataValidationError, Settings
from tallyhall.functions.csv_text import NULL_TOKENS
from tallyhall.jobs.analysis import RESULTS, run_analysis
from tallyhall.jobs.publishing import MonthlyTransactions
from tallyhall.jobs.reporting import REPORT_KEYS
from tallyhall.plans.payments import QUALITY_CHECKS
from tallyhall.plans.transactions import TRANSACTION_COLUMNS
from tallyhall.queries import analysis, cleaning, quality, reports, updates
from tallyhall.queries.sql import has_sql
from tallyhall.session import temporary_settings
from tallyhall.sources.layouts import LAYOUTS
from tallyhall.sources.stored import read_stored_table
from tallyhall.sources.tables import read_exports, read_payments
from tests.awkward import write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    query_expected_rows,
    rows_of,
    stopped_at,
    written_plans,
)

SMALL_FOREST_SETTINGS = Settings(forest_trees=5)


def test_analysis_preserves_results_and_resumes_after_training_failure(
    spark, awkward_dir, tiny_dir, tmp_path, caplog
):
    def run(settings=SMALL_FOREST_SETTINGS):
        return run_analysis(
            spark, *read_exports(spark, awkward_dir), str(tmp_path), settings
        )

    def list_completed_outputs():
        return [marker.parts[-3] for marker in tmp_path.glob("*/*/_SUCCESS")]

    with stopped_at("holdout_scores/snapshot_0_1"):
        run()
    assert set(RESULTS) - set(list_completed_outputs()) == {"train_and_evaluate"}

    with caplog.at_level(logging.INFO, "tallyhall"):
        results = run()
    assert len(list_completed_outputs()) == len(set(list_completed_outputs()))
    assert results["train_and_evaluate"].count() == 10
    assert (
        "Emptiest transaction columns" in caplog.text
        and "Model dataset:" in caplog.text
    )
    results["transactions"] = results["transactions"].select(*TRANSACTION_COLUMNS)
    for name in filter(has_sql, results.keys() - {"prepare_unified"}):
        assert_matches_sql(results[name], awkward_dir, name)

    with pytest.raises(DataValidationError, match="other settings"):
        run(Settings(seed=7))
    payments, *other_exports = read_exports(spark, awkward_dir)
    for changed_df in (payments.limit(50), read_payments(spark, tiny_dir)):
        with pytest.raises(DataValidationError, match="other input"):
            run_analysis(
                spark, changed_df, *other_exports, str(tmp_path), SMALL_FOREST_SETTINGS
            )


def test_large_analysis_cleans_raw_payments_once_per_branch(
    spark, awkward_dir, tmp_path, large_plans
):
    metadata_conf = {"spark.sql.maxMetadataStringLength": "1000"}
    with temporary_settings(spark, metadata_conf), written_plans() as writes:
        exports = read_exports(spark, awkward_dir)
        results = run_analysis(spark, *exports, str(tmp_path), SMALL_FOREST_SETTINGS)
    assert sum("/payments.parquet" in plan for _, plan in writes) == 2
    for name in ("model_dataset", "customer_rollup"):
        assert_matches_sql(results[name], awkward_dir, name)


def test_reports_respect_settings_and_overwrite_old_metrics(
    spark, tiny_dir, tmp_path, caplog
):
    initial_df = reports.publish_reports(spark, tiny_dir, str(tmp_path))
    districts = {
        row[1] for row in rows_of(initial_df) if row[0] == "outcome_by_postcode"
    }
    assert districts & {"E14", "SE27", "SW16"} and "SE22" not in districts

    with caplog.at_level(logging.INFO, "tallyhall"):
        metrics = rows_of(
            reports.publish_reports(spark, tiny_dir, str(tmp_path), Settings())
        )
    assert caplog.text.count(" distinct") == 10
    for name in REPORT_KEYS:
        assert_matches_sql(
            read_stored_table(spark, str(tmp_path), name), tiny_dir, name
        )
    postcode, active, *_ = query_expected_rows(tiny_dir, "outcome_by_postcode")[0]
    assert ("outcome_by_postcode", postcode, None, "active", active) in metrics
    assert len({row[:4] for row in metrics}) == len(metrics)


def test_analysis_runs_from_csv_files(spark, awkward_tables, tmp_path):
    parsed_tables = {}
    for dataset, layout in LAYOUTS.items():
        rows = sorted(awkward_tables[dataset], key=lambda row: row.get("row_ord", 0))
        with open(
            tmp_path / f"{dataset}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.writer(file)
            writer.writerow(f" {field.header}" for field in layout)
            writer.writerows([row.get(field.name) for field in layout] for row in rows)
        parsed_tables[dataset] = [
            {k: v for k, v in row.items() if v not in NULL_TOKENS} for row in rows
        ]

    paths = (tmp_path / f"{dataset}.csv" for dataset in LAYOUTS)
    results = run_analysis(spark, *paths, str(tmp_path / "out"), SMALL_FOREST_SETTINGS)
    for name in ("model_dataset", "customer_rollup", "correlation_matrix"):
        assert_matches_sql(results[name], write_tables(tmp_path, **parsed_tables), name)


def test_analysis_reports_missing_columns_and_empty_input(spark, awkward_dir, tmp_path):
    payments, sessions, links = read_exports(spark, awkward_dir)
    with pytest.raises(
        DataValidationError, match="payments lacks required columns: amount, zip"
    ):
        run_analysis(
            spark, payments.drop("zip", "amount"), sessions, links, str(tmp_path)
        )
    with pytest.raises(DataValidationError, match="payment_links is empty"):
        run_analysis(spark, payments, sessions, links.limit(0), str(tmp_path))


def test_prepared_tables_match_retained_columns(spark, awkward_dir, tmp_path):
    report = cleaning.prepare_primary(spark, awkward_dir, str(tmp_path)).collect()
    for dataset in LAYOUTS:
        retained_columns = [
            row for row in report if row.dataset == dataset and row.kept
        ]
        stored_df = read_stored_table(spark, str(tmp_path), dataset)
        assert stored_df.columns == [row.column_name for row in retained_columns]
        assert stored_df.count() == retained_columns[0].row_count


@pytest.mark.parametrize("job", [cleaning.prepare_primary, analysis.prepare_unified])
def test_prepare_rejects_empty_table(spark, tmp_path, job):
    with pytest.raises(DataValidationError, match="payments is empty"):
        job(spark, write_tables(tmp_path))


def test_quarantine_splits_payments_without_data_loss(spark, awkward_dir, tmp_path):
    quality.quarantine_payments(spark, awkward_dir, str(tmp_path))
    invalid_df = read_stored_table(spark, str(tmp_path), "flawed_payments").drop(
        *QUALITY_CHECKS
    )
    valid_df = read_stored_table(spark, str(tmp_path), "sound_payments")
    raw_df = read_payments(spark, awkward_dir)
    assert 0 < valid_df.count() == raw_df.count() - invalid_df.count()
    assert raw_df.exceptAll(invalid_df.union(valid_df)).isEmpty()


def test_interrupted_upsert_resumes_with_different_batch_count(
    spark, awkward_tables, awkward_dir, tmp_path
):
    with stopped_at(r"/payments/batch_\d+_1"):
        updates.upsert_payments(spark, awkward_dir, str(tmp_path), batches=2)
    committed_df = read_stored_table(spark, str(tmp_path), "payments")
    assert committed_df.count() == len(
        query_expected_rows(awkward_dir, "starting_payments")
    )

    for _ in range(2):
        merged = updates.upsert_payments(spark, awkward_dir, str(tmp_path), batches=3)
        assert_matches_sql(merged, awkward_dir, "upsert_payments")
    null_id_rows = [
        (origin, row[order_col])
        for origin, order_col in (
            ("payments", "row_ord"),
            ("payment_updates", "update_ord"),
        )
        for row in awkward_tables[origin]
        if row["payment_id"] is None
    ]
    quarantined = read_stored_table(spark, str(tmp_path), "payments_without_id")
    assert_same_rows(quarantined.select("origin", "source_ord"), null_id_rows)


def test_summary_refresh_applies_missed_upsert(spark, awkward_dir, tmp_path):
    with stopped_at(r"client_summary/batch_\d+_1"):
        updates.refresh_client_summary(spark, awkward_dir, str(tmp_path), batches=2)
    refreshed = updates.refresh_client_summary(
        spark, awkward_dir, str(tmp_path), batches=1
    )
    assert_matches_sql(refreshed, awkward_dir, "refresh_client_summary")


def test_email_update_reassigns_payment_to_new_client(spark, tmp_path):
    payment = {"payment_id": "p", "amount": 10.0, "zip": "SE23"}
    update_metadata = {"update_ord": 1, "exported_at": datetime(2025, 1, 1)}
    data_dir = write_tables(
        tmp_path,
        payments=[{**payment, "row_ord": 1, "email": "old@example.test"}],
        payment_updates=[{**payment, **update_metadata, "email": "new@example.test"}],
    )
    refreshed = updates.refresh_client_summary(spark, data_dir)
    assert rows_of(refreshed.select("client_id", "total_amount_paid")) == [
        ("new@example.test", 10)
    ]


def test_republishing_month_overwrites_only_its_partition(spark, awkward_dir, tmp_path):
    exports = read_exports(spark, awkward_dir)
    publisher = MonthlyTransactions(spark, str(tmp_path))
    publisher.publish_all(exports)
    original_files = set(publisher.table.read().inputFiles())
    publisher.publish_month(exports, "unknown")

    republished_df = publisher.table.read()
    changed_files = original_files ^ set(republished_df.inputFiles())
    assert {Path(uri).parent.name for uri in changed_files} == {"payment_month=unknown"}
    assert_matches_sql(
        republished_df.drop("payment_month"), awkward_dir, "transactions"
    )
