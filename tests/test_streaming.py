"""Tests that streaming jobs interrupted in a micro-batch match the batch result after restart."""

from functools import partialmethod

import pytest

from tallyhall.queries import streams
from tallyhall.sources.stored import StoredTable
from tallyhall.streaming.exports import stream_csv_folder
from tallyhall.streaming.running import Sink
from tests.awkward import write_csv_folder, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    query_expected_rows,
    stopped_at,
    written_plans,
)


@pytest.mark.parametrize(
    ("name", "table", "after_writing"),
    [
        ("stream_transactions", "transactions", True),
        ("stream_client_summary", "client_summary", True),
        ("stream_client_summary", "client_summary", False),
        ("stream_customer_rollup", "totals_per_amount", True),
        ("stream_daily_revenue", "daily_revenue", False),
        ("stream_quality_monitor", "quality", True),
        ("stream_distinct_sessions", "distinct_sessions", True),
        ("stream_checkout_matches", "checkout_matches", False),
        ("stream_export_ingest", "payments", True),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, monkeypatch, name, table, after_writing
):
    monkeypatch.setattr(
        StoredTable, "compact", partialmethod(StoredTable.compact, after_batches=2)
    )
    job = getattr(streams, name)
    with stopped_at(f"/{table}/batch_1_1", after_writing=after_writing):
        job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(job(spark, awkward_dir, str(tmp_path)), awkward_dir, name)


def test_landing_files_are_ingested_exactly_once(
    spark, awkward_tables, awkward_dir, tmp_path
):
    files = awkward_tables["export_files"]
    landing_dir = write_csv_folder(tmp_path / "landing", files[:6])
    job = stream_csv_folder(
        spark, landing_dir, Sink(str(tmp_path / "out"), every="1 second")
    )
    job.query.processAllAvailable()
    job.query.stop()
    assert job.read().count() == 6

    write_csv_folder(tmp_path / "landing", files[6:])
    ingested_df = streams.stream_export_ingest(
        spark, landing_dir, str(tmp_path / "out")
    )
    expected = query_expected_rows(awkward_dir, "stream_export_ingest")
    assert_same_rows(ingested_df.drop("file_id"), [row[1:] for row in expected])


def test_stream_picks_up_files_added_between_runs(spark, tmp_path):
    table_dir = tmp_path / "tables" / "payments.parquet"
    table_dir.mkdir(parents=True)
    write_tables(tmp_path, payments=[{"row_ord": i} for i in range(30)])
    for file_count in (1, 2, 4, 4):
        for i in range(len(list(table_dir.iterdir())), file_count):
            (table_dir / f"{i}.parquet").write_bytes(
                (tmp_path / "payments.parquet").read_bytes()
            )
        metrics_df = streams.stream_quality_monitor(
            spark, str(table_dir.parent), str(tmp_path / "out")
        )
        assert metrics_df.first().row_count == 30 * file_count


def test_sessions_and_links_are_not_rewritten_per_batch(
    spark, awkward_dir, tmp_path, large_plans
):
    with written_plans() as writes:
        streams.stream_transactions(spark, awkward_dir, str(tmp_path))
    assert sum("/transactions/batch_" in path for path, _ in writes) == 3
    assert sum(not path.startswith(str(tmp_path)) for path, _ in writes) == 1
