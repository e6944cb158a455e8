"""Tests that stored tables stay consistent when a write is interrupted or retried."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tallyhall.operators.reshaping import local_table
from tallyhall.sources.scratch import get_scratch_root
from tallyhall.sources.stored import (
    KeyedTable,
    PartitionedTable,
    StoredTable,
    read_stored_table,
)
from tests.support import assert_same_rows, get_physical_plan, stopped_at


@pytest.fixture
def pairs(spark):
    return lambda *rows: local_table(spark, rows, "key string, value int")


def test_interrupted_replace_preserves_previous_snapshot(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs(("a", 1)))
    with stopped_at("snapshot_1_1"):
        table.replace(pairs(("b", 2)))
    assert_same_rows(table.read(), [("a", 1)])
    table.replace(pairs(("c", 3)))
    assert_same_rows(StoredTable(spark, str(tmp_path)).read(), [("c", 3)])
    assert table.obsolete_paths() == [f"{tmp_path}/snapshot_0_1"]


def test_append_is_idempotent_per_version(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path))
    for version in (9, 10, 10):
        table.append(pairs(("a", version)), version)
    assert_same_rows(table.read(), [("a", 9), ("a", 10)])


def test_upsert_inserts_updates_and_deletes(spark, tmp_path, pairs, either_plan):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(pairs(("kept", 0), ("gone", 0), ("back", 0), (None, 0)))
    table.upsert(
        pairs((None, 1)), 1, cleared=pairs(("gone", 0), ("back", 0), (None, 0))
    )
    table.upsert(pairs(("back", 2), ("new", 2), ("new", 3)), 2)
    expected = [("kept", 0), (None, 1), ("back", 2), ("new", 2), ("new", 3)]
    assert_same_rows(
        read_stored_table(spark, str(tmp_path.parent), tmp_path.name), expected
    )
    assert_same_rows(
        table.read(among=pairs(("", 0), ("", 1)).select("value")), expected[:2]
    )

    table.compact(after_batches=3)
    assert not table.obsolete_paths()
    table.compact(after_batches=2)
    assert len(table.obsolete_paths()) == 2
    assert_same_rows(table.read(), expected)


def test_small_batches_compact_without_rewriting_snapshot(
    spark, tmp_path, pairs, either_plan
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    bulk_df = spark.range(5000).selectExpr("md5(string(id)) AS key", "-1 AS value")
    table.replace(
        bulk_df.union(pairs(("kept", 0), ("gone", 0), ("back", 0), (None, 0)))
    )
    table.upsert(
        pairs((None, 1), ("new", 1)), 1, cleared=pairs(("gone", 0), ("back", 0))
    )
    table.upsert(pairs(("new", 2), ("new", 3)), 2)
    with stopped_at("digest_2_1"):
        table.compact(after_batches=2)
    table.compact(after_batches=2)
    expected = [("kept", 0), (None, 1), ("new", 2), ("new", 3)]
    stored_df = read_stored_table(spark, str(tmp_path.parent), tmp_path.name)
    assert_same_rows(stored_df.filter("value >= 0"), expected)
    assert table.obsolete_paths() == [f"{tmp_path}/batch_1_1"]

    for version in (3, 4, 5):
        table.upsert(pairs(("back", version)), version)
        table.compact(after_batches=2)
    assert table.content_glob() == f"{tmp_path}/{{batch_5_1,digest_4_1,snapshot_0_1}}"
    lookup_keys_df = pairs(("gone", 0), ("back", 0), (None, 0)).select("key")
    assert_same_rows(table.read(among=lookup_keys_df), [("back", 5), (None, 1)])

    table.upsert(bulk_df, 6)
    table.compact(after_batches=2)
    assert table.content_glob() == f"{tmp_path}/{{snapshot_6_1}}"
    assert_same_rows(table.read(), bulk_df.union(pairs(*expected, ("back", 5))))


def test_key_lookup_reads_only_matching_bucket(spark, tmp_path, pairs, large_plans):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(pairs(*((f"k{i}", i) for i in range(100))))
    other_bucket_files = [
        file
        for file in tmp_path.glob("*/bucket_of_*/*.parquet")
        if "k7" not in pq.read_table(file.parent)["key"].to_pylist()
    ]
    assert len(other_bucket_files) >= 7
    for file in other_bucket_files:
        file.write_bytes(b"made up, to be unreadable")

    matched_df = table.read(among=pairs(("k7", 0)).select("key"))
    plan_above_scan = get_physical_plan(matched_df).partition("FileScan")[0]
    assert "Exchange" not in plan_above_scan
    assert_same_rows(matched_df, [("k7", 7)])
    table.merge(pairs(("k7", 8)), 1, newest_by=["value"], track="value")
    assert_same_rows(table.touched(1, "value"), [(7,), (8,)])


def test_empty_keyed_table_preserves_columns(spark, tmp_path, pairs):
    KeyedTable(spark, str(tmp_path), ["key"]).replace(pairs())
    assert read_stored_table(spark, str(tmp_path.parent), tmp_path.name).columns == [
        "key",
        "value",
    ]


def test_merge_ignores_stale_records_and_tracks_changed_values(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.merge(pairs(("a", 5), ("b", 6)), 0, newest_by=["value"], track="value")
    updates_df = pairs(("a", 4), ("b", 7), ("b", 8))
    for version in (1, 2):
        table.merge(updates_df, version, newest_by=["value"], track="value")
    assert_same_rows(table.read(), [("a", 5), ("b", 8)])
    assert_same_rows(table.touched(1, "value"), [(6,), (8,)])
    assert table.touched(2, "value").isEmpty()


def test_replace_partition_is_atomic(spark, tmp_path, pairs):
    table = PartitionedTable(spark, str(tmp_path), "key")
    original_rows = [("2024-01", 1), ("2024-02", 2), ("007", 3)]
    table.replace(pairs(*original_rows))
    with stopped_at("key=2024-02", after_writing=True):
        table.replace_partition("2024-02", pairs(("2024-02", 8)))
    assert_same_rows(table.read().select("key", "value"), original_rows)
    table.replace_partition("007", pairs(("007", 9)))
    table.replace_partition("2024-01", pairs())
    stored_df = read_stored_table(spark, str(tmp_path.parent), tmp_path.name)
    assert_same_rows(stored_df.select("key", "value"), [("2024-02", 2), ("007", 9)])


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def make_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_scratch_root(make_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_session({}))
