"""Test skew-resistant operators on hot keys against brute-force results."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tallyhall.operators import groups, joins, timeline
from tallyhall.operators.components import component_roots
from tallyhall.operators.medians import MEDIAN_EXPR, compress_value_counts
from tallyhall.operators.reshaping import local_table
from tallyhall.session import temporary_settings
from tests.support import assert_same_rows, get_physical_plan, rows_of


@pytest.fixture
def fixed_partitions(spark, large_plans):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def get_max_partition_share(df):
    sizes = Counter(rows_of(df.select(F.spark_partition_id())))
    return max(sizes.values()) / sizes.total()


def generate_skewed_keys(count, seed):
    rng = random.Random(seed)
    return [
        rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"]) for _ in range(count)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_lookup_matches_unsalted_join(spark, large_plans, how, match_nulls):
    df = local_table(
        spark, enumerate(generate_skewed_keys(400, 1)), "id int, key string"
    )
    dim_df = local_table(
        spark, [("hot", 1), (None, 2), ("k3", 3), ("k99", 4)], "key string, n int"
    )
    joined = joins.lookup(
        df, dim_df, ["key"], spread_by=["id"], how=how, match_nulls=match_nulls
    )
    assert "_salt" in get_physical_plan(joined)
    assert_same_rows(joined, joins.equi_join(df, dim_df, ["key"], how, match_nulls))


def test_lookup_distributes_hot_key_across_partitions(spark, fixed_partitions):
    df = spark.range(9000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    dim_df = spark.range(9000).selectExpr("id AS key", "-id AS value")
    assert get_max_partition_share(df.join(dim_df, "key", "left")) > 0.5
    assert (
        get_max_partition_share(joins.lookup(df, dim_df, ["key"], spread_by=["id"]))
        < 0.2
    )


def test_many_to_many_join_returns_each_match_once(spark, large_plans):
    left = list(
        enumerate(generate_skewed_keys(120, 2) + ["only left"] * 30 + ["copies"])
    )
    right = [
        *enumerate(generate_skewed_keys(90, 3) + ["only right"] * 30),
        *[(7, "copies")] * 30,
    ]
    expected = [
        (row_id, key, match)
        for row_id, key in left
        for match in [value for value, right_key in right if right_key == key] or [None]
    ]
    joined = joins.join_many_to_many(
        local_table(spark, left, "id int, key string"),
        local_table(spark, right, "value int, key string"),
        ["key"],
        spread_by=["id"],
        block_rows=5,
    )
    assert_same_rows(joined, expected)


def test_many_to_many_join_distributes_high_fanout_key(spark, fixed_partitions):
    left = spark.range(2000).selectExpr("id", "if(id < 300, 0, id) AS key")
    right = left.toDF("value", "key")
    joined = joins.join_many_to_many(
        left, right, ["key"], spread_by=["id"], block_rows=20
    )
    assert get_max_partition_share(joined) < 0.25


def test_many_to_many_broadcast_join_distributes_high_fanout_key(spark):
    left = spark.range(3100, numPartitions=1).selectExpr(
        "id", "if(id < 3000, NULL, id) AS key"
    )
    joined = joins.join_many_to_many(
        left, left.toDF("value", "key"), ["key"], spread_by=["id"]
    )
    per_task = (
        joined.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    sizes = [size for _, size in rows_of(per_task)]
    assert "BroadcastHashJoin" in get_physical_plan(joined)
    assert sum(sizes) == 9_000_100 and max(sizes) < 0.2 * sum(sizes)


def test_nulls_are_filled_with_first_non_null_in_group(spark, either_plan):
    keys = ["c", "c", "c", "c", None, None, "d"]
    values = [None, "B", "A", None, "Z", None, None]
    df = local_table(spark, zip(range(7), keys, values), "n int, g string, v string")
    filled = groups.fill_nulls_from_group(df, "g", "v", "n")
    assert [row[2] for row in sorted(rows_of(filled))] == [
        "B",
        "B",
        "A",
        "B",
        "Z",
        None,
        None,
    ]
    assert_same_rows(groups.fill_nulls_from_group(filled, "g", "v", "n"), filled)


def test_latest_per_key_drops_older_versions_before_shuffle(spark):
    versions = spark.range(9).selectExpr("id", "id % 2 AS key")
    latest = groups.get_latest_per_key(versions, ["key"], ["id"])
    assert "Partial" in get_physical_plan(latest).partition("Exchange")[2]
    assert_same_rows(latest, [(8, 0), (7, 1)])


@pytest.mark.parametrize("limit", [4, 10_000])
def test_weighted_medians_are_exact(spark, large_plans, limit):
    rng = random.Random(4)
    rows = []
    for key in generate_skewed_keys(3000, 5):
        value = rng.choice([rng.gauss(0, 1), rng.expovariate(1e-9), 0.5, None])
        rows.append((key, value, rng.randint(1, 3)))
    rows += [("hot", float("inf"), 1), ("empty", None, 1)]
    rows += [("even", float(value), 1) for value in range(1000)]
    rows += [("lopsided", float(value), 1 if value else 5000) for value in range(1000)]
    values = defaultdict(list)
    for key, value, weight in rows:
        values[key] += [] if value is None else [value] * weight
    sizes = Counter(key for key, _, _ in rows)

    df = local_table(spark, rows, "key string, x double, w int").selectExpr(
        "*", "1 AS n"
    )
    counts = compress_value_counts(
        df,
        ["key"],
        {"n": "sum"},
        value="x",
        weight="w",
        apart_by=["w"],
        values_per_group=limit,
    )
    distinct_counts = counts.groupBy("key").agg(F.count_distinct("_value"))
    assert max(count for _, count in rows_of(distinct_counts)) <= limit
    medians = counts.groupBy("key").agg(F.sum("n"), F.expr(MEDIAN_EXPR))
    expected = [
        (k, sizes[k], statistics.median(v) if v else None) for k, v in values.items()
    ]
    assert set(rows_of(medians)) == set(expected)


def make_timestamped_data(spark, seed, time_column):
    rng = random.Random(seed)
    times = [
        None,
        *(datetime(1969, 12, 25) + timedelta(hours=6 * step) for step in range(60)),
    ]
    rows = [
        (n, key, rng.choice(times))
        for n, key in enumerate(generate_skewed_keys(90, seed))
    ]
    return rows, local_table(
        spark, rows, f"id int, key string, {time_column} timestamp_ntz"
    )


def get_distinct_event_times(events, key):
    return sorted(
        {time for _, event_key, time in events if key and event_key == key and time}
    )


def test_as_of_join_finds_latest_event_across_days(spark, either_plan):
    (rows, df), (events, events_df) = make_timestamped_data(
        spark, 6, "at"
    ), make_timestamped_data(spark, 7, "seen")
    expected = []
    for row_id, key, ts in rows:
        earlier = [
            event_ts
            for event_ts in get_distinct_event_times(events, key)
            if ts and event_ts <= ts
        ]
        expected.append((row_id, key, ts, max(earlier, default=None), len(earlier)))
    joined = timeline.join_as_of(
        df,
        events_df,
        ["key"],
        time="at",
        event_time="seen",
        count_name="n",
        spread_by=["id"],
    )
    assert_same_rows(joined, expected)


@pytest.mark.parametrize("hours", [0, 6, 17])
def test_event_window_includes_upper_bound(spark, hours):
    (rows, df), (events, events_df) = make_timestamped_data(
        spark, 8, "at"
    ), make_timestamped_data(spark, 9, "seen")
    window = timedelta(hours=hours)
    expected = [
        (
            row_id,
            key,
            ts,
            any(
                ts and ts <= event_ts <= ts + window
                for event_ts in get_distinct_event_times(events, key)
            ),
        )
        for row_id, key, ts in rows
    ]
    flagged = timeline.flag_event_within(
        df,
        events_df,
        ["key"],
        time="at",
        event_time="seen",
        seconds=hours * 3600,
        name="hit",
    )
    assert_same_rows(flagged, expected)


@pytest.mark.parametrize("hours", [0, 12, 13])
def test_finds_gaps_at_or_above_threshold(spark, hours):
    events, df = make_timestamped_data(spark, 10, "at")
    expected = [
        (key, start, end)
        for key in {key for _, key, _ in events}
        for start, end in pairwise(get_distinct_event_times(events, key))
        if end - start >= timedelta(hours=hours)
    ]
    assert_same_rows(timeline.find_long_gaps(df, ["key"], "at", hours * 3600), expected)


def test_connected_components_handle_long_chains_and_star_graphs(spark):
    shuffled = random.Random(11).sample(range(1000, 1200), 200)
    edges = [
        *pairwise(range(200)),
        *pairwise(shuffled),
        *((2500, n) for n in range(2000, 2400)),
    ]
    edges += [(3000, 3000), (3002, 3001), (3001, 3002)]
    components = [range(200), shuffled, [2500, *range(2000, 2400)], [3001, 3002]]
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert_same_rows(
        component_roots(local_table(spark, edges, "a int, b int"), "a", "b"), expected
    )
