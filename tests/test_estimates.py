"""Tests that approximate aggregations stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tallyhall.plans.estimates import estimate_median_payments
from tallyhall.queries import estimates
from tallyhall.queries.sql import render_full_sql
from tests.support import connect_duckdb, rows_of


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def select(data_dir, columns, query_name):
    return (
        connect_duckdb(data_dir)
        .sql(f"SELECT {columns} FROM ({render_full_sql(query_name)})")
        .fetchall()
    )


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def is_within_rank_bounds(estimate, values, min_rank, max_rank):
    if not values:
        return estimate is None
    low, high = (
        sorted(values)[min(max(rank, 1), len(values)) - 1]
        for rank in (min_rank, max_rank)
    )
    return low <= estimate <= high


def test_approx_distinct_count_per_column(spark, data_dir):
    result = rows_of(estimates.approx_quality_profile(spark, data_dir))
    assert len(result) == 26 + 9 + 7
    for dataset, column, row_count, null_count, estimate in result:
        values = pq.read_table(f"{data_dir}/{dataset}.parquet", columns=[column])[
            0
        ].to_pylist()
        non_missing = [
            value for value in values if value is not None and value == value
        ]
        assert (row_count, null_count) == (len(values), len(values) - len(non_missing))
        assert is_within_tolerance(estimate, len(set(non_missing)))


def test_approx_median_payment_per_account(spark, data_dir):
    amounts = defaultdict(list)
    for customer_id, amount in select(
        data_dir, "customer_id, amount", "prepare_unified"
    ):
        amounts[customer_id] += [] if amount is None else [amount]
    result = rows_of(estimates.approx_monthly_payment(spark, data_dir))
    assert Counter(row[:2] for row in result) == Counter(
        (k, len(v)) for k, v in amounts.items()
    )
    for customer_id, n, estimate in result:
        rank_bounds = math.floor(0.49 * (n + 1)), math.ceil(0.51 * (n + 1))
        assert is_within_rank_bounds(estimate, amounts[customer_id], *rank_bounds)


def test_approx_median_for_high_volume_account(spark):
    payments_df = spark.range(500_000).selectExpr(
        "'desk' AS customer_id", "double(id) AS amount"
    )
    assert estimate_median_payments(payments_df).first()[2] == pytest.approx(
        250_000, rel=0.002
    )


def test_approx_spend_quantiles(spark, data_dir):
    measures = ("total_amount_paid", "lifetime_months")
    groups = defaultdict(list)
    summary_rows = select(
        data_dir, f"postcode, {', '.join(measures)}", "client_summary"
    )
    for postcode, *measure_values in summary_rows:
        for measure, value in zip(measures, measure_values):
            for group in (postcode, "ALL"):
                groups[group, measure] += [] if value is None else [value]
    result = rows_of(estimates.approx_spend_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in result) == dict.fromkeys(groups, 6)
    for group, measure, percentile, n, estimate in result:
        rank_bounds = (
            math.floor(n * (percentile - 0.5) / 100),
            math.ceil(n * (percentile + 0.5) / 100) + 1,
        )
        assert n == len(groups[group, measure])
        assert is_within_rank_bounds(estimate, groups[group, measure], *rank_bounds)


def test_approx_active_clients(spark, data_dir):
    client_ids = defaultdict(list)
    payments = select(data_dir, "postcode, created, client_id", "enriched_payments")
    for postcode, created_at, client_id in payments:
        if created_at and client_id:
            client_ids[postcode, created_at.year * 12 + created_at.month].append(
                client_id
            )
    result = rows_of(estimates.approx_active_clients(spark, data_dir))
    assert len(result) == len(client_ids)
    for postcode, month_start, payment_count, *client_counts in result:
        month = month_start.year * 12 + month_start.month
        assert payment_count == len(client_ids[postcode, month])
        for estimate, window_months in zip(client_counts, (1, 3, 100)):
            clients = {
                c
                for lag in range(window_months)
                for c in client_ids.get((postcode, month - lag), [])
            }
            assert is_within_tolerance(estimate, len(clients))
