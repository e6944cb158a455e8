"""Tests for joins and aggregations on small datasets. All names and IDs are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhall import DataValidationError
from tallyhall.operators.profiling import profile_columns
from tallyhall.operators.reshaping import local_table
from tallyhall.plans import audits, clients, customers
from tallyhall.plans.cleaning import EnrichmentRules, clean
from tallyhall.plans.totals import summarize
from tallyhall.plans.transactions import (
    TRANSACTION_COLUMNS,
    build_full_transactions,
    transactions,
)
from tallyhall.queries import analysis, cleaning, quality
from tallyhall.session import temporary_settings
from tallyhall.sources.tables import read_exports
from tests.awkward import write_tables
from tests.support import assert_same_rows, get_physical_plan, rows_of


@pytest.fixture(scope="module")
def exports(spark, awkward_dir):
    return read_exports(spark, awkward_dir)


@pytest.fixture
def three_payments(spark):
    rows = [
        ("ann@example.test", "SE23", datetime(2024, 1, 1), 100, 0, 1),
        ("ann@example.test", "SE23", datetime(2024, 2, 1), 100, 0, 2),
        ("bob@example.test", "SE24", datetime(2024, 3, 1), 100, 100, 3),
    ]
    schema = (
        "client_id string, postcode string, created timestamp_ntz, "
        "amount int, amount_refunded int, payment_id int"
    )
    return local_table(spark, rows, schema)


def test_summarize_repeat_and_refunded_clients(three_payments):
    assert_same_rows(
        summarize(three_payments).drop("first_payment", "last_payment"),
        [
            ("ann@example.test", "SE23", 2, 0.0, 200.0, 1.03, "Cancelled", 0),
            ("bob@example.test", "SE24", 1, 100.0, 100.0, 0.0, "Refunded", 1),
        ],
    )


def test_summarize_requires_amount_but_not_amount_refunded(three_payments):
    summary_df = summarize(three_payments.drop("amount_refunded"))
    assert [row.refunded_amount for row in summary_df.collect()] == [0, 0]
    with pytest.raises(
        DataValidationError, match="columns: amount, payment_id, postcode$"
    ):
        summarize(three_payments.drop("postcode", "payment_id", "amount"))


def test_duplicate_links_and_sessions_cause_join_fanout(spark, tmp_path):
    session_row = {"session_id": "s", "link_id": "l", "email": " ANN@example.test"}
    data_dir = write_tables(
        tmp_path,
        payments=[
            {"row_ord": 1, "link_id": "l", "email": "ann@example.test"},
            {"row_ord": 2},
            {"row_ord": 3, "link_id": "unlisted"},
        ],
        checkout_sessions=[
            {**session_row, "created": "2024-01-01 00:00:00"},
            {**session_row, "created": "2024-01-01 00:00:00"},
            {**session_row, "created": "junk"},
            {"session_id": "nameless", "created": "2024-01-02 00:00:00"},
        ],
        payment_links=[{"link_id": "l", "link_name": "Clay"}] * 2,
    )
    fanout_rows = [(1, "Clay", datetime(2024, 1, 1)), (1, "Clay", None)] * 2
    for match_nulls, null_key_created in ((True, datetime(2024, 1, 2)), (False, None)):
        joined_df = analysis.transactions(spark, data_dir, match_nulls=match_nulls)
        assert_same_rows(
            joined_df.select("row_ord", "link_name", "session_created"),
            [*fanout_rows, (2, None, null_key_created), (3, None, None)],
        )


def test_transactions_reject_empty_export(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, payments=[{"row_ord": 1}], payment_links=[{"link_id": "l"}]
    )
    with pytest.raises(DataValidationError, match="checkout_sessions is empty"):
        analysis.transactions(spark, data_dir)


def test_transactions_report_missing_required_columns(exports):
    message = "payments lacks required columns: email, link_id$"
    with pytest.raises(DataValidationError, match=message):
        transactions(
            exports._replace(payments=exports.payments.drop("link_id", "email"))
        )


def test_transactions_apply_custom_rules_and_skip_missing_source_columns(exports):
    def copy_to_level(df, source_col):
        return df.withColumn("level", F.col(source_col))

    rules = EnrichmentRules(postcode=F.length, classes=copy_to_level)
    joined_df = transactions(exports, rules)
    assert joined_df.filter(
        "NOT (postcode <=> length(zip) AND level <=> line_item)"
    ).isEmpty()

    minimal_df = transactions(
        exports._replace(payments=exports.payments.drop("zip", "line_item"))
    )
    assert not {"postcode", "class_day"} & set(minimal_df.columns)
    assert minimal_df.count() == joined_df.count()


def test_weighted_payment_aggregates_match_full_join(exports):
    joined_df = build_full_transactions(exports)
    assert joined_df.columns[: len(TRANSACTION_COLUMNS)] == list(TRANSACTION_COLUMNS)
    assert_same_rows(clients.client_summary(exports), summarize(joined_df))
    assert_same_rows(
        audits.profile_transactions(exports).drop("position"),
        profile_columns(joined_df).select(*audits.PROFILE_COLUMNS),
    )


def test_client_summary_prunes_unused_columns(spark, exports):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = get_physical_plan(clients.client_summary(exports))
    assert not [
        name for name in ("line_item", "description", "refunded_at") if name in plan
    ]


@pytest.mark.parametrize(
    ("absent", "client"),
    [
        (["email"], "Ann"),
        (["customer_name"], "a@x.test"),
        (["email", "customer_name"], None),
    ],
)
def test_client_id_falls_back_to_available_column(spark, absent, client):
    df = spark.range(1).selectExpr(
        "id", "'A@x.test' AS email", "' Ann' AS customer_name"
    )
    assert rows_of(clean(df.drop(*absent)).select("client_id")) == [(client,)]


def test_preparation_is_idempotent(exports):
    for prepare in (clean, customers.prepare_unified):
        prepared_df = prepare(exports.payments)
        assert_same_rows(prepare(prepared_df), prepared_df)


def test_prepare_unified_skips_steps_with_missing_columns(exports):
    minimal_df = exports.payments.select("row_ord", "customer_id", "utm_source")
    assert customers.prepare_unified(minimal_df).columns == ["row_ord", "customer_id"]


def test_empty_payment_columns_are_dropped(spark, awkward_dir):
    columns = set(cleaning.drop_empty_columns(spark, awkward_dir).columns)
    assert {"fee", "currency", "captured"} <= columns
    assert not {"taxes_on_fee", "description"} & columns


@pytest.mark.parametrize(
    ("flags", "kept"),
    [([False, None], True), ([False, False], False), ([None, None], False)],
)
def test_column_with_mixed_false_and_null_is_retained(spark, tmp_path, flags, kept):
    data_dir = write_tables(
        tmp_path,
        payments=[{"row_ord": i, "captured": flag} for i, flag in enumerate(flags)],
        checkout_sessions=[{"link_id": "a"}],
        payment_links=[{"link_id": "a"}],
    )
    report_dfs = [
        cleaning.prepare_primary(spark, data_dir).filter("kept"),
        quality.top_null_columns(spark, data_dir, top=99),
    ]
    output_dfs = [
        cleaning.drop_empty_columns(spark, data_dir),
        analysis.transactions(spark, data_dir, all_columns=True),
    ]
    assert all(
        (("captured",) in rows_of(df.select("column_name"))) == kept
        for df in report_dfs
    )
    assert all(("captured" in df.columns) == kept for df in output_dfs)
