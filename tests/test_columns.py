"""Tests for column operators, DataFrame validation and profiling."""

from datetime import datetime

import pytest

from tallyhall import DataValidationError
from tallyhall.operators import columns, validation
from tallyhall.operators.profiling import approx_profile_columns, profile_columns
from tallyhall.operators.reshaping import local_table, matrix_cells
from tests.support import assert_same_rows, rows_of

NAN = float("nan")


def test_headers_are_trimmed(spark):
    df = spark.range(1).selectExpr("1", "2").toDF("\xa0Receipt No. ", "id")
    assert columns.trim_headers(df).columns == ["Receipt No.", "id"]


def test_rejects_duplicate_headers_after_trimming(spark):
    with pytest.raises(DataValidationError, match="'ID', 'id'"):
        columns.trim_headers(spark.range(1).selectExpr("1", "2").toDF("id ", "ID"))


def test_selects_and_drops_columns_by_exact_name(spark):
    df = spark.range(1).selectExpr("1", "2", "3").toDF("a.b", "Fee", "c`d")
    requested_columns = ["c`d", "absent", "fee", "a.b"]
    assert columns.select_existing_columns(df, requested_columns).columns == [
        "c`d",
        "a.b",
    ]
    assert columns.drop_columns_case_sensitive(
        df, ["fee", "a.b", "absent"]
    ).columns == ["Fee", "c`d"]


def test_drops_all_null_or_zero_and_all_false_columns(spark):
    df = local_table(
        spark,
        [(0.0, 0, None, "0", False, False, ""), (NAN, 1, None, "0", False, None, None)],
        "zeros double, mixed int, nulls string, text string, no boolean, some boolean, gap string",
    )
    assert columns.drop_empty_columns(df).columns == ["mixed", "text", "some", "gap"]
    assert "zeros" in columns.drop_empty_columns(df, keep=["zeros"]).columns


def test_transforms_skip_missing_columns_and_are_idempotent(spark):
    def clean(df):
        parsed_df = columns.parse_timestamps(df, ["Paid (UTC).", "absent"])
        return columns.blanks_to_null(parsed_df, ["account", "absent"])

    raw_df = local_table(
        spark, [("2024-01-02 03:04:05", 7)], "`Paid (UTC).` string, account int"
    )
    cleaned_df = clean(raw_df)
    assert (
        rows_of(cleaned_df)
        == rows_of(clean(cleaned_df))
        == [(datetime(2024, 1, 2, 3, 4, 5), "7")]
    )


def test_sql_literal_preserves_special_characters(spark):
    text = 'it\'s \\n a "${spark.app.name}" \n test\\'
    assert rows_of(spark.range(1).selectExpr(columns.sql_text(text))) == [(text,)]


def test_reports_missing_columns_in_sorted_order(spark):
    with pytest.raises(
        DataValidationError, match="payments lacks required columns: a, z$"
    ):
        validation.require_columns(spark.range(1), ["z", "id", "a"], "payments")


def test_dataframe_without_rows_or_columns_is_empty(spark):
    for df in (spark.range(0), spark.range(3).drop("id")):
        assert not validation.check_non_empty(df, "links").first().passed
        with pytest.raises(DataValidationError, match="links is empty"):
            validation.require_rows(df, "links")


def test_duplicate_key_count_treats_nulls_as_equal(spark):
    df = local_table(spark, [["a"], ["a"], ["a"], [None], [None]], "key string")
    assert rows_of(validation.check_unique_key(df, ["key"], "t")) == [
        ("t", "key", 5, 3, False)
    ]
    with pytest.raises(
        DataValidationError, match=r"t repeats its key \(key\) in 3 rows"
    ):
        validation.check_unique_key(df, ["key"], "t", strict=True)
    empty_check_df = validation.check_unique_key(df.limit(0), ["key"], "t", strict=True)
    assert rows_of(empty_check_df) == [("t", "key", 0, 0, True)]


def test_profiles_arbitrary_flat_schema(spark):
    df = local_table(
        spark,
        [(0.0, "", None, 1), (-0.0, "a", None, 2), (NAN, "A", None, 5)],
        "`it's a.b` double, position string, day date, copies int",
    )
    assert_same_rows(
        profile_columns(df, weight="copies"),
        [
            (1, "it's a.b", "double", 5, 5 / 8, 1, True),
            (2, "position", "string", 0, 0.0, 3, False),
            (3, "day", "date", 8, 1.0, 0, True),
        ],
    )
    assert rows_of(profile_columns(df.select("day").limit(0))) == [
        (1, "day", "date", 0, None, 0, True)
    ]
    assert rows_of(approx_profile_columns(df.drop("copies"))) == [
        ("it's a.b", 3, 1, 1),
        ("position", 3, 0, 3),
        ("day", 3, 3, 0),
    ]


def test_matrix_cells_round_half_away_from_zero_and_preserve_nulls(spark):
    wide_df = local_table(
        spark, [(7, -0.125, None, NAN)], "key int, `a.b` double, c int, d float"
    )
    assert rows_of(matrix_cells(wide_df, "key")) == [
        ("7", "a.b", 1, -0.13),
        ("7", "c", 2, None),
        ("7", "d", 3, None),
    ]
