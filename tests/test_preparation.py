"""Tests that export preparation checks all rows before dropping a column as empty."""

from tallyhall.jobs.preparation import SAMPLE_ROWS, prepare_primary
from tallyhall.sources.stored import read_stored_table
from tallyhall.sources.tables import read_exports
from tests.support import assert_same_rows


def test_column_with_value_only_in_last_row_is_retained(spark, tiny_dir, tmp_path):
    row_count = 3 * SAMPLE_ROWS
    payments_df = spark.range(1, row_count + 1).selectExpr(
        "id AS row_ord",
        f"if(id = {row_count}, '2024-01-02 03:04:05', 'junk') AS created",
        "'junk' AS refunded_at",
        f"if(id = {row_count}, 1D, 0D) AS fee",
        "0D AS taxes_on_fee",
        f"if(id = {row_count}, NULL, false) AS captured",
        "'nan' AS email",
    )
    exports = read_exports(spark, tiny_dir)._replace(payments=payments_df)
    report_df = prepare_primary(exports, str(tmp_path)).filter("dataset = 'payments'")
    expected = [
        ("row_ord", True, row_count, row_count),
        ("created", True, row_count, 1),
        ("refunded_at", False, row_count, 0),
        ("fee", True, row_count, row_count),
        ("taxes_on_fee", False, row_count, row_count),
        ("captured", True, row_count, row_count - 1),
        ("email", False, row_count, 0),
        ("client_id", True, row_count, 0),
    ]
    assert_same_rows(report_df.drop("dataset"), expected)
    stored_df = read_stored_table(spark, str(tmp_path), "payments")
    assert stored_df.columns == [name for name, is_kept, *_ in expected if is_kept]
