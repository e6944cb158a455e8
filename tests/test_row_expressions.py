"""Tests that per-row expressions stay cheap to evaluate. All values are synthetic."""

from tallyhall.functions.text import WHITE_SPACE, clean_name
from tallyhall.operators.reshaping import local_table
from tallyhall.sources.scratch import materialize
from tests.support import get_physical_plan, rows_of


def test_clean_name_trims_all_whitespace_without_regex(spark):
    texts = ("", "nan", "é", "Ann \n Lee", "\u200bnan", "\x1f", "\U0001f600")
    pads = ("", WHITE_SPACE, *WHITE_SPACE)
    rows = [(f"{pad}{text}{pad}", text) for pad in pads for text in texts]
    df = materialize(local_table(spark, rows, "padded string, text string"))
    cleaned_df = df.select("text", clean_name("padded").alias("name"))
    assert "regexp" not in get_physical_plan(cleaned_df)
    assert set(rows_of(cleaned_df)) == {
        (s, None if s in ("", "nan") else s) for s in texts
    }
