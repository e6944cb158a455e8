"""Tests that the analysis avoids re-parsing payments and importing MLlib on workers."""

import subprocess
import sys
from pathlib import Path

from tallyhall import Settings
from tallyhall.jobs.analysis import run_analysis
from tallyhall.plans.customers import prepare_unified, rollup_of_unified
from tallyhall.sources.tables import read_exports, read_payments
from tests.support import assert_matches_sql, written_plans


def test_analysis_parses_checkout_line_items_once(
    spark, awkward_dir, tmp_path, large_plans
):
    exports = read_exports(spark, awkward_dir)
    settings = Settings(forest_trees=2, forest_depth=2)
    with written_plans() as writes:
        results = run_analysis(spark, *exports, str(tmp_path), settings)
    parsed_paths = [
        path for path, plan in writes if "regexp_extract(checkout_line_item" in plan
    ]
    assert [Path(path).parent.name for path in parsed_paths] == ["prepare_unified"]
    assert_matches_sql(results["customer_rollup"], awkward_dir, "customer_rollup")


def test_rollup_recovers_denylisted_columns(spark, awkward_dir):
    payments_df = read_payments(spark, awkward_dir)
    unified_df = prepare_unified(payments_df).drop("amount", "class_day")
    assert_matches_sql(
        rollup_of_unified(unified_df, payments_df), awkward_dir, "customer_rollup"
    )


def test_model_training_modules_do_not_import_mllib():
    script = (
        "import sys, tallyhall.models.logistic, tallyhall.models.large_forest\n"
        "assert 'pyspark.ml' not in sys.modules"
    )
    subprocess.run(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1], check=True
    )
