"""Tests for the number of data passes during forest training, using synthetic clients."""

from tallyhall import Settings
from tallyhall.models.binning import Bins
from tallyhall.models.inputs import LABEL, prepare_inputs
from tallyhall.models.large_forest import fit_large_forest
from tests.test_large_forest import make_synthetic_clients, collect_forest_nodes


def test_skips_root_pass_when_tree_sample_fits_in_one_task(spark):
    inputs_df, encoding, _ = prepare_inputs(make_synthetic_clients(spark, 1000))
    bin_codes = Bins.fit(inputs_df, encoding).codes(encoding)
    distinct_count = (
        encoding.locate(inputs_df).select(*bin_codes, LABEL).distinct().count()
    )
    unsplit_forest, split_forest = (
        fit_large_forest(
            inputs_df,
            encoding,
            Settings(forest_trees=3),
            int(fraction * distinct_count),
        )
        for fraction in (0.9, 0.5)
    )
    assert unsplit_forest.parts.count() == 3 < split_forest.parts.count()
    assert collect_forest_nodes(unsplit_forest) == collect_forest_nodes(split_forest)
