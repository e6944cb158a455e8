"""Test the DataFrame-backed random forest. All client data is synthetic."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from tallyhall import Settings
from tallyhall.jobs import training
from tallyhall.jobs.analysis import run_analysis
from tallyhall.models.binning import MAX_BINS, Bins
from tallyhall.models.forest import ForestModel, fit_forest
from tallyhall.models.inputs import prepare_inputs
from tallyhall.models.large_forest import fit_large_forest
from tallyhall.models.saving import ModelStore
from tallyhall.models.splits import VOTE_SCALE, LEAF, WeightedSample, CandidateSplits
from tallyhall.operators.reshaping import local_table
from tallyhall.queries import models
from tallyhall.sources.stored import read_stored_table
from tallyhall.sources.tables import read_exports
from tests.support import assert_same_rows, rows_of


def make_synthetic_clients(spark, size):
    """Generate clients whose missed_payment label depends on payment count and class day.

    Single-payment clients are always positive. Others are positive with probability 0.8 on
    day 3 and 0.05 otherwise.
    """
    rng = np.random.default_rng(7)
    counts = rng.geometric(0.35, size)
    days = rng.integers(0, 6, size)
    labels = (counts == 1) | (rng.random(size) < np.where(days == 3, 0.8, 0.05))
    rows = (
        (
            f"c{n}",
            f"SE2{n % 4}",
            int(label),
            int(count),
            1.0,
            rng.random() * 90,
            f"day {day}",
        )
        for n, (label, count, day) in enumerate(zip(labels, counts, days))
    )
    schema = (
        "client_id string, postcode string, missed_payment int, payments_count long, "
        "lifetime_months double, monthly_payment double, class_day string"
    )
    return local_table(spark, rows, schema)


def collect_forest_nodes(forest):
    nodes = forest.parts.selectExpr(
        "tree", "inline(arrays_zip(numbers, splits, votes))"
    )
    return sorted(rows_of(nodes))


@pytest.fixture
def no_trees_on_the_driver(monkeypatch):
    def fail_on_fit(*_):
        raise AssertionError("MLlib would hold every node on the driver")

    monkeypatch.setattr(RandomForestClassifier, "fit", fail_on_fit)


@pytest.fixture(scope="module")
def clients(spark):
    return make_synthetic_clients(spark, 3000)


@pytest.fixture(scope="module")
def inputs(clients):
    return prepare_inputs(clients)


def test_large_forest_trains_and_saves_without_collecting_trees(
    spark, clients, tmp_path, no_trees_on_the_driver
):
    report = rows_of(training.train_and_evaluate(clients, str(tmp_path)))
    assert {row[:2]: row[2] for row in report}["random_forest", "accuracy"] > 0.9

    saved_model = ModelStore(spark, f"{tmp_path}/random_forest").load()
    assert saved_model.parts.select("tree").distinct().count() == 300
    test_df = read_stored_table(spark, str(tmp_path), "split").filter("split = 'test'")
    columns = ["client_id", "forest_probability", "forest_prediction"]
    stored_df = read_stored_table(spark, str(tmp_path), "holdout_scores").select(
        columns
    )
    assert sorted(
        rows_of(saved_model.score(test_df, "forest_").select(columns))
    ) == sorted(rows_of(stored_df))


def test_trees_are_independent_of_partitioning(inputs):
    df, encoding, _ = inputs
    settings = Settings(forest_trees=4, forest_task_rows=700)
    baseline = fit_large_forest(df, encoding, settings)
    partitioned = fit_large_forest(
        df.repartition(5), encoding, settings, branch_rows=400
    )
    assert baseline.parts.count() == 4 and partitioned.parts.count() > 20
    assert collect_forest_nodes(partitioned) == collect_forest_nodes(baseline)
    assert_same_rows(partitioned.importance_table(), baseline.importance_table())
    assert_same_rows(partitioned.score(df), baseline.score(df))


def test_large_forest_matches_mllib(spark, inputs):
    df, encoding, _ = inputs
    settings = Settings(forest_trees=120, forest_depth=8)
    forests = [fit(df, encoding, settings) for fit in (fit_forest, fit_large_forest)]
    assert isinstance(forests[0], ForestModel)
    assert (
        max(node[1] for node in collect_forest_nodes(forests[1])).bit_length() - 1 == 8
    )
    expected, actual = (
        dict(row[:2] for row in rows_of(forest.importance_table()))
        for forest in forests
    )
    assert actual == pytest.approx(expected, abs=0.02)

    edge_cases = [
        ("new", "N1", 0, 1, 1.0, 1e9, None),
        ("null", "SE21", 0, 1, 1.0, None, "day 1"),
    ]
    scoring_df = df.union(spark.createDataFrame(edge_cases, df.schema))
    expected, actual = (sorted(rows_of(forest.score(scoring_df))) for forest in forests)
    assert [row[:-2] for row in actual] == [row[:-2] for row in expected]
    assert actual[-1][-2:] == (None, None) and actual[-2][-1] == 1
    assert np.mean([abs(a[-2] - b[-2]) for a, b in zip(actual[:-1], expected)]) < 0.02


def test_each_node_selects_best_split_among_sampled_features(monkeypatch):
    monkeypatch.setattr("tallyhall.models.splits._TALLY_CELLS", 1000)
    rng = np.random.default_rng(3)
    bins = Bins([[0.5, 1.5, 2.5]] * 20, [2, 300])
    codes = np.array(
        [rng.integers(0, width, 300) for width in (*bins.widths, 2)], np.uint16
    )
    weights = rng.integers(1, 4, 300).astype(float)
    splits = CandidateSplits(bins)
    right_masks = [
        column_codes >= code if column < 20 else (column_codes == code) & (code > 0)
        for column, (column_codes, width) in enumerate(zip(codes, bins.widths))
        for code in range(width)
    ]

    def weighted_gini(mask):
        total = weights @ mask
        positives = weights @ (mask * codes[-1])
        return 2 * positives * (total - positives) / max(total, 1)

    nodes = sorted(zip(*splits.grow(WeightedSample(codes, weights), 0, 1, Settings())))
    leaves = splits.descend(np.array([node[1] for node in nodes]), codes)
    node_masks = {1: np.ones(300, bool)}
    for index, (node, split, gain, vote) in enumerate(nodes):
        mask, is_sampled = (
            node_masks.pop(node),
            splits._drawn_features(42, 0, np.array([node]))[:, 0],
        )
        gains = {
            candidate: weighted_gini(mask)
            - weighted_gini(mask & right)
            - weighted_gini(mask & ~right)
            for candidate, right in enumerate(right_masks)
            if is_sampled[splits.features[candidate]] and node < 1 << 30
        }
        assert is_sampled.sum() == 18 and gain == pytest.approx(
            max(gains.values(), default=0)
        )
        if split == LEAF:
            assert vote / VOTE_SCALE == pytest.approx(
                np.average(codes[-1], weights=weights * mask)
            )
            assert ((leaves == index) == mask).all()
        else:
            assert gains[split] == pytest.approx(gain)
            node_masks[2 * node] = mask & ~right_masks[split]
            node_masks[2 * node + 1] = mask & right_masks[split]
    assert len(nodes) > 30 and not node_masks


def test_bins_are_equal_frequency_and_separate_low_cardinality_values(inputs):
    df, encoding, _ = inputs
    (count_edges, constant_edges, amount_edges), indicators = Bins.fit(df, encoding)
    counts, amounts = np.array(
        rows_of(df.select("payments_count", "monthly_payment"))
    ).T
    assert (
        len(count_edges) == len(set(counts)) - 1
        and not constant_edges
        and indicators == [3, 5]
    )
    sizes = np.bincount(np.searchsorted(amount_edges, amounts))
    assert len(sizes) == MAX_BINS and np.ptp(sizes) <= 3


@pytest.fixture
def queries(monkeypatch, inputs, no_trees_on_the_driver):
    """Patch the model queries to use synthetic clients instead of reading a data directory."""
    monkeypatch.setattr(models, "_inputs", lambda *_: inputs)
    return models


def test_large_forest_predicted_rate_matches_observed_rate(spark, queries):
    bands = (
        queries.holdout_calibration(spark, "")
        .filter("model = 'random_forest'")
        .collect()
    )
    assert len(bands) == 10 and sum(band.row_count for band in bands) == 750
    predicted = sum(band.row_count * (band.mean_probability or 0) for band in bands)
    assert predicted == pytest.approx(
        sum(band.missed_count for band in bands), rel=0.05
    )


def test_large_forest_report_covers_all_train_and_test_rows(spark, queries):
    test, train = sorted(
        rows_of(queries.random_forest(spark, "").filter("report_row = 'accuracy'"))
    )
    assert (test[-1], train[-1]) == (750, 2250)
    assert min(test[2], train[2]) > 0.9


def test_large_forest_scores_each_holdout_row_once(spark, queries):
    scores = queries.score_holdout(spark, "").collect()
    assert len(scores) == len({row.client_id for row in scores}) == 750
    assert all(0 <= row.forest_probability <= 1 for row in scores)
    assert all(
        row.forest_prediction == (row.forest_probability > 0.5) for row in scores
    )


def test_analysis_saves_large_forest(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyhall.models.forest._MAX_DRAWS_FOR_MLLIB", 0)
    results = run_analysis(spark, *read_exports(spark, awkward_dir), str(tmp_path))
    assert results["train_and_evaluate"].count() == 10
    saved_model = ModelStore(spark, f"{tmp_path}/models/random_forest").load()
    assert saved_model.parts.select("tree").distinct().count() == 300


def test_large_forest_ranks_all_features_and_ignores_constant_feature(
    spark, queries, inputs
):
    importances = dict(
        row[:2] for row in rows_of(queries.feature_importance(spark, ""))
    )
    assert len(importances) == inputs.encoding.size and sum(
        importances.values()
    ) == pytest.approx(1)
    assert importances["lifetime_months"] == min(importances.values()) == 0


def test_large_forest_ranks_informative_features_first(spark, queries):
    top = sorted(rows_of(queries.top_features(spark, "")))
    assert [row[0] for row in top] == list(range(1, 11))
    assert [row[1] for row in top[:2]] == ["payments_count", "class_day_day 3"]
