"""Test fitted models against a reference solver and check their holdout accuracy."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyhall import DataValidationError, Settings
from tallyhall.jobs import training
from tallyhall.models.evaluation import classification_report
from tallyhall.models.experiments import holdout_calibration
from tallyhall.models.forest import fit_forest
from tallyhall.models.inputs import prepare_inputs
from tallyhall.models.logistic import Trial, fit_logistic, fit_trials
from tallyhall.models.saving import ModelStore
from tallyhall.operators.encoding import Encoding
from tallyhall.operators.reshaping import local_table
from tallyhall.operators.splitting import assign_fold
from tallyhall.queries import analysis, models
from tallyhall.queries.sql import render_full_sql
from tallyhall.sources.stored import read_stored_table
from tests.support import assert_same_rows, query_expected_rows, connect_duckdb, rows_of

SMALL_FOREST_SETTINGS = Settings(forest_trees=20)


class ReferenceDataset:
    """Model inputs and train/test split for a data directory, computed with DuckDB."""

    def __init__(self, data_dir):
        rows = sorted(query_expected_rows(data_dir, "model_inputs"))
        split_rows = sorted(query_expected_rows(data_dir, "stratified_split"))
        self.features = sorted(query_expected_rows(data_dir, "one_hot_drop_first"))
        self.names = [feature[1] for feature in self.features]
        self.keys = [row[:2] for row in rows]
        self.x = np.array([row[2] for row in rows])
        self.y = np.array([row[3] for row in rows])
        self.train = np.array([row[3] == "train" for row in split_rows])


def fit_reference_logistic(x, y, c=1.0):
    """Minimize L2-regularized log loss with Newton's method. The last weight is the intercept."""
    design = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([1 / c] * x.shape[1] + [0])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = predict_probabilities(weights, x)
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + penalty
        weights -= np.linalg.solve(hessian, design.T @ (p - y) + penalty @ weights)
    return weights


def predict_probabilities(weights, x):
    return np.exp(-np.logaddexp(0, -(x @ weights[:-1] + weights[-1])))


@pytest.fixture(scope="module")
def sample(small_dir):
    return ReferenceDataset(small_dir)


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    """Run the full training job and return its output directory and evaluation report."""
    output_dir = str(tmp_path_factory.mktemp("trained"))
    return output_dir, rows_of(models.train_and_evaluate(spark, small_dir, output_dir))


def test_coefficients_match_reference_solver(spark, small_dir, sample):
    expected = fit_reference_logistic(sample.x[sample.train], sample.y[sample.train])
    rows = sorted(
        rows_of(models.logistic_coefficients(spark, small_dir)), key=lambda r: r[3]
    )
    coefficients = {row[0]: row[1] for row in rows}
    assert coefficients == pytest.approx(dict(zip(sample.names, expected)), abs=1e-7)
    assert rows == sorted(rows, key=lambda row: (-row[1], row[0]))
    assert [row[2] for row in rows] == pytest.approx([math.exp(row[1]) for row in rows])


def test_trial_matches_mllib_fit_on_training_folds(spark, small_dir):
    df, encoding, _ = prepare_inputs(analysis.model_dataset(spark, small_dir))
    df = df.selectExpr("*", "length(client_id) % 3 AS fold_no")
    trial = Trial(c_value=0.1, held_out_fold=1)
    newton = fit_trials(df, encoding, [trial])[trial]
    train_df = encoding.locate(df.filter("fold_no != 1"))
    mllib = LogisticRegression(
        labelCol="missed_payment",
        maxIter=1000,
        regParam=10 / train_df.count(),
        standardization=False,
    ).fit(train_df.withColumn("features", encoding.sparse_vector()))
    assert newton.coefficients == pytest.approx(mllib.coefficients.toArray(), abs=1e-3)
    assert newton.intercept == pytest.approx(mllib.intercept, abs=1e-3)


def test_logistic_matches_reference_with_high_cardinality_and_outlier(spark):
    rng = np.random.default_rng(1)
    counts = rng.integers(1, 10, 3000)
    levels = np.arange(3000) % 600
    labels = (counts + levels % 3 < rng.integers(1, 12, 3000)).astype(int)
    counts[0], labels[0] = 6_000_000, 0
    rows = zip(counts.tolist(), (f"{level:03}" for level in levels), labels.tolist())
    df = local_table(
        spark, rows, "payments_count long, class_time string, missed_payment int"
    )
    model = fit_logistic(df, Encoding.fit(df, ["payments_count"], ["class_time"]))
    expected = fit_reference_logistic(
        np.column_stack([counts, np.eye(600)[levels, 1:]]), labels
    )
    assert [*model.coefficients, model.intercept] == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize("label", [0, 1])
def test_logistic_converges_with_extreme_outlier(spark, label):
    # Low payment counts correlate with label 1. An outlier with label 0 fits this trend and leaves
    # the coefficient unchanged; one with label 1 forces it to about zero.
    clients = spark.range(1, 600).selectExpr(
        "id % 10 AS payments_count", "int(id % 10 < id % 7) AS missed_payment"
    )
    outlier = spark.range(1).selectExpr("5000000000", str(label))
    encoding = Encoding.fit(clients, ["payments_count"], [])
    baseline_coef = fit_logistic(clients, encoding).coefficients[0]
    assert baseline_coef < -0.3
    coef_with_outlier = fit_logistic(clients.union(outlier), encoding).coefficients[0]
    assert coef_with_outlier == pytest.approx(0 if label else baseline_coef, abs=1e-7)


def test_both_models_meet_baseline_accuracy(trained, sample):
    accuracy = {
        model: value for model, metric, value, *_ in trained[1] if metric == "accuracy"
    }
    x = sample.x[~sample.train]
    y = sample.y[~sample.train]
    assert accuracy["random_forest"] >= np.mean((x[:, 0] == 1) == y) - 0.02
    assert accuracy["logistic"] >= max(y.mean(), 1 - y.mean())
    support = {"0": sum(y == 0), "1": sum(y == 1)}
    assert len(trained[1]) == 10
    assert all(row[-1] == support.get(row[1], len(y)) for row in trained[1])


def test_importances_sum_to_one_and_rank_payments_count_in_top_two(
    spark, trained, sample
):
    rows = rows_of(read_stored_table(spark, trained[0], "importances"))
    assert sorted(row[0] for row in rows) == sorted(sample.names)
    assert sum(row[1] for row in rows) == pytest.approx(1)
    assert {name: rank for name, _, rank in rows}["payments_count"] <= 2


def test_saved_models_reproduce_stored_scores(spark, trained):
    output_dir, _ = trained
    test_df = read_stored_table(spark, output_dir, "split").filter("split = 'test'")
    stored_df = read_stored_table(spark, output_dir, "holdout_scores")
    for name, prefix in (("logistic", "logistic_"), ("random_forest", "forest_")):
        test_df = (
            ModelStore(spark, f"{output_dir}/{name}").load().score(test_df, prefix)
        )
    assert_same_rows(test_df.select(stored_df.columns), stored_df)


def test_incomplete_rows_are_counted(spark, small_dir, trained, sample):
    incomplete_count = len(query_expected_rows(small_dir, "model_dataset")) - len(
        sample.y
    )
    assert incomplete_count > 0
    assert rows_of(read_stored_table(spark, trained[0], "set_aside")) == [
        (incomplete_count,)
    ]


def test_holdout_scores_match_reference_on_edge_cases(spark, awkward_dir):
    ref = ReferenceDataset(awkward_dir)
    scores = sorted(
        rows_of(models.score_holdout(spark, awkward_dir, SMALL_FOREST_SETTINGS))
    )
    expected = predict_probabilities(
        fit_reference_logistic(ref.x[ref.train], ref.y[ref.train]), ref.x[~ref.train]
    )
    assert [row[:2] for row in scores] == [
        k for k, is_train in zip(ref.keys, ref.train) if not is_train
    ]
    assert [row[3] for row in scores] == pytest.approx(expected, abs=1e-7)
    assert all(row[4] == (row[3] > 0.5) and row[6] == (row[5] > 0.5) for row in scores)


def test_top_features_returns_ten_ranked_by_importance(spark, tiny_dir):
    top = sorted(rows_of(models.top_features(spark, tiny_dir, SMALL_FOREST_SETTINGS)))
    assert [row[0] for row in top] == list(range(1, 11))
    assert top == sorted(top, key=lambda row: (-row[2], row[1]))


def test_each_model_reports_train_and_test_accuracy(spark, small_dir, sample):
    def get_accuracies(report):
        return {
            split: value
            for split, metric, value, *_ in rows_of(report)
            if metric == "accuracy"
        }

    weights = fit_reference_logistic(sample.x[sample.train], sample.y[sample.train])
    is_correct = (predict_probabilities(weights, sample.x) > 0.5) == sample.y
    expected = {
        "train": is_correct[sample.train].mean(),
        "test": is_correct[~sample.train].mean(),
    }
    assert get_accuracies(
        models.logistic_regression(spark, small_dir)
    ) == pytest.approx(expected)
    assert (
        get_accuracies(models.random_forest(spark, small_dir, SMALL_FOREST_SETTINGS))[
            "test"
        ]
        > 0.85
    )


def test_leak_free_scores_assign_each_client_to_one_split(
    spark, small_dir, sample, tmp_path
):
    scores = sorted(rows_of(models.leak_free_scores(spark, small_dir, str(tmp_path))))
    assert [row[:2] for row in scores] == sample.keys

    client_splits = {(client, split) for client, _, _, split, _ in scores}
    assert len(client_splits) == len({client for client, _ in client_splits})
    assert Counter(split for _, split in client_splits)["test"] == math.ceil(
        len(client_splits) / 4
    )

    is_train = np.array([row[3] == "train" for row in scores])
    expected = predict_probabilities(
        fit_reference_logistic(sample.x[is_train, 2:], sample.y[is_train]),
        sample.x[:, 2:],
    )
    assert [row[4] for row in scores] == pytest.approx(expected, abs=1e-7)
    report = rows_of(read_stored_table(spark, str(tmp_path), "leak_free_report"))
    assert max(row[-1] for row in report) == sum(~is_train)


def test_cross_validation_matches_reference_and_saves_best_model(
    spark, small_dir, sample, tmp_path
):
    trials = rows_of(models.cross_validate_logistic(spark, small_dir, str(tmp_path)))

    x = sample.x[sample.train]
    y = sample.y[sample.train]
    keys = [key for key, is_train in zip(sample.keys, sample.train) if is_train]
    df = local_table(spark, keys, "client_id string, postcode string")
    folds = np.array(rows_of(df.select(assign_fold(df, df.columns, 5, 42)))).ravel()
    losses = Counter()
    for c_value, fold, fold_rows, log_loss, accuracy, _ in trials:
        val_mask = folds == fold
        p = predict_probabilities(
            fit_reference_logistic(x[~val_mask], y[~val_mask], c_value), x[val_mask]
        )
        assert fold_rows == val_mask.sum()
        assert log_loss == pytest.approx(
            -np.log(np.where(y[val_mask], p, 1 - p)).mean(), rel=1e-7
        )
        assert accuracy == pytest.approx(np.mean((p > 0.5) == y[val_mask]))
        losses[c_value] += log_loss

    best_c = min(losses, key=losses.get)
    assert len(trials) == 20
    assert [row[0] for row in trials if row[-1]] == [best_c] * 5
    saved_model = ModelStore(spark, f"{tmp_path}/logistic").load()
    assert saved_model.coefficients == pytest.approx(
        fit_reference_logistic(x, y, best_c)[:-1], abs=1e-7
    )


def test_new_clients_are_scored_with_training_encoding(spark, small_dir, sample):
    connection = connect_duckdb(small_dir)
    categorical_cols = ["postcode", "class_day", "class_time", "class_type"]
    train_df = connection.sql(render_full_sql("complete_model_rows")).df()[
        categorical_cols
    ]
    new_df = connection.sql(render_full_sql("csv_model_dataset")).df()
    new_df = new_df.sort_values(["client_id", "postcode"])
    x = np.column_stack(
        [
            new_df[name] if level is None else new_df[name] == level
            for _, _, name, level, _ in sample.features
        ]
    )
    is_complete = ~np.isnan(x).any(axis=1)
    has_unseen_level = (
        sum(
            new_df[name].notna() & ~new_df[name].isin(train_df[name])
            for name in categorical_cols
        )
        > 0
    )

    scores = sorted(rows_of(models.score_new_clients(spark, small_dir)))
    assert [row[:3] for row in scores] == list(
        zip(new_df.client_id, new_df.postcode, has_unseen_level)
    )
    assert has_unseen_level.any() and not is_complete.all()
    assert [row[3:] != (None, None) for row in scores] == list(is_complete)
    expected = predict_probabilities(
        fit_reference_logistic(sample.x, sample.y), x[is_complete]
    )
    assert [row[3] for row in scores if row[3] is not None] == pytest.approx(
        expected, abs=1e-7
    )


def make_synthetic_dataset(spark, labels):
    rows = [
        (f"c{n}", "SE23", label, 3, n % 7, f"day {label}")
        for n, label in enumerate(labels)
    ]
    schema = (
        "client_id string, postcode string, missed_payment int, "
        "payments_count int, monthly_payment double, class_day string"
    )
    return local_table(spark, rows, schema)


def test_forest_finds_informative_feature_and_ignores_constant_feature(spark):
    df, encoding, _ = prepare_inputs(make_synthetic_dataset(spark, [0, 1] * 100))
    rows = rows_of(fit_forest(df, encoding, SMALL_FOREST_SETTINGS).importance_table())
    assert [row[0] for row in rows] == [
        "class_day_day 1",
        "monthly_payment",
        "payments_count",
    ]
    assert rows[-1][1] == 0


def test_forest_is_independent_of_input_partitioning(spark):
    dataset = make_synthetic_dataset(spark, [n**3 % 11 % 2 for n in range(200)])
    dataset = dataset.selectExpr(
        "* EXCEPT (class_day)", "right(client_id, 1) AS class_day"
    )
    inputs = (
        prepare_inputs(dataset.repartition(num_partitions)) for num_partitions in (1, 5)
    )
    baseline, partitioned = (
        fit_forest(df, encoding, SMALL_FOREST_SETTINGS) for df, encoding, _ in inputs
    )
    assert baseline.groves[0].getMaxDepth() == 30
    assert_same_rows(baseline.importance_table(), partitioned.importance_table())


def test_forest_scores_in_session_with_observed_metrics(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    df, encoding, _ = prepare_inputs(make_synthetic_dataset(session, [0, 1] * 100))
    scored = fit_forest(df, encoding, SMALL_FOREST_SETTINGS).score(df)
    assert scored.filter("prediction = missed_payment").count() == 200


@pytest.mark.parametrize("fit", [fit_logistic, fit_forest])
def test_fit_rejects_single_class_input(spark, fit):
    df, encoding, _ = prepare_inputs(make_synthetic_dataset(spark, [1] * 9))
    with pytest.raises(
        DataValidationError, match=r"one class only \(missed_payment = 1\)"
    ):
        fit(df, encoding)


def test_stratified_split_rejects_single_row_class(spark, tmp_path):
    with pytest.raises(DataValidationError, match="missed_payment = 0 has only 1 row"):
        training.train_and_evaluate(
            make_synthetic_dataset(spark, [0] + [1] * 9), str(tmp_path)
        )


def test_class_without_true_positives_scores_zero(spark):
    df = local_table(spark, [(0, 0), (0, 0), (0, 1)], "truth int, guess int")
    assert_same_rows(
        classification_report(df, "truth", "guess"),
        [
            ("0", 1.0, 2 / 3, 0.8, 3),
            ("1", 0.0, 0.0, 0.0, 0),
            ("accuracy", 2 / 3, 2 / 3, 2 / 3, 3),
            ("macro avg", 0.5, 1 / 3, 0.4, 3),
            ("weighted avg", 1.0, 2 / 3, 0.8, 3),
        ],
    )
    assert classification_report(df.filter("truth = 7"), "truth", "guess").isEmpty()


def test_calibration_bands_include_upper_bound(spark):
    scores = local_table(
        spark,
        [(0, 0.0, 0.3), (1, 0.1, 0.3), (1, 0.7, 0.3), (1, 1.0, 0.5000001)],
        "missed_payment int, logistic_probability double, forest_probability double",
    )
    bands = rows_of(holdout_calibration(scores))
    assert len(bands) == 20 and ("logistic", 2, 0.1, 0.2, 0, 0, None, None) in bands
    assert sorted(band for band in bands if band[4]) == [
        ("logistic", 1, 0.0, 0.1, 2, 1, 0.05, 0.5),
        ("logistic", 7, 0.6, 0.7, 1, 1, 0.7, 1.0),
        ("logistic", 10, 0.9, 1.0, 1, 1, 1.0, 1.0),
        ("random_forest", 3, 0.2, 0.3, 3, 2, 0.3, 2 / 3),
        ("random_forest", 6, 0.5, 0.6, 1, 1, 0.5000001, 1.0),
    ]


def test_feature_tables_store_model_inputs_as_named_columns(
    spark, small_dir, sample, tmp_path
):
    summary_df = models.publish_feature_tables(spark, small_dir, str(tmp_path))
    names = [*sample.names, "missed_payment"]
    values = np.column_stack([sample.x, sample.y])
    split_masks = {
        "all": sample.train | True,
        "train": sample.train,
        "test": ~sample.train,
    }
    for split, mask in split_masks.items():
        stored_df = read_stored_table(spark, str(tmp_path), f"{split}_features")
        assert stored_df.columns == ["client_id", "postcode", *names]
        assert np.allclose(
            [row[2:] for row in sorted(rows_of(stored_df))], values[mask]
        )
    sizes = [int(mask.sum()) for mask in split_masks.values()]
    totals = np.array(
        [values[mask].sum(axis=0) for mask in split_masks.values()]
    ).T.tolist()
    stats = zip(names, np.count_nonzero(values, axis=0).tolist(), totals)
    expected = [
        (n, name, *sizes, nonzeros, *sums)
        for n, (name, nonzeros, sums) in enumerate(stats, 1)
    ]
    assert_same_rows(summary_df, expected)


def test_lapse_forecast_trains_on_earliest_cutoff(spark, small_dir, tmp_path):
    scored = sorted(rows_of(models.forecast_lapses(spark, small_dir, str(tmp_path))))
    assert_same_rows(
        [row[:-1] for row in scored], query_expected_rows(small_dir, "lapse_features")
    )
    assert all((row[4] is None) == (row[-1] is None) for row in scored)

    complete_rows = [row for row in scored if row[4] is not None]
    x = np.array([row[2:6] for row in complete_rows])
    stages = np.array([row[0] for row in complete_rows])
    y = np.array([row[6] for row in complete_rows if row[0] == "train"])
    expected = predict_probabilities(fit_reference_logistic(x[stages == "train"], y), x)
    assert [row[-1] for row in complete_rows] == pytest.approx(expected, abs=1e-7)
    report = rows_of(read_stored_table(spark, str(tmp_path), "lapse_report"))
    assert max(row[-1] for row in report) == sum(stages == "test")
