"""Missed-payment prediction: feature preparation, train/test splits, training and evaluation."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhall.jobs import training
from tallyhall.jobs.csv_intake import load_exports
from tallyhall.jobs.feature_tables import describe_columns, publish_features
from tallyhall.models import evaluation, experiments
from tallyhall.models.experiments import IS_TRAIN, Holdout
from tallyhall.models.forest import fit_forest
from tallyhall.models.inputs import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    ModelInputs,
    describe_features,
    is_complete,
    prepare_inputs,
    with_split,
)
from tallyhall.models.logistic import fit_logistic
from tallyhall.operators import drift
from tallyhall.operators.encoding import Encoding
from tallyhall.plans import clients, survival
from tallyhall.plans.cleaning import EnrichmentRules, accept_times
from tallyhall.plans.clients import CLIENT_KEYS
from tallyhall.queries.analysis import client_summary
from tallyhall.queries.cleaning import latest_payments
from tallyhall.session import run_concurrently
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.csv_files import open_csv_files
from tallyhall.sources.scratch import materialize, new_scratch_path
from tallyhall.sources.stored import store
from tallyhall.sources.tables import Exports, read_exports


def one_hot_drop_first(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """List the model features in order and save the fitted ``encoding`` for reuse on other data."""
    inputs = _inputs(spark, data_dir, settings)
    output_dir = output_dir or new_scratch_path(spark, "one_hot_drop_first")
    store(inputs.encoding.to_table(), output_dir, "encoding")
    return describe_features(inputs)


def model_inputs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the feature vector and label for each client row with no missing numeric features."""
    inputs_df, encoding, _ = _inputs(spark, data_dir, settings)
    return encoding.locate(inputs_df).select(
        *CLIENT_KEYS, encoding.vector().alias("features"), LABEL
    )


def publish_feature_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the full and split feature tables, one column per feature, and describe the columns."""
    output_dir = output_dir or new_scratch_path(spark, "publish_feature_tables")
    dataset = _load_dataset(spark, data_dir, settings)
    return describe_columns(publish_features(dataset, output_dir, settings))


def stratified_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each model input row to train or test, stratified by label with exact split sizes."""
    split_df = with_split(_inputs(spark, data_dir, settings).rows, settings)
    return split_df.select(*CLIENT_KEYS, LABEL, "split")


def logistic_regression(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a logistic regression and report train and test metrics to reveal overfitting."""
    split_df, encoding = _load_split_inputs(spark, data_dir, settings)
    scored_df = fit_logistic(split_df.filter(IS_TRAIN), encoding).score(split_df)
    return evaluation.classification_report(
        scored_df, LABEL, "prediction", by=["split"]
    )


def random_forest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a random forest and report train and test metrics to reveal overfitting."""
    split_df, encoding = _load_split_inputs(spark, data_dir, settings)
    scored_df = fit_forest(split_df.filter(IS_TRAIN), encoding, settings).score(
        split_df
    )
    return evaluation.classification_report(
        scored_df, LABEL, "prediction", by=["split"]
    )


def logistic_coefficients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a logistic regression on the training set and list each feature's effect on the odds."""
    split_df, encoding = _load_split_inputs(spark, data_dir, settings)
    return fit_logistic(split_df.filter(IS_TRAIN), encoding).coefficient_table()


def feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a random forest on the training set and rank the features by importance."""
    split_df, encoding = _load_split_inputs(spark, data_dir, settings)
    return fit_forest(split_df.filter(IS_TRAIN), encoding, settings).importance_table()


def top_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    top: int = 10,
) -> DataFrame:
    """Return the ``top`` features by random forest importance."""
    ranked_df = feature_importance(spark, data_dir, settings)
    return ranked_df.filter(f"rank_no <= {top}").select(
        "rank_no", "feature", "importance"
    )


def score_holdout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return both models' probabilities and predictions for each holdout row."""
    return Holdout.fit(_inputs(spark, data_dir, settings), settings).scores()


def holdout_calibration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each model's probabilities with the observed missed-payment rates in ten bins."""
    return experiments.holdout_calibration(score_holdout(spark, data_dir, settings))


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit both models on the same split, save them and report their test metrics."""
    output_dir = output_dir or new_scratch_path(spark, "train_and_evaluate")
    return training.train_and_evaluate(
        _load_dataset(spark, data_dir, settings), output_dir, settings
    )


def classification_report(
    spark: SparkSession,
    data_dir: str,
    prediction: str = "int(payments_count = 1)",
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute precision, recall and F1 for a rule-based baseline on the client summary."""
    summary_df = client_summary(spark, data_dir, settings)
    return evaluation.classification_report(summary_df, LABEL, prediction)


def leak_free_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Evaluate without features that leak the label and with no client in both train and test."""
    output_dir = output_dir or new_scratch_path(spark, "leak_free_scores")
    return training.score_without_leakage(
        _load_dataset(spark, data_dir, settings), output_dir, settings
    )


def cross_validate_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cross-validate four regularization settings on five training folds and save the best model."""
    output_dir = output_dir or new_scratch_path(spark, "cross_validate_logistic")
    return training.tune_logistic(
        _load_dataset(spark, data_dir, settings), output_dir, settings
    )


def score_new_clients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save a model on the loaded exports, then score the clients in the CSV exports."""
    output_dir = output_dir or new_scratch_path(spark, "score_new_clients")
    model_dir = f"{output_dir}/logistic"

    def load_new_clients() -> DataFrame:
        new_exports = load_exports(open_csv_files(spark, data_dir), output_dir)
        return materialize(_build_dataset(new_exports, settings))

    train = partial(
        training.train_for_scoring, _load_dataset(spark, data_dir, settings), model_dir
    )
    dataset, _ = run_concurrently(spark, load_new_clients, train)
    return training.score_clients(dataset, model_dir, output_dir)


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Measure per-feature drift between the training data and the clients in the CSV exports."""
    output_dir = output_dir or new_scratch_path(spark, "feature_drift")
    new_exports = load_exports(open_csv_files(spark, data_dir), output_dir)
    datasets = (
        _load_dataset(spark, data_dir, settings),
        _build_dataset(new_exports, settings),
    )
    complete_datasets = (
        dataset.filter(is_complete(NUMERIC_FEATURES)) for dataset in datasets
    )
    return drift.compute_drift_distances(
        *complete_datasets, NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )


def forecast_lapses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    train: date = date(2024, 9, 1),
    test: date = date(2024, 11, 1),
    forecast: date = date(2025, 1, 1),
) -> DataFrame:
    """Predict active clients' churn probability, training at one cutoff and testing at a later one."""
    cutoffs = {"train": train, "test": test, "forecast": forecast}
    features_df = survival.lapse_features(
        latest_payments(spark, data_dir, settings), cutoffs
    )
    return training.forecast_lapses(
        features_df, output_dir or new_scratch_path(spark, "forecast_lapses")
    )


def _load_dataset(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return _build_dataset(read_exports(spark, data_dir), settings)


def _build_dataset(exports: Exports, settings: Settings) -> DataFrame:
    normalized_exports = exports.transform(accept_times, settings.time_format)
    return clients.model_dataset(normalized_exports, EnrichmentRules.of(settings))


def _inputs(spark: SparkSession, data_dir: str, settings: Settings) -> ModelInputs:
    return prepare_inputs(_load_dataset(spark, data_dir, settings))


def _load_split_inputs(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, Encoding]:
    inputs_df, encoding, _ = _inputs(spark, data_dir, settings)
    return with_split(inputs_df, settings), encoding
