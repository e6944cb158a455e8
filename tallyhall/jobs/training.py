"""Jobs that train classifiers and save them with the artifacts needed to evaluate or reuse them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.models import experiments
from tallyhall.models.evaluation import classification_report
from tallyhall.models.inputs import (
    LABEL,
    is_complete,
    prepare_inputs,
    require_both_classes,
    with_split,
)
from tallyhall.models.logistic import fit_logistic
from tallyhall.models.saving import ModelStore
from tallyhall.operators.encoding import HAS_UNSEEN_LEVEL, Encoding
from tallyhall.operators.reshaping import local_table
from tallyhall.plans.clients import CLIENT_KEYS
from tallyhall.plans.survival import CHURN_FEATURES
from tallyhall.session import run_concurrently
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.scratch import materialize
from tallyhall.sources.stored import store


def train_and_evaluate(
    dataset: DataFrame, output_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit both classifiers on the same train/test split and return their test set report.

    Writes both models, the ``split``, ``holdout_scores``, ``coefficients``, ``importances``
    and the number of excluded rows (``set_aside``).
    """
    spark = dataset.sparkSession
    inputs = prepare_inputs(dataset)
    require_both_classes(inputs.rows, "model inputs", at_least=2)
    holdout = experiments.Holdout.fit(inputs, settings)
    table_builders = {
        "holdout_scores": holdout.scores,
        "split": lambda: holdout.rows,
        "coefficients": holdout.logistic.coefficient_table,
        "importances": holdout.forest.importance_table,
        "set_aside": partial(
            local_table, spark, [[inputs.set_aside]], "row_count bigint"
        ),
    }

    def write_table(name: str) -> DataFrame:
        return store(table_builders[name](), output_dir, name)

    scores, *_ = run_concurrently(
        spark,
        *(partial(write_table, name) for name in table_builders),
        partial(ModelStore(spark, f"{output_dir}/logistic").save, holdout.logistic),
        partial(ModelStore(spark, f"{output_dir}/random_forest").save, holdout.forest),
    )
    return experiments.holdout_report(scores)


def score_without_leakage(
    dataset: DataFrame, output_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return leakage-free scores and write their test set metrics to ``leak_free_report``."""
    scores = experiments.leak_free_scores(prepare_inputs(dataset), settings)
    report = classification_report(
        scores.filter(experiments.IS_TEST), LABEL, "prediction"
    )
    store(report, output_dir, "leak_free_report")
    return scores.drop("prediction")


def tune_logistic(
    dataset: DataFrame, output_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cross-validate regularization strength on the training set and save the best refitted model."""
    inputs = prepare_inputs(dataset)
    train_df = with_split(inputs.rows, settings).filter(experiments.IS_TRAIN)
    cv_results, refitted_models = experiments.cross_validate(
        train_df, inputs.encoding, seed=settings.seed
    )
    cv_results = store(cv_results, output_dir, "cross_validation")
    best_model = refitted_models[cv_results.filter("is_best").first().c_value]
    ModelStore(dataset.sparkSession, f"{output_dir}/logistic").save(best_model)
    return cv_results


def train_for_scoring(dataset: DataFrame, model_dir: str) -> None:
    """Fit the logistic model on all complete rows and save it."""
    train_df, encoding, _ = prepare_inputs(dataset)
    ModelStore(dataset.sparkSession, model_dir).save(fit_logistic(train_df, encoding))


def score_clients(dataset: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Apply a saved classifier to a model dataset and write the result to ``scores``."""
    classifier = ModelStore(dataset.sparkSession, model_dir).load()
    scores = classifier.encoding.locate(classifier.score(dataset))
    scores = scores.select(*CLIENT_KEYS, HAS_UNSEEN_LEVEL, "probability", "prediction")
    return store(scores, output_dir, "scores")


def forecast_lapses(features: DataFrame, output_dir: str) -> DataFrame:
    """Score ``lapse_features`` with a logistic churn model fitted on the ``train`` stage.

    Writes ``lapse_report`` for the ``test`` stage. Rows in the ``forecast`` stage have no label yet.
    """
    label_expr = F.expr("if(stage = 'forecast', NULL, lapsed)")
    dataset = materialize(features.withColumn("lapsed", label_expr))
    train_df = dataset.filter(f"stage = 'train' AND {is_complete(CHURN_FEATURES)}")
    encoding = Encoding.fit(train_df, CHURN_FEATURES, [])
    scored_df = fit_logistic(
        train_df.withColumnRenamed("lapsed", LABEL), encoding
    ).score(dataset)
    test_df = scored_df.filter("stage = 'test' AND probability IS NOT NULL")
    store(
        classification_report(test_df, "lapsed", "prediction"),
        output_dir,
        "lapse_report",
    )
    return scored_df.drop("prediction")
