"""Train and evaluate the classifiers with a holdout, a leakage-free holdout or cross-validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.errors import DataValidationError
from tallyhall.models.evaluation import classification_report
from tallyhall.models.forest import Forest, fit_forest
from tallyhall.models.inputs import LABEL, ModelInputs, require_both_classes, with_split
from tallyhall.models.logistic import LogisticModel, Trial, fit_logistic, fit_trials
from tallyhall.operators.encoding import Encoding
from tallyhall.operators.reshaping import local_table
from tallyhall.operators.sizes import reusable
from tallyhall.operators.splitting import TEST, TRAIN, assign_fold, assign_grouped_split
from tallyhall.plans.clients import CLIENT_KEYS
from tallyhall.session import run_concurrently
from tallyhall.settings import DEFAULT_SETTINGS, Settings

IS_TRAIN = f"split = '{TRAIN}'"
IS_TEST = f"split = '{TEST}'"

# These features leak the label: it is 1 for a single payment, which also implies zero lifetime.
LEAKING_FEATURES = ("payments_count", "lifetime_months")

PENALTY_CANDIDATES = (0.01, 0.1, 1.0, 10.0)


class Holdout(NamedTuple):
    """Both classifiers, fitted on the same training split of ``rows``."""

    rows: DataFrame
    logistic: LogisticModel
    forest: Forest

    @classmethod
    def fit(cls, inputs: ModelInputs, settings: Settings = DEFAULT_SETTINGS) -> Holdout:
        split_df = reusable(with_split(inputs.rows, settings))
        train = split_df.filter(IS_TRAIN)
        fit_jobs = (
            partial(fit_logistic, train, inputs.encoding),
            partial(fit_forest, train, inputs.encoding, settings),
        )
        return cls(split_df, *run_concurrently(split_df.sparkSession, *fit_jobs))

    def scores(self) -> DataFrame:
        """Return each model's probability and prediction for every test row."""
        test = self.rows.filter(IS_TEST)
        scored_df = self.forest.score(self.logistic.score(test, "logistic_"), "forest_")
        return scored_df.select(
            *CLIENT_KEYS, LABEL, *scored_df.columns[len(test.columns) :]
        )


def holdout_report(scores_df: DataFrame) -> DataFrame:
    """Build a classification report per ``model`` from ``Holdout.scores``."""
    predictions_df = scores_df.selectExpr(
        LABEL,
        "stack(2, 'logistic', logistic_prediction, 'random_forest', forest_prediction) "
        "AS (model, prediction)",
    )
    return classification_report(predictions_df, LABEL, "prediction", by=["model"])


def holdout_calibration(scores_df: DataFrame, num_bands: int = 10) -> DataFrame:
    """Compare predicted and observed rates in ``Holdout.scores`` by model and probability band.

    Bands include their upper bound, and the first also includes 0. Empty bands are retained.
    """
    # Compare against the reported band edges to avoid rounding errors from multiplication.
    band_index = sum(
        (F.col("chance") > i / num_bands).cast("int") for i in range(1, num_bands)
    )
    band_stats_df = (
        scores_df.selectExpr(
            LABEL,
            "stack(2, 'logistic', logistic_probability, 'random_forest', forest_probability) "
            "AS (model, chance)",
        )
        .groupBy("model", (F.lit(1) + band_index).alias("band_no"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"sum({LABEL}) AS missed_count"),
            F.expr(
                "least(max(chance), greatest(min(chance), avg(chance))) AS mean_probability"
            ),
        )
    )
    all_bands_df = local_table(
        scores_df.sparkSession,
        (
            (model, band_no, (band_no - 1) / num_bands, band_no / num_bands)
            for model, band_no in product(
                ("logistic", "random_forest"), range(1, num_bands + 1)
            )
        ),
        "model string, band_no int, band_low double, band_high double",
    )
    return (
        all_bands_df.join(band_stats_df, ["model", "band_no"], "left")
        .selectExpr("*", "missed_count / row_count AS observed_rate")
        .fillna(0, ["row_count", "missed_count"])
    )


def leak_free_scores(
    inputs: ModelInputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score every row with a model trained without label-leaking features or test clients."""
    split = assign_grouped_split(
        inputs.rows, ["client_id"], settings.test_share, settings.seed
    )
    df = inputs.rows.withColumn("split", split)
    logistic = fit_logistic(
        df.filter(IS_TRAIN), inputs.encoding.without(*LEAKING_FEATURES)
    )
    return logistic.score(df).select(
        *CLIENT_KEYS, LABEL, "split", "probability", "prediction"
    )


def cross_validate(
    train: DataFrame,
    encoding: Encoding,
    c_values: Sequence[float] = PENALTY_CANDIDATES,
    num_folds: int = 5,
    seed: int = DEFAULT_SETTINGS.seed,
) -> tuple[DataFrame, dict[float, LogisticModel]]:
    """Compute the logistic model's log loss and accuracy per ``c_value`` and held-out fold.

    Also returns a model per ``c_value`` refitted on all rows. All fits share each data pass.
    """
    if require_both_classes(train, "training rows") < num_folds:
        raise DataValidationError(
            f"Cannot cross-validate: fewer than {num_folds} training rows"
        )
    folds_df = train.withColumn(
        "fold_no", assign_fold(train, CLIENT_KEYS, num_folds, seed)
    )
    trials = [
        Trial(*params) for params in product(c_values, [*range(1, num_folds + 1), None])
    ]
    models = fit_trials(folds_df, encoding, trials)
    refitted_models = {c_value: models.pop(Trial(c_value)) for c_value in c_values}
    return _score_held_out_folds(folds_df, encoding, models), refitted_models


def _score_held_out_folds(
    folds_df: DataFrame, encoding: Encoding, models: Mapping[Trial, LogisticModel]
) -> DataFrame:
    models_df = local_table(
        folds_df.sparkSession,
        (
            (*trial, model.intercept, model.coefficients)
            for trial, model in models.items()
        ),
        "c_value double, fold_no int, intercept double, weights array<double>",
    )
    loss_expr = f"greatest(margin, 0) + log1p(exp(-abs(margin))) - {LABEL} * margin"
    metrics_df = (
        encoding.locate(folds_df)
        .join(F.broadcast(models_df), "fold_no")
        .withColumn(
            "margin", encoding.weighted_sum(F.col("weights")) + F.col("intercept")
        )
        .groupBy("c_value", "fold_no")
        .agg(
            F.expr("count(*) AS fold_rows"),
            F.expr(f"avg({loss_expr}) AS log_loss"),
            F.expr(f"avg(int(int(margin > 0) = {LABEL})) AS accuracy"),
        )
    )
    mean_loss = F.avg("log_loss").over(Window.partitionBy("c_value"))
    loss_rank = F.rank().over(Window.orderBy("mean_loss", "c_value"))
    ranked_df = metrics_df.withColumn("mean_loss", mean_loss).withColumn(
        "is_best", loss_rank == 1
    )
    return ranked_df.drop("mean_loss")
