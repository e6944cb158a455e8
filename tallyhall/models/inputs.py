"""Prepare feature vectors and labels from the model dataset."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.errors import DataValidationError
from tallyhall.operators.columns import get_existing_columns, select_existing_columns
from tallyhall.operators.encoding import HAS_UNSEEN_LEVEL, ONES, Encoding
from tallyhall.operators.splitting import stratified_split
from tallyhall.plans.cleaning import CLASS_COLUMNS
from tallyhall.plans.clients import CLIENT_KEYS
from tallyhall.session import run_concurrently
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.scratch import materialize

log = logging.getLogger(__name__)

LABEL = "missed_payment"
NUMERIC_FEATURES = ("payments_count", "lifetime_months", "monthly_payment")
CATEGORICAL_FEATURES = ("postcode", *CLASS_COLUMNS)


class ModelInputs(NamedTuple):
    """The complete rows, the encoding fitted on them, and the number of excluded rows."""

    rows: DataFrame
    encoding: Encoding
    set_aside: int


def is_complete(numeric_cols: Sequence[str]) -> str:
    """Return a SQL predicate requiring all numeric features to be non-null. Nothing is imputed."""
    return " AND ".join(f"{name} IS NOT NULL" for name in numeric_cols) or "true"


def prepare_inputs(
    dataset: DataFrame,
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
) -> ModelInputs:
    """Materialize the columns the models need and fit the encoding on the complete rows."""
    input_cols = dict.fromkeys([*CLIENT_KEYS, LABEL, *numeric_cols, *categorical_cols])
    input_df = materialize(select_existing_columns(dataset, input_cols))
    complete_predicate = is_complete(get_existing_columns(input_df, numeric_cols))
    encoding, num_excluded = run_concurrently(
        dataset.sparkSession,
        lambda: Encoding.fit(
            input_df.filter(complete_predicate), numeric_cols, categorical_cols
        ),
        input_df.filter(f"NOT ({complete_predicate})").count,
    )
    log.info("Set aside %d rows with a null numeric feature", num_excluded)
    return ModelInputs(input_df.filter(complete_predicate), encoding, num_excluded)


def describe_features(inputs: ModelInputs) -> DataFrame:
    """Return one row per feature with its vector position and its count of nonzero rows."""
    rows, encoding, _ = inputs
    features_df = encoding.features()
    index_sql = ", ".join(
        f"if({name} != 0, {n}, NULL)" for n, name in enumerate(encoding.numeric, 1)
    )
    counts_df = (
        encoding.locate(rows)
        .selectExpr(f"explode(array({index_sql}) || {ONES}) AS feature_no")
        .groupBy("feature_no")
        .count()
    )
    return features_df.join(counts_df, "feature_no", "left").selectExpr(
        *features_df.columns, "coalesce(count, 0) AS nonzero_rows"
    )


def with_split(rows: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add a ``split`` column assigning each row to ``train`` or ``test``, stratified by label."""
    split = stratified_split(
        rows, CLIENT_KEYS, LABEL, settings.test_share, settings.seed
    )
    return rows.withColumn("split", split)


def add_prediction_columns(
    rows: DataFrame, probability: Column, prefix: str
) -> DataFrame:
    """Add the missed-payment ``probability`` and ``prediction``; drop encoding helper columns."""
    prediction = F.expr(f"int({prefix}probability > 0.5)").alias(f"{prefix}prediction")
    scored_df = rows.withColumn(f"{prefix}probability", probability).select(
        "*", prediction
    )
    return scored_df.drop(ONES, HAS_UNSEEN_LEVEL)


def require_both_classes(rows: DataFrame, what: str, at_least: int = 1) -> int:
    """Validate that both classes have ``at_least`` rows and return the total row count."""
    class_counts = dict(rows.groupBy(LABEL).count().collect())
    if len(class_counts) < 2:
        detail = (
            f"one class only ({LABEL} = {min(class_counts)})"
            if class_counts
            else "nothing"
        )
        raise DataValidationError(f"Cannot fit a model: the {what} hold {detail}")
    for label, count in class_counts.items():
        if count < at_least:
            raise DataValidationError(
                f"Cannot split the {what}: class {LABEL} = {label} has only {count} row"
            )
    return sum(class_counts.values())
