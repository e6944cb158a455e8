"""Logistic regression with an L2 penalty, fitted by Newton's method over Spark aggregates.

MLlib's L-BFGS scales each feature by its standard deviation. A single outlier client with millions
of payments then dominates the scale, and the fit stops short of the minimum. Newton's method is
scale-invariant. It also needs about ten passes over the data instead of a hundred, and any number
of fits can share those passes.

Each row has only a few nonzero features, so the Hessian is sparse. Spark sums its entries, and
each Newton step is solved by conjugate gradients, regardless of the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.errors import DataValidationError
from tallyhall.models.inputs import LABEL, require_both_classes, add_prediction_columns
from tallyhall.operators.encoding import ONES, Encoding
from tallyhall.operators.reshaping import local_table, with_rank
from tallyhall.session import run_concurrently
from tallyhall.shipping import ship_library
from tallyhall.sources.scratch import materialize

MAX_ITERATIONS = 1000

# A fit has converged when a full step's predicted decrease is below this fraction of the objective.
_TOLERANCE = 1e-13
_ROUNDING_TOLERANCE = 1e-10

# Conjugate gradients stop when the squared residual falls to this fraction of its initial value.
_RESIDUAL_TOLERANCE = 1e-24


class Trial(NamedTuple):
    """Parameters of one fit, which minimizes total log loss + |coefficients|^2 / (2 ``c_value``).

    Features are unscaled and the intercept is unpenalized. Rows in ``held_out_fold`` are excluded.
    """

    c_value: float = 1.0
    held_out_fold: int | None = None


class LogisticModel(NamedTuple):
    """A fitted logistic regression with one coefficient per encoded feature and an intercept."""

    encoding: Encoding
    coefficients: Sequence[float]
    intercept: float

    def score(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Add ``probability`` and ``prediction``; both are null if any numeric feature is null."""
        margin = (
            self.encoding.weighted_sum(F.lit(np.array(self.coefficients)))
            + self.intercept
        )
        return add_prediction_columns(
            self.encoding.locate(df), 1 / (1 + F.exp(-margin)), prefix
        )

    def coefficient_table(self) -> DataFrame:
        """Return each feature's coefficient and odds ratio, ranked by descending coefficient."""
        coefficients_df = self.encoding.named(self.coefficients, "coefficient")
        coefficients_df = coefficients_df.withColumn("odds_ratio", F.exp("coefficient"))
        return with_rank(coefficients_df, F.desc("coefficient"), "feature")

    def write(self, spark: SparkSession, path: str) -> None:
        schema = "coefficients array<double>, intercept double"
        local_table(spark, [(self.coefficients, self.intercept)], schema).write.parquet(
            path
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str, encoding: Encoding) -> LogisticModel:
        return cls(encoding, *spark.read.parquet(path).first())


def fit_logistic(train: DataFrame, encoding: Encoding) -> LogisticModel:
    """Fit a single model on all rows with the default penalty."""
    return fit_trials(train.withColumn("fold_no", F.lit(0)), encoding, [Trial()])[
        Trial()
    ]


def fit_trials(
    train: DataFrame, encoding: Encoding, trials: Sequence[Trial]
) -> dict[Trial, LogisticModel]:
    """Fit one model per trial. ``train`` must have a ``fold_no`` column."""
    ship_library(train.sparkSession)
    numeric_values = encoding.numbers().alias("numbers")
    examples_df = materialize(
        encoding.locate(train).select(numeric_values, ONES, LABEL, "fold_no")
    )
    folds = {trial.held_out_fold for trial in trials}
    train_dfs = (
        examples_df.filter(~F.col("fold_no").eqNullSafe(fold)) for fold in folds
    )
    checks = (partial(require_both_classes, df, "training rows") for df in train_dfs)
    run_concurrently(train.sparkSession, *checks)

    fitted_weights = _fit_by_newton(examples_df, encoding.size, trials)
    return {
        trial: LogisticModel(encoding, weights[:-1].tolist(), float(weights[-1]))
        for trial, weights in zip(trials, fitted_weights)
    }


class _Derivatives(NamedTuple):
    """The log loss, its gradient, and the upper triangle of its Hessian in sparse COO format."""

    loss: float
    gradient: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    entries: np.ndarray

    def solve(self, added_diagonal: np.ndarray, rhs: np.ndarray) -> np.ndarray:
        """Solve ``(Hessian + diag(added_diagonal)) x = rhs`` by conjugate gradients.

        Jacobi (diagonal) preconditioning makes the solver insensitive to feature scale.
        """
        size = len(rhs)
        is_diag = self.rows == self.columns
        diagonal = added_diagonal + np.bincount(
            self.rows[is_diag], self.entries[is_diag], size
        )
        rows = self.rows[~is_diag]
        columns = self.columns[~is_diag]
        entries = self.entries[~is_diag]

        solution = np.zeros(size)
        residual = rhs.copy()
        direction = rhs / diagonal
        error = initial_error = residual @ direction
        for _ in range(MAX_ITERATIONS):
            if error <= _RESIDUAL_TOLERANCE * initial_error:
                break
            matvec = diagonal * direction
            matvec += np.bincount(rows, entries * direction[columns], size)
            matvec += np.bincount(columns, entries * direction[rows], size)
            step_size = error / (direction @ matvec)
            solution += step_size * direction
            residual -= step_size * matvec
            previous_error = error
            error = residual @ (residual / diagonal)
            direction = residual / diagonal + error / previous_error * direction
        return solution


class _OptimizerState:
    """State of a single fit. ``weights`` is the next point to evaluate, with the intercept last."""

    def __init__(self, trial: Trial, num_features: int) -> None:
        self.held_out_fold = trial.held_out_fold
        self.weights = np.zeros(num_features + 1)
        self.done = False
        self._penalty = np.append(np.full(num_features, 1 / trial.c_value), 0)
        self._best = self.weights
        self._best_objective = np.inf

    def advance(self, derivatives: _Derivatives) -> None:
        """Take a Newton step, or backtrack by half if the previous step increased the objective."""
        objective = derivatives.loss + self._penalty @ self.weights**2 / 2
        if not objective <= self._best_objective * (1 + _ROUNDING_TOLERANCE):
            self.weights = (self.weights + self._best) / 2
            return
        gradient = derivatives.gradient + self._penalty * self.weights
        step = derivatives.solve(self._penalty, gradient)
        self._best, self._best_objective = self.weights, objective
        self.weights = self.weights - step
        self.done = gradient @ step <= _TOLERANCE * objective


def _fit_by_newton(
    examples_df: DataFrame, num_features: int, trials: Sequence[Trial]
) -> list[np.ndarray]:
    states = [_OptimizerState(trial, num_features) for trial in trials]
    for _ in range(MAX_ITERATIONS):
        active_states = [state for state in states if not state.done]
        if not active_states:
            return [state.weights for state in states]
        points = [(state.weights, state.held_out_fold) for state in active_states]
        for state, derivatives in zip(
            active_states, _sum_derivatives(examples_df, points)
        ):
            state.advance(derivatives)
    raise DataValidationError(
        f"The logistic fit did not settle in {MAX_ITERATIONS} iterations"
    )


def _sum_derivatives(
    examples_df: DataFrame, points: Sequence[tuple[np.ndarray, int | None]]
) -> Iterator[_Derivatives]:
    """Compute the loss and its derivatives at every point in a single pass over the data.

    They are aggregated as one augmented sparse matrix: the Hessian, the gradient as an extra
    column, and the loss as the bottom-right entry.
    """
    map_batches = partial(_batch_derivatives, points=points)
    partials_df = examples_df.mapInArrow(
        map_batches, "point bigint, slot bigint, value double"
    )
    totals = (
        partials_df.groupBy("point", "slot")
        .agg(F.sum("value"))
        .toArrow()
        .sort_by("slot")
    )
    point_ids, slots, values = (column.to_numpy() for column in totals.columns)
    if not np.isfinite(values).all():
        raise DataValidationError(
            "Cannot fit a model: a feature is infinite or too large"
        )
    size = len(points[0][0])
    for point_id in range(len(points)):
        rows, columns = np.divmod(slots[point_ids == point_id], size + 1)
        entries = values[point_ids == point_id]
        in_hessian = columns < size
        last_column = np.bincount(rows[~in_hessian], entries[~in_hessian], size + 1)
        yield _Derivatives(
            last_column[-1],
            last_column[:-1],
            rows[in_hessian],
            columns[in_hessian],
            entries[in_hessian],
        )


def _batch_derivatives(
    batches: Iterator[pa.RecordBatch], points: Sequence[tuple[np.ndarray, int | None]]
) -> Iterator[pa.RecordBatch]:
    size = len(points[0][0])
    for batch in batches:
        indices, values = _to_padded_arrays(batch, intercept=size - 1)
        left, right = np.triu_indices(len(indices))
        offsets = indices * (size + 1)
        loss_slots = np.full(len(batch), size * (size + 1) + size)
        all_slots = np.vstack(
            [offsets[left] + indices[right], offsets + size, loss_slots]
        )
        slots, inverse_indices = _factorize_slots(all_slots.ravel(), (size + 1) ** 2)
        products = values[left] * values[right]
        signs = 2 * batch[LABEL].to_numpy() - 1
        for point_id, (weights, held_out_fold) in enumerate(points):
            margins = (values * weights[indices]).sum(axis=0)
            losses = np.logaddexp(0, -signs * margins)
            losses[batch["fold_no"].to_numpy() == held_out_fold] = 0
            p_correct = np.exp(-losses)
            p_wrong = -np.expm1(-losses)
            terms = np.vstack(
                [p_correct * p_wrong * products, -signs * p_wrong * values, losses]
            )
            sums = np.bincount(inverse_indices, terms.ravel())
            point_ids = np.full(len(sums), point_id)
            yield pa.record_batch({"point": point_ids, "slot": slots, "value": sums})


def _factorize_slots(
    slots: np.ndarray, matrix_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique slots (flat matrix indices) and the inverse indices, like ``np.unique``.

    Avoids sorting when the matrix has no more entries than ``slots``.
    """
    if matrix_size > len(slots):
        return np.unique(slots, return_inverse=True)
    is_used = np.zeros(matrix_size, bool)
    is_used[slots] = True
    return np.flatnonzero(is_used), (np.cumsum(is_used) - 1).take(slots)


def _to_padded_arrays(
    batch: pa.RecordBatch, intercept: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending feature indices and zero-padded values, with one column per input row."""
    numeric_values = batch["numbers"].flatten().to_numpy().reshape(len(batch), -1)
    counts = batch[ONES].value_lengths().to_numpy()
    is_active = np.arange(counts.max() + 1) <= counts[:, None]
    active_indices = np.full(is_active.shape, intercept)
    active_indices[:, :-1][is_active[:, 1:]] = batch[ONES].flatten().to_numpy() - 1
    indices = np.hstack([np.indices(numeric_values.shape)[1], active_indices])
    return indices.T.copy(), np.hstack([numeric_values, is_active]).T.copy()
