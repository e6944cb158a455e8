"""Test the logistic loss, gradient and Hessian against analytic formulas on synthetic data."""

import numpy as np
import pyarrow as pa
import pytest

from tallyhall.models.inputs import LABEL
from tallyhall.models.logistic import _batch_derivatives
from tallyhall.operators.encoding import ONES


@pytest.mark.parametrize("features, sorts", [(12, 0), (400, 1)])
def test_derivative_terms_are_sorted_only_for_wide_models(monkeypatch, features, sorts):
    rng, size = np.random.default_rng(2), 200
    numeric_values = rng.normal(size=(size, 2))
    labels = rng.integers(0, 2, size)
    one_hot_indices = [
        sorted(rng.choice(range(3, features + 1), n % 4, replace=False))
        for n in range(size)
    ]
    weights = rng.normal(size=features + 1)
    dense = np.zeros((size, features + 1))
    dense[:, :2], dense[:, -1] = numeric_values, 1
    for row, indices in zip(dense, one_hot_indices):
        row[np.array(indices, int) - 1] = 1
    columns = {
        "numbers": list(numeric_values),
        ONES: one_hot_indices,
        LABEL: labels,
        "fold_no": [0] * size,
    }
    batch = pa.record_batch(columns)
    unique = np.unique
    calls = []

    monkeypatch.setattr(
        np, "unique", lambda *a, **k: calls.append(a) or unique(*a, **k)
    )
    (sums,) = _batch_derivatives([batch], [(weights, None)])
    assert len(calls) == sorts

    actual = np.zeros((features + 2, features + 2))
    actual.flat[sums["slot"].to_numpy()] = sums["value"].to_numpy()
    probs = 1 / (1 + np.exp(-dense @ weights))
    assert np.allclose(
        actual[:-1, :-1], np.triu(dense.T * (probs * (1 - probs)) @ dense)
    )
    assert np.allclose(actual[:-1, -1], (probs - labels) @ dense)
    assert actual[-1, -1] == pytest.approx(
        -np.log(np.where(labels, probs, 1 - probs)).sum()
    )
