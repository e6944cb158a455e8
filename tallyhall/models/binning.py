"""Discretize features into one small integer bin code per column, as input for tree models."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.errors import DataValidationError
from tallyhall.operators.columns import quoted
from tallyhall.operators.encoding import ONES, Encoding

# Matches the default maxBins of MLlib's trees.
MAX_BINS = 32

# Values are bucketed on a logarithmic grid so the histogram size does not grow with the row count.
_GRID_STEPS = 1 << 14


class Bins(NamedTuple):
    """Bin ``thresholds`` per numeric column and the number of ``indicators`` per categorical one.

    A numeric value's code is the number of thresholds it exceeds. A categorical value's code is
    the 1-based index of its one-hot indicator within the column, or 0 if it has no indicator.
    """

    thresholds: Sequence[Sequence[float]]
    indicators: Sequence[int]

    @classmethod
    def fit(cls, df: DataFrame, encoding: Encoding) -> Bins:
        """Compute approximate equal-frequency bins for each numeric column, without sampling."""
        histogram = (
            df.select(F.posexplode(encoding.numbers()))
            .fillna(0)
            .groupBy("pos", F.rint(F.asinh("col") * _GRID_STEPS).alias("step"))
            .agg(F.min("col"), F.max("col"), F.count("*"))
            .toArrow()
            .sort_by("step")
        )
        positions, buckets, *bucket_stats = (
            column.to_numpy() for column in histogram.columns
        )
        if not np.isfinite(buckets).all():
            raise DataValidationError(
                "Cannot fit a model: a feature is infinite or not a number"
            )
        thresholds = [
            _compute_thresholds(
                *(values[positions == position] for values in bucket_stats)
            )
            for position in range(len(encoding.numeric))
        ]
        sizes = dict(
            encoding.levels.groupBy("source_column").agg(F.count("indicator")).collect()
        )
        return cls(thresholds, [sizes.get(name, 0) for name in encoding.categorical])

    @property
    def widths(self) -> list[int]:
        """The number of bins in each column."""
        return [
            max_code + 1 for max_code in (*map(len, self.thresholds), *self.indicators)
        ]

    @property
    def names(self) -> list[str]:
        return [f"_code{position}" for position in range(len(self.widths))]

    def codes(self, encoding: Encoding) -> list[Column]:
        """Return bin code expressions, aliased to `names`, for the output of `Encoding.locate`.

        Null numeric values are treated as 0.
        """
        exprs = [
            " + ".join(
                f"int(nvl(double({quoted(name)}), 0) > {edge!r}D)" for edge in edges
            )
            or "0"
            for name, edges in zip(encoding.numeric, self.thresholds)
        ]
        offset = len(encoding.numeric)
        for size in self.indicators:
            active_indices = (
                f"filter({ONES}, number -> number - {offset} BETWEEN 1 AND {size})"
            )
            exprs.append(f"nvl(get({active_indices}, 0) - {offset}, 0)")
            offset += size
        return [F.expr(expr).alias(name) for expr, name in zip(exprs, self.names)]


def _compute_thresholds(
    mins: np.ndarray, maxes: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Return the midpoints between adjacent buckets that are closest to the quantiles.

    If one value spans several quantiles, the extra thresholds shift to the following values.
    """
    midpoints = maxes[:-1] / 2 + mins[1:] / 2
    if len(midpoints) < MAX_BINS:
        return midpoints.tolist()
    cuts = np.arange(MAX_BINS - 1)
    cumsum = np.cumsum(counts)
    nearest = np.searchsorted(
        (cumsum[:-1] + cumsum[1:]) / 2, (cuts + 1) * cumsum[-1] / MAX_BINS
    )
    indices = cuts + np.maximum.accumulate(nearest - cuts)
    return midpoints[indices[indices < len(midpoints)]].tolist()
