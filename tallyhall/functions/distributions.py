"""Tail probabilities as column expressions, so many statistical tests can run in one query plan."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOG_GAMMA_THREE_HALVES = math.lgamma(1.5)

# Enough terms for full double precision on either side of h = 2.
_SERIES_TERMS = 40
_FRACTION_TERMS = 200


def chi_square_upper_tail(statistic: str, degrees_of_freedom: str) -> Column:
    """Compute the p-value of a chi-square statistic. Both arguments are column names.

    With h = statistic / 2, the tail for k degrees of freedom is a finite sum of k // 2 terms
    h^a e^-h / Gamma(a + 1), plus erfc(sqrt(h)) if k is odd (Abramowitz and Stegun 26.4.4, 26.4.5).
    """
    h = f"(double({statistic}) / 2)"
    num_terms = f"{degrees_of_freedom} DIV 2"
    return F.expr(
        f"""CASE WHEN {degrees_of_freedom} = 0 OR {statistic} <= 0 THEN 1D
                 WHEN {degrees_of_freedom} % 2 = 0 THEN least(1D, {_sum_series_terms(h, num_terms, odd=False)})
                 ELSE least(1D, {_erfc_sqrt(h)} + {_sum_series_terms(h, num_terms, odd=True)}) END"""
    )


def _sum_series_terms(h: str, count: str, *, odd: bool) -> str:
    """Return SQL that sums the first ``count`` terms, for a = 0, 1, ... or a = 1/2, 3/2, ...

    Terms are computed in log space to avoid overflow.
    """
    first_a, log_gamma = (0.5, _LOG_GAMMA_THREE_HALVES) if odd else (0.0, 0.0)
    return f"""aggregate(
        slice(sequence(0, {count}), 2, int({count})),
        struct(0D AS total, {first_a}D * ln({h}) - {h} - ({log_gamma!r}D) AS log_term),
        (so_far, i) -> struct(so_far.total + exp(so_far.log_term) AS total,
                              so_far.log_term + ln({h} / (i + {first_a}D)) AS log_term),
        so_far -> so_far.total)"""


def _erfc_sqrt(h: str) -> str:
    """Return SQL for erfc(sqrt(h)).

    Uses one minus the series for small h and Laplace's continued fraction for large h.
    """
    fraction = f"""aggregate(sequence({_FRACTION_TERMS}, 1), sqrt({h}),
                             (rest, i) -> sqrt({h}) + i / 2 / rest)"""
    return f"""if({h} < 2, 1 - {_sum_series_terms(h, str(_SERIES_TERMS), odd=True)},
                  exp(-{h}) / sqrt(pi()) / {fraction})"""
