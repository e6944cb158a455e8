"""Pearson correlations between numeric columns and one-hot indicators of categorical columns.

Indicators are never expanded into separate columns. Their correlations are derived from counts
and sums per level, so the cost per row depends on the number of columns rather than on their
cardinality. Nulls are handled by pairwise deletion.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.operators.columns import nans_to_null, quoted, select_existing_columns
from tallyhall.operators.encoding import ONES, Encoding
from tallyhall.operators.reshaping import local_table, union_all
from tallyhall.session import run_concurrently
from tallyhall.sources.scratch import materialize

_MOMENTS_SCHEMA = (
    "position_a int, position_b int, pair_count bigint, "
    "products double, squares_a double, squares_b double"
)


class _Moments(NamedTuple):
    """Sums of centred products and squares, over the rows where both features are non-null."""

    pair_count: int = 0
    products: float = 0.0
    squares_a: float = 0.0
    squares_b: float = 0.0
    mean_a: float = 0.0


def compute_pairwise_correlations(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Compute the lower triangle (``position_a >= position_b``), skipping missing columns.

    ``correlation`` is null if either feature is constant on the pair's ``pair_count`` rows.
    """
    spark = df.sparkSession
    df = materialize(
        nans_to_null(select_existing_columns(df, [*numeric_cols, *categorical_cols]))
    )
    numeric_cols = [name for name in numeric_cols if name in df.columns]
    encoding, moments, row_count = run_concurrently(
        spark,
        lambda: Encoding.fit(df, numeric_cols, categorical_cols),
        lambda: _compute_numeric_moments(df, numeric_cols),
        df.count,
    )

    moment_dfs = [
        local_table(
            spark,
            [(*pair, *stats[:4]) for pair, stats in moments.items()],
            _MOMENTS_SCHEMA,
        )
    ]
    if encoding.indicator_count:
        moment_dfs.append(_compute_indicator_pair_moments(df, encoding, row_count))
        if numeric_cols:
            diagonal_moments = [
                moments[position, position]
                for position in range(1, len(numeric_cols) + 1)
            ]
            moment_dfs.append(
                _compute_indicator_numeric_moments(df, encoding, diagonal_moments)
            )

    pairs_df = union_all(moment_dfs)
    for side in "ab":
        names_df = encoding.features().select("feature_no", "feature")
        pairs_df = pairs_df.join(
            names_df.toDF(f"position_{side}", f"feature_{side}"), f"position_{side}"
        )
    return pairs_df.selectExpr(
        "feature_a",
        "feature_b",
        "position_a",
        "position_b",
        "pair_count",
        """if(squares_a > 0 AND squares_b > 0,
              greatest(-1D, least(1D, products / sqrt(squares_a * squares_b))),
              NULL) AS correlation""",
    )


def to_symmetric_matrix(lower_triangle: DataFrame) -> DataFrame:
    """Mirror the lower triangle into a full matrix with one row per ordered feature pair."""
    mirrored_df = lower_triangle.selectExpr(
        "stack(2, feature_a, feature_b, true, feature_b, feature_a, position_a != position_b) "
        "AS (one, other, is_new)",
        "pair_count",
        "correlation",
    )
    return mirrored_df.filter("is_new").selectExpr(
        "one AS feature_a", "other AS feature_b", "pair_count", "correlation"
    )


def _compute_numeric_moments(
    df: DataFrame, numeric_cols: Sequence[str]
) -> dict[tuple[int, int], _Moments]:
    """Compute pairwise moments. Spark centres on a running mean, so constants give exactly zero."""
    value_exprs = [f"double({quoted(name)})" for name in numeric_cols]
    moments = {
        (a, b): _Moments()
        for a in range(1, len(value_exprs) + 1)
        for b in range(1, a + 1)
    }
    if moments:
        stack_args = ", ".join(
            f"{a}, {b}, {value_exprs[a - 1]}, {value_exprs[b - 1]}" for a, b in moments
        )
        aggregates = [
            "count(*)",
            "regr_sxy(y, x)",
            "regr_sxx(y, x)",
            "regr_syy(y, x)",
            "avg(x)",
        ]
        moments_df = (
            df.selectExpr(f"stack({len(moments)}, {stack_args}) AS (a, b, x, y)")
            .dropna()
            .groupBy("a", "b")
            .agg(*map(F.expr, aggregates))
        )
        moments.update(
            {
                (a, b): _Moments(*aggregates)
                for a, b, *aggregates in moments_df.collect()
            }
        )
    return moments


def _compute_indicator_numeric_moments(
    df: DataFrame, encoding: Encoding, diagonal_moments: Sequence[_Moments]
) -> DataFrame:
    """Compute cross moments by summing each centred numeric column where the indicator is 1."""
    numeric_aggs = [
        F.struct(
            F.lit(position).alias("position_b"),
            F.lit(moments.pair_count).cast("bigint").alias("pair_count"),
            F.lit(moments.squares_a).alias("squares_b"),
            F.count(quoted(name)).alias("ones"),
            F.sum(F.col(quoted(name)).cast("double") - moments.mean_a).alias(
                "products"
            ),
        )
        for position, (name, moments) in enumerate(
            zip(encoding.numeric, diagonal_moments), 1
        )
    ]
    return (
        df.groupBy(*map(quoted, encoding.categorical))
        .agg(F.array(*numeric_aggs).alias("_sums"))
        .transform(encoding.locate)
        .select(F.explode(ONES).alias("position_a"), F.inline("_sums"))
        .groupBy("position_a", "position_b", "pair_count", "squares_b")
        .agg(
            F.sum("products").alias("products"),
            F.expr(
                f"{_indicator_sum_squares_expr('sum(ones)', 'pair_count')} AS squares_a"
            ),
        )
    )


def _compute_indicator_pair_moments(
    df: DataFrame, encoding: Encoding, row_count: int
) -> DataFrame:
    """Compute moments for indicator pairs from their marginal and co-occurrence counts."""
    cooccurrences = (
        df.groupBy(*map(quoted, encoding.categorical))
        .agg(F.count("*").alias("_rows"))
        .transform(encoding.locate)
        .selectExpr(
            "_rows", f"explode({ONES}) AS position_a", f"explode({ONES}) AS position_b"
        )
        .groupBy("position_a", "position_b")
        .agg(F.sum("_rows").alias("shared"))
    )
    cooccurrences = materialize(cooccurrences)
    marginal_counts = cooccurrences.filter("position_a = position_b")
    # Generate every indicator pair, including those that never co-occur.
    pairs_df = marginal_counts.selectExpr(
        "position_a",
        "shared AS ones_a",
        f"explode(sequence({len(encoding.numeric) + 1}, position_a)) AS position_b",
    )
    return (
        pairs_df.join(
            marginal_counts.selectExpr("position_b", "shared AS ones_b"), "position_b"
        )
        .join(cooccurrences, ["position_a", "position_b"], "left")
        .selectExpr(
            "position_a",
            "position_b",
            f"{row_count}L AS pair_count",
            f"coalesce(shared, 0) - double(ones_a) * ones_b / {row_count} AS products",
            f"{_indicator_sum_squares_expr('ones_a', str(row_count))} AS squares_a",
            f"{_indicator_sum_squares_expr('ones_b', str(row_count))} AS squares_b",
        )
    )


def _indicator_sum_squares_expr(active_count: str, count: str) -> str:
    return f"try_divide(double({active_count}) * ({count} - {active_count}), {count})"
