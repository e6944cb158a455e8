"""Exact medians for groups of any size.

Spark's exact percentile holds all distinct values of a group in one task. Here rows are first
counted per group and value, which distributes a skewed group across the cluster. If a group
still has too many distinct values, they are clamped to a narrow range around the median.
Clamping preserves the middle values and their ranks, so the median is unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.operators.groups import AggSpec, build_agg_exprs, aggregate_by_key
from tallyhall.operators.joins import lookup
from tallyhall.operators.sizes import has_small_sources
from tallyhall.sources.scratch import materialize

# Maximum number of distinct values that one task should hold per group.
VALUES_PER_GROUP = 20_000

# Aggregate expression that computes a group's median from the output of ``compress_value_counts``.
MEDIAN_EXPR = "percentile(_value, 0.5, _weight)"

_QUANTILE_BUCKETS = 128


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    agg_spec: AggSpec,
    *,
    value: str,
    name: str,
    weight: str = "1",
) -> DataFrame:
    """Aggregate like ``aggregate_by_key`` and add the exact median of ``value`` as column ``name``.

    Each row counts ``weight`` times. Null values are ignored, null keys form a group, and an
    even count gives the mean of the two middle values.
    """
    counts = compress_value_counts(df, keys, agg_spec, value=value, weight=weight)
    return counts.groupBy(*keys).agg(
        *build_agg_exprs(agg_spec), F.expr(f"{MEDIAN_EXPR} AS {name}")
    )


def compress_value_counts(
    df: DataFrame,
    keys: Sequence[str],
    agg_spec: AggSpec,
    *,
    value: str,
    weight: str = "1",
    apart_by: Sequence[str] = (),
    values_per_group: int = VALUES_PER_GROUP,
) -> DataFrame:
    """Reduce each group to at most about ``values_per_group`` values, preserving its median.

    Compute the median with ``MEDIAN_EXPR``. Rows that differ in ``apart_by`` are never merged.
    """
    grain = [*keys, *apart_by, "_value"]
    agg_spec = {**agg_spec, "_weight": "sum"}
    weighted = df.selectExpr(
        "*", f"double({value}) AS _value", f"bigint({weight}) AS _weight"
    )
    counts = aggregate_by_key(weighted, grain, agg_spec)
    if has_small_sources(df):
        return counts

    counts = materialize(counts)
    large_groups = materialize(_find_large_groups(counts, keys, values_per_group))
    if large_groups.isEmpty():
        return counts

    # Each iteration narrows a large group to at most two of its quantile buckets.
    compressed = _join_on_group_keys(counts, large_groups, keys, "left_semi")
    while True:
        values = compressed.dropna(subset="_value")
        values = materialize(
            aggregate_by_key(values, [*keys, "_value"], {"_weight": "sum"})
        )
        if _find_large_groups(values, keys, max(values_per_group, 2)).isEmpty():
            return _join_on_group_keys(
                counts, large_groups, keys, "left_anti"
            ).unionByName(compressed)
        median_bounds = materialize(_find_median_bounds(values, keys))
        clamped_value = F.expr(
            "if(_value IS NULL, NULL, greatest(least(_value, _high), _low))"
        )
        clamped = _join_on_group_keys(compressed, median_bounds, keys).withColumn(
            "_value", clamped_value
        )
        compressed = materialize(aggregate_by_key(clamped, grain, agg_spec))


def _find_large_groups(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    sizes = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    return sizes.filter(f"_size > {threshold}").drop("_size")


def _find_median_bounds(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find a range that contains both middle values of each group.

    Bucket edges are approximate, but the counts per bucket are exact.
    """
    quantiles = [bucket / _QUANTILE_BUCKETS for bucket in range(1, _QUANTILE_BUCKETS)]
    edges = values.groupBy(*keys).agg(
        F.percentile_approx("_value", quantiles).alias("_edges")
    )
    buckets = (
        _join_on_group_keys(values, materialize(edges), keys)
        .groupBy(
            *keys, F.expr("size(filter(_edges, edge -> edge < _value))").alias("_band")
        )
        .agg(
            F.sum("_weight").alias("_weight"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
    )
    group_window = Window.partitionBy(*keys)
    cumulative = buckets.withColumns(
        {
            "_through": F.sum("_weight").over(group_window.orderBy("_band")),
            "_total": F.sum("_weight").over(group_window),
        }
    )
    is_median_bucket = "2 * _through >= _total AND 2 * (_through - _weight) <= _total"
    return aggregate_by_key(
        cumulative.filter(is_median_bucket), keys, {"_low": "min", "_high": "max"}
    )


def _join_on_group_keys(
    values: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    return lookup(
        values, lookup_table, keys, spread_by=["_value"], how=how, match_nulls=True
    )
