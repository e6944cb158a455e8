"""Measure feature distribution drift between training data and new data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.operators.columns import quoted, sql_text
from tallyhall.operators.reshaping import local_table
from tallyhall.sources.scratch import materialize


def compute_drift_distances(
    training_df: DataFrame,
    new_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compute both row counts, an exact ``distance`` and the new ``unseen_rows`` per ``feature``.

    Numeric features must be non-null and use the Kolmogorov-Smirnov distance; values outside the
    training range are unseen. Categorical features use the total variation distance, with null
    as a level that is never unseen. The distance is null if either dataset is empty.
    """
    feature_cols = [*numeric_cols, *categorical_cols]
    combined_df = materialize(
        training_df.selectExpr(
            *map(quoted, feature_cols), "1L AS _old", "0L AS _new"
        ).union(new_df.selectExpr(*map(quoted, feature_cols), "0L", "1L"))
    )
    training_count, new_count = (
        total or 0 for total in combined_df.groupBy().sum("_old", "_new").first()
    )
    proportion_diff = F.expr(
        f"try_divide(old, {training_count}L) - try_divide(new, {new_count}L)"
    )

    categorical_drift = (
        _count_feature_values(combined_df, categorical_cols, "string")
        .groupBy("feature")
        .agg(
            (F.sum(F.abs(proportion_diff)) / 2).alias("distance"),
            F.expr("sum(if(old = 0 AND value IS NOT NULL, new, 0)) AS unseen_rows"),
        )
    )
    out_of_range = f"own_old = 0 AND old IN (0, {training_count})"
    numeric_drift = (
        _compute_cumulative_counts(
            _count_feature_values(combined_df, numeric_cols, "double")
        )
        .groupBy("feature")
        .agg(
            F.max(F.abs(proportion_diff)).alias("distance"),
            F.expr(f"sum(if({out_of_range}, own_new, 0))"),
        )
    )
    features_df = local_table(
        combined_df.sparkSession,
        ((name, training_count, new_count) for name in feature_cols),
        "feature string, training_rows bigint, new_rows bigint",
    )
    return features_df.join(
        categorical_drift.union(numeric_drift), "feature", "left"
    ).fillna(0, ["unseen_rows"])


def _count_feature_values(
    combined_df: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    """Count the training (``old``) and ``new`` rows per ``feature`` and ``value``."""
    map_args = ", ".join(
        f"{sql_text(name)}, {data_type}({quoted(name)})" for name in columns
    )
    map_expr = f"CAST(map({map_args}) AS map<string, {data_type}>)"
    return (
        combined_df.selectExpr(
            "_old", "_new", f"explode({map_expr}) AS (feature, value)"
        )
        .groupBy("feature", "value")
        .agg(F.sum("_old").alias("old"), F.sum("_new").alias("new"))
    )


def _compute_cumulative_counts(counts: DataFrame) -> DataFrame:
    """Compute cumulative counts by value, keeping the originals as ``own_old`` and ``own_new``.

    Each task sums one range partition, offset by the totals of the preceding partitions.
    """
    value_counts = counts.withColumnsRenamed({"old": "own_old", "new": "own_new"})
    partitioned_df = value_counts.repartitionByRange("feature", "value")
    partitioned_df = materialize(
        partitioned_df.withColumn("part", F.spark_partition_id())
    )
    feature_window = Window.partitionBy("feature").orderBy("part")
    preceding_window = feature_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = Window.partitionBy("feature", "part").orderBy("value")
    count_cols = ("old", "new")
    offsets = partitioned_df.groupBy("feature", "part").agg(
        *(
            F.zeroifnull(F.sum(F.sum(f"own_{name}")).over(preceding_window)).alias(name)
            for name in count_cols
        )
    )
    return partitioned_df.join(offsets, ["feature", "part"]).withColumns(
        {
            name: F.col(name) + F.sum(f"own_{name}").over(cumulative_window)
            for name in count_cols
        }
    )
