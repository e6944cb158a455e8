"""Per-group operators that reduce before the shuffle, so skewed keys cannot overload a task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.operators.columns import drop_null_keys, quoted
from tallyhall.operators.joins import lookup

# Maps a column name to "sum", "min" or "max", whose partial results can be re-aggregated.
AggSpec = Mapping[str, str]


def build_agg_exprs(agg_spec: AggSpec) -> list[Column]:
    """Build one aggregate expression per column, aliased to the column's name."""
    return [
        F.expr(f"{func}({quoted(name)}) AS {quoted(name)}")
        for name, func in agg_spec.items()
    ]


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], agg_spec: AggSpec
) -> DataFrame:
    """Aggregate raw rows, or partial results from this function, to one row per key."""
    return df.groupBy(*map(quoted, keys)).agg(*build_agg_exprs(agg_spec))


def tag_with_order(df: DataFrame, columns: Sequence[str], order_col: str) -> DataFrame:
    """Pair each value with its sort key, so that ``min`` picks a group's first non-null value."""
    return df.withColumns(
        {
            name: F.expr(
                f"if({quoted(name)} IS NULL, NULL, "
                f"struct({quoted(order_col)} AS place, {quoted(name)} AS value))"
            )
            for name in columns
        }
    )


def drop_order_tags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unwrap the values tagged by ``tag_with_order``."""
    return df.withColumns({name: F.expr(f"{quoted(name)}.value") for name in columns})


def get_first_value_per_key(
    df: DataFrame, key: str, value_col: str, order_col: str
) -> DataFrame:
    """Return the first non-null ``value_col`` for each non-null key, as ``first_value``."""
    first_value = F.min_by(quoted(value_col), quoted(order_col)).alias("first_value")
    return drop_null_keys(df, [key, value_col]).groupBy(quoted(key)).agg(first_value)


def fill_nulls_from_group(
    df: DataFrame, key: str, value_col: str, order_col: str
) -> DataFrame:
    """Fill nulls in ``value_col`` with the group's first non-null value, even from a later row.

    Rows with a null key are neither filled nor used as a source. Only rows to fill are joined.
    """
    needs_fill = f"{quoted(value_col)} IS NULL AND {quoted(key)} IS NOT NULL"
    fill_values = get_first_value_per_key(
        df, key, value_col, order_col
    ).withColumnRenamed("first_value", value_col)
    filled_df = lookup(
        df.filter(needs_fill).drop(value_col), fill_values, [key], spread_by=[order_col]
    )
    return df.filter(f"NOT ({needs_fill})").union(
        filled_df.select(*map(quoted, df.columns))
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the full row that sorts last by ``order_cols``.

    Spark applies the window group limit before and after the shuffle, so a hot key's task
    receives only one row from each input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*(F.desc(name) for name in order_cols))
    ranked_df = df.withColumn("_age", F.row_number().over(window))
    return ranked_df.filter("_age = 1").drop("_age")
