"""Column-level profiling for any flat DataFrame. NaN is treated as null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tallyhall.operators.columns import nans_to_null, quoted, says_something, sql_text
from tallyhall.operators.sizes import limit_sketch_partitions

# 2^14 HyperLogLog registers give a standard error of 0.8%, using at most 16 kB per sketch.
SKETCH_BITS = 14


def profile_columns(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return one row per column with its type, null statistics, exact distinct count and emptiness.

    ``is_empty`` flags the columns that `find_empty_columns` would return. If ``weight`` names a
    column, each row counts that many times. Value counts for all columns are computed in a
    single shuffle, and partial aggregation prevents frequent values from causing skew.
    """
    fields = [field for field in df.schema if field.name != weight]
    types = list(dict.fromkeys(field.dataType for field in fields))
    value_columns = [f"_slot{index}" for index in range(len(types))]

    # Unpivot into one value column per data type to preserve types; the others stay null.
    stack_args = ", ".join(
        f"{position}, "
        + ", ".join(quoted(f.name) if f.dataType == t else "NULL" for t in types)
        for position, f in enumerate(fields, 1)
    )
    value_counts = (
        nans_to_null(df)
        .selectExpr(
            f"bigint({quoted(weight) if weight else 1}) AS _rows",
            f"stack({len(fields)}, {stack_args}) AS (position, {', '.join(value_columns)})",
        )
        .groupBy("position", *value_columns)
        .agg(F.sum("_rows").alias("_rows"))
    )
    # Add placeholder rows so that every column is reported even if the input is empty.
    placeholders = df.sparkSession.range(1, len(fields) + 1, numPartitions=1)
    value_counts = value_counts.unionByName(
        placeholders.selectExpr("int(id) AS position", "0L AS _rows"),
        allowMissingColumns=True,
    )

    is_null = " AND ".join(f"{column} IS NULL" for column in value_columns)
    is_populated = f"bool_or({' OR '.join(map(says_something, value_columns, types))})"
    if BooleanType() in types:
        boolean_column = value_columns[types.index(BooleanType())]
        is_populated += (
            f" OR (count({boolean_column}) > 0 AND bool_or({is_null} AND _rows > 0))"
        )
    column_names = ", ".join(sql_text(field.name) for field in fields)
    type_names = ", ".join(sql_text(field.dataType.simpleString()) for field in fields)
    return value_counts.groupBy("position").agg(
        F.expr(f"elt(position, {column_names}) AS column_name"),
        F.expr(f"elt(position, {type_names}) AS dtype"),
        F.expr(f"sum(if({is_null}, _rows, 0)) AS null_count"),
        F.expr(f"try_divide(sum(if({is_null}, _rows, 0)), sum(_rows)) AS null_pct"),
        F.expr(f"count_if(NOT ({is_null})) AS unique_values"),
        F.expr(f"NOT ({is_populated}) AS is_empty"),
    )


def approx_profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with exact row and null counts and an approximate distinct count.

    Only one small HyperLogLog sketch per column and task is shuffled.
    """
    profile_exprs = ", ".join(f"""struct(
            {sql_text(name)} AS column_name,
            count(*) AS row_count,
            count(*) - count({quoted(name)}) AS null_count,
            hll_sketch_estimate(hll_sketch_agg(
                nvl2({quoted(name)}, xxhash64({quoted(name)}), NULL), {SKETCH_BITS}
            )) AS approx_unique_values)""" for name in df.columns)
    profiles = limit_sketch_partitions(nans_to_null(df)).selectExpr(
        f"array({profile_exprs}) AS columns"
    )
    return profiles.selectExpr("inline(columns)")
