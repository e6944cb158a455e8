"""DataFrame reshaping helpers shared by reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhall.operators.columns import quoted, sql_text


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side values, such as model coefficients.

    Converting through Arrow embeds the data in the plan, so reading it starts no Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


def with_rank(report: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a ``rank_no`` row number to a small report, e.g. one row per postcode or column."""
    return report.withColumn("rank_no", F.row_number().over(Window.orderBy(*order_by)))


def matrix_cells(df: DataFrame, row_key: str, decimals: int = 2) -> DataFrame:
    """Unpivot a wide numeric DataFrame to one rounded value per heat map cell, keeping nulls."""
    value_columns = [name for name in df.columns if name != row_key]
    stack_args = ", ".join(
        f"{sql_text(name)}, {position}, round(nanvl(double({quoted(name)}), NULL), {decimals})"
        for position, name in enumerate(value_columns, 1)
    )
    return df.selectExpr(
        f"string({quoted(row_key)}) AS row_key",
        f"stack({len(value_columns)}, {stack_args}) AS (column_key, column_no, cell_value)",
    )
