"""Select, rename and transform columns of DataFrames whose schema is not known in advance.

Column names are matched case-sensitively and may contain spaces, dots and brackets.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Container, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType, NumericType

from tallyhall.errors import DataValidationError
from tallyhall.functions.text import WHITE_SPACE, blank_to_null
from tallyhall.functions.times import parse_export_time

ColumnRule = Callable[[Column], Column]


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark reads it literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape text as a SQL string literal, also preventing Spark's ``${variable}`` substitution."""
    return (
        "'"
        + text.replace("\\", r"\\").replace("'", r"\'").replace("$", "\\u0024")
        + "'"
    )


def trim_headers(table: DataFrame) -> DataFrame:
    """Strip whitespace from column names, and raise if any then collide, ignoring case."""
    names = [name.strip(WHITE_SPACE) for name in table.columns]
    name_counts = Counter(name.lower() for name in names)
    duplicates = sorted({name for name in names if name_counts[name.lower()] > 1})
    if duplicates:
        raise DataValidationError(
            f"Column names are ambiguous once trimmed: {duplicates}"
        )
    return table if names == table.columns else table.toDF(*names)


def get_existing_columns(table: DataFrame, wanted: Iterable[str]) -> list[str]:
    """Return the requested columns that exist in the table, in the requested order."""
    existing = set(table.columns)
    return [name for name in wanted if name in existing]


def select_existing_columns(table: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """Select the requested columns, skipping any that are missing."""
    return table.selectExpr(*map(quoted, get_existing_columns(table, wanted)))


def drop_columns_case_sensitive(table: DataFrame, columns: Container[str]) -> DataFrame:
    """Drop columns by exact name, unlike ``DataFrame.drop``, which ignores case."""
    return select_existing_columns(
        table, [name for name in table.columns if name not in columns]
    )


def drop_null_keys(table: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return table.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def add_optimizer_barrier(table: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Evaluate the columns once per row at this point in the plan; missing ones are skipped.

    Spark inlines a column's expression into every filter on it, and re-evaluates it for each
    output row of a join. It does neither with the output of a generator.
    """
    column_list = ", ".join(map(quoted, get_existing_columns(table, columns)))
    barrier_df = table.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )
    return select_existing_columns(barrier_df, table.columns)


def add_missing_columns(table: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Add any missing columns, each filled with its default SQL expression."""
    missing = {
        name: F.expr(value)
        for name, value in defaults.items()
        if name not in table.columns
    }
    return table.withColumns(missing) if missing else table


def apply_column_rules(table: DataFrame, rules: Mapping[str, ColumnRule]) -> DataFrame:
    """Apply each rule to its column, skipping missing columns."""
    updates = {
        name: rules[name](table[quoted(name)])
        for name in get_existing_columns(table, rules)
    }
    return table.withColumns(updates) if updates else table


def parse_timestamps(
    table: DataFrame, columns: Iterable[str], parser: ColumnRule = parse_export_time
) -> DataFrame:
    """Parse string columns as timestamps, skipping missing and non-string columns."""
    dtypes = dict(table.dtypes)
    return apply_column_rules(
        table, {name: parser for name in columns if dtypes.get(name) == "string"}
    )


def blanks_to_null(table: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast columns to trimmed strings, replacing blanks and placeholders with null."""
    return apply_column_rules(
        table, dict.fromkeys(columns, lambda col: blank_to_null(col.cast("string")))
    )


def nans_to_null(table: DataFrame) -> DataFrame:
    """Replace NaN with null in every column. Spark treats NaN as a value greater than any other."""
    return table.selectExpr(
        *(
            (
                f"nanvl({quoted(field.name)}, NULL) AS {quoted(field.name)}"
                if isinstance(field.dataType, (DoubleType, FloatType))
                else quoted(field.name)
            )
            for field in table.schema
        )
    )


def says_something(name: str, data_type: DataType) -> str:
    """Build a SQL predicate that is true unless the value is null, NaN, zero or false."""
    if isinstance(data_type, BooleanType):
        return f"({quoted(name)} IS TRUE)"
    if isinstance(data_type, NumericType):
        return f"((nanvl(double({quoted(name)}), 0D) != 0) IS TRUE)"
    return f"({quoted(name)} IS NOT NULL)"


def build_non_empty_expr(name: str, data_type: DataType) -> str:
    """Build a SQL aggregate that checks whether a column is non-empty.

    A mix of false and null is informative, so a boolean is empty only if all false or all null.
    """
    has_value = f"bool_or({says_something(name, data_type)})"
    if isinstance(data_type, BooleanType):
        return f"({has_value} OR count({quoted(name)}) NOT IN (0, count(*)))"
    return has_value


def find_empty_columns(table: DataFrame) -> list[str]:
    """Find columns that contain only nulls and zeros, or are all false, in a single pass."""
    if not table.columns:
        return []
    non_empty_flags = table.selectExpr(
        *(build_non_empty_expr(field.name, field.dataType) for field in table.schema)
    ).first()
    return [
        name for name, has_value in zip(table.columns, non_empty_flags) if not has_value
    ]


def drop_empty_columns(table: DataFrame, keep: Container[str] = ()) -> DataFrame:
    """Drop the columns reported by `find_empty_columns`, except those in ``keep``."""
    return drop_columns_case_sensitive(
        table, find_empty_columns(drop_columns_case_sensitive(table, keep))
    )
