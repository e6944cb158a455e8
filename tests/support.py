"""Test helpers for comparing DataFrames, inspecting plans and simulating write failures."""

import math
import re
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tallyhall.operators.reshaping import local_table
from tallyhall.queries.sql import render_full_sql

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect_duckdb(data_dir):
    """Return an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    # Parquet statistics exclude NaN, so DuckDB would wrongly infer that the data has no NaNs.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
    return connection


def query_expected_rows(data_dir, query_name):
    return connect_duckdb(data_dir).sql(render_full_sql(query_name)).fetchall()


def rows_of(df):
    arrow_table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def apply_rule(spark, column_fn, values, data_type="string"):
    """Apply a column function to the values and return the results as a list."""
    df = local_table(spark, [[value] for value in values], f"value {data_type}")
    return [row[0] for row in rows_of(df.select(column_fn(df["value"])))]


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_at(folder_ending, *, after_writing=False):
    """Fail the job at a matching Parquet write, removing `_SUCCESS` unless `after_writing`."""
    write_parquet = DataFrameWriter.parquet

    def write_and_fail(writer, path, *args, **kwargs):
        write_parquet(writer, path, *args, **kwargs)
        if re.search(f"{folder_ending}$", path):
            if not after_writing:
                Path(path, "_SUCCESS").unlink()
            raise SimulatedJobFailure("stopped on purpose")

    with patch.object(DataFrameWriter, "parquet", write_and_fail):
        with pytest.raises(
            (SimulatedJobFailure, StreamingQueryException), match="stopped on purpose"
        ):
            yield


@contextmanager
def written_plans():
    """Record the path and physical plan of every Parquet write, on any thread."""
    write_parquet = DataFrameWriter.parquet
    writes = []

    def record_write(writer, path, *args, **kwargs):
        writes.append((path, get_physical_plan(writer._df)))
        write_parquet(writer, path, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield writes


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(
            map(tuple, rows if isinstance(rows, list) else rows_of(rows)), key=_sort_key
        )
        for rows in (actual, expected)
    )
    mismatches = [(a, e) for a, e in zip(actual, expected) if not _is_close(a, e)]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df, data_dir, query_name):
    connection = connect_duckdb(data_dir)
    expected = connection.sql(render_full_sql(query_name))
    expected_types = [SPARK_TYPES[str(data_type)] for data_type in expected.types]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result_df, expected.fetchall())


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(actual, expected):
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
