"""Helpers for comparing query results, ignoring row order."""

import math
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from nadirkit.schemas import INPUT_SCHEMAS


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    return _connect_duckdb(data_dir).sql(sql).to_arrow_table()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(result) -> list[tuple]:
    """Collect a DataFrame, Arrow table or iterable as row tuples, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _sort_rows(rows: list[tuple], float_indices: set[int]) -> list[tuple]:
    """Sort by non-float columns, then floats rounded to output precision, then unrounded floats."""

    def value_sort_key(value):
        if value is None or value != value:
            return (value is None, True, 0)
        return (False, False, value)

    def row_sort_key(row):
        non_floats = [value for k, value in enumerate(row) if k not in float_indices]
        floats = [row[k] for k in sorted(float_indices)]
        return [
            *map(
                value_sort_key,
                non_floats + [value and round(value, 4) for value in floats] + floats,
            )
        ]

    return sorted(rows, key=row_sort_key)


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=tolerance)
    return left == right


def assert_same_rows(
    actual, expected, tolerance: float | tuple[float, ...] = 1e-9
) -> None:
    """Assert rows match in any order. ``tolerance`` applies to floats and may be set per column."""
    actual, expected = collect_tuples(actual), collect_tuples(expected)
    assert len(actual) == len(expected)
    float_indices = {
        k for row in actual for k, value in enumerate(row) if isinstance(value, float)
    }
    for left, right in zip(
        _sort_rows(actual, float_indices), _sort_rows(expected, float_indices)
    ):
        tolerances = (
            tolerance if isinstance(tolerance, tuple) else (tolerance,) * len(left)
        )
        assert all(
            _values_match(*cell) for cell in zip(left, right, tolerances, strict=True)
        ), (left, right)


def assert_matches_sql(actual: pa.Table, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of the reference SQL."""
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
