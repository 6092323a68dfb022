"""Helpers for comparing results as unordered multisets of rows."""

from collections.abc import Iterable, Sequence
from math import isclose

import duckdb
from pyspark.sql import DataFrame

from tests.support.tables import SCHEMAS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def _row_sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [round(value, 4) for value in row if isinstance(value, float)]
    return [value is None for value in row], non_floats, floats


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(map(tuple, rows), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema (using Spark type names) and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(data_type), str(data_type))
            for data_type in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert actual.dtypes == columns, f"{actual.dtypes} != {columns}"
    assert_rows_equal(actual, rows)
