"""Compare Spark results with DuckDB queries over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

_DUCKDB_TO_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB query, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: list, expected: list) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        if row != expected_row:
            assert row == tuple(
                map(_approx_if_float, expected_row)
            ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def _approx_if_float(value):
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]
