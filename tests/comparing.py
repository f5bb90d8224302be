"""Helpers for comparing Spark results against their SQL definitions."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.builders import SCHEMAS
from voltledger.definitions import sql_definition


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-8)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that both collections have the same rows, ignoring order and float rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_definition(
    result_df: DataFrame, name: str, data_dir: str | Path
) -> None:
    """Assert that the result's columns and rows match those of the named SQL definition."""
    expected = connect_duckdb(data_dir).sql(sql_definition(name))
    assert (
        result_df.columns == expected.columns
    ), f"{result_df.columns} != {expected.columns}"
    assert_same_rows(result_df.collect(), expected.fetchall())
