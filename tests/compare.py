"""Helpers for comparing Spark results with expected rows and with the reference SQL definitions."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from hearthmart.queries.definitions import load_definition
from hearthmart.sources.landed import INPUT_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame, or only the given columns, as plain tuples in a deterministic order."""
    return sort_rows(map(tuple, (df.selectExpr(*columns) if columns else df).collect()))


def sort_rows(unsorted_rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with a null-safe key. Floats are compared last, since equal results may differ by rounding error."""

    def sort_key(row: tuple) -> list:
        non_floats = [
            (value is not None, value)
            for value in row
            if not isinstance(value, float) and value is not None
        ]
        return [
            repr(non_floats),
            [value is not None for value in row],
            [v for v in row if isinstance(v, float)],
        ]

    return sorted(unsorted_rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(map(tuple, actual))
    expected = sort_rows(map(tuple, expected))
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def query_reference(
    data_dir: str, name: str, query: str = "FROM result"
) -> list[tuple]:
    """Run ``query`` against the SQL definition of ``name``, exposed as the CTE ``result``, and return the rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            f"WITH result AS ({load_definition(name)}) {query}"
        ).fetchall()


def assert_matches_reference(result: DataFrame, data_dir: str, name: str) -> None:
    """Assert that ``result`` is non-empty and has the columns, types and rows of the SQL definition of ``name``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_definition(name))
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        expected_rows = expected.fetchall()
    assert (
        expected_rows
    ), f"{name} has no rows here, so the comparison would prove nothing"
    assert_same_rows(result.collect(), expected_rows)
