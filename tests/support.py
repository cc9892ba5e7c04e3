"""Helpers for comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from castmart.sources.dataset import SCHEMAS
from castmart.sqlfiles import read_sql


def duckdb_rows(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB against the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, tolerating only floating-point summation error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"unmatched rows: {actual[len(expected) :][:3] or expected[len(actual) :][:3]}"


def assert_rows(df: DataFrame, columns: str, expected: Iterable[Sequence]) -> None:
    """Assert that selecting the space-separated `columns` from the DataFrame yields the expected rows."""
    assert_same_rows(df.select(columns.split()).collect(), expected)


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the named query's DuckDB result on a dataset, ignoring extra columns."""
    columns, expected = duckdb_rows(read_sql(query_name), data_dir)
    assert expected
    assert_same_rows(df.select(columns).collect(), expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including the details of each operator."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    return type(left) is type(right) and left == right
