"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tests.builders import INPUT_COLUMNS

_SPARK_TYPE_NAMES = dict.fromkeys(("int", "integer", "hugeint"), "bigint") | {
    "varchar": "string"
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_COLUMNS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as plain tuples in a deterministic order."""
    return in_order(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def in_order(rows) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point error doesn't change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(exact_values), [
            f"{value:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted((tuple(row) for row in rows), key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual = in_order(actual)
    expected = in_order(expected)
    assert len(actual) == len(expected), (
        f"{len(actual)} rows, expected {len(expected)}; "
        f"extra: {list(set(actual) - set(expected))[:3]}, missing: {list(set(expected) - set(actual))[:3]}"
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_equal(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the columns, types and rows that DuckDB returns for `sql` on the tables in `data_dir`."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns, f"{df.columns} != {expected.columns}"
        actual_types = [_normalize_type_name(dtype) for _, dtype in df.dtypes]
        assert actual_types == [
            _normalize_type_name(str(dtype)) for dtype in expected.types
        ], f"{df.dtypes} != {expected.types}"
        assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def run_cases_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> dict[str, Future]:
    """Call `check` with the parameters of each selected test that uses this fixture and return futures by test ID.

    Small Spark jobs leave most cores idle, so running a few concurrently saves minutes.
    """
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item for item in module_items if request.fixturename in item.fixturenames]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            case.nodeid: pool.submit(check, **case.callspec.params) for case in cases
        }


def _normalize_type_name(type_name: str) -> str:
    """Normalize a Spark or DuckDB type name. Width and precision are ignored because DuckDB widens every sum."""
    name = type_name.replace("TIMESTAMP", "timestamp_ntz").lower().partition("(")[0]
    return _SPARK_TYPE_NAMES.get(name, name)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected
