"""Helpers for comparing a DataFrame with another DataFrame, expected rows or a DuckDB query result."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int"}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps as naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Strip time zones and sort rows into a canonical order, nulls first."""
    normalized = (
        tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
        for row in rows
    )
    return sorted(
        normalized, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_rows(actual: DataFrame, expected: DataFrame | Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order. Doubles are compared with a small tolerance."""
    actual_rows = collect_rows(actual)
    expected_rows = (
        collect_rows(expected, *actual.columns)
        if isinstance(expected, DataFrame)
        else sort_rows(expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{actual.columns}: {left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"surplus rows {actual_rows[len(expected_rows):][:3]}, missing rows {expected_rows[len(actual_rows):][:3]}"


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str | Path, allow_empty: bool = False
) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``sql`` on the tables in ``data_dir``."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPE_NAMES.get(type_name, type_name.lower())
            for type_name in map(str, expected.types)
        ]
        assert actual.dtypes == list(zip(expected.columns, types))
        rows = expected.fetchall()
    assert rows or allow_empty, "these tables don't exercise the query"
    assert_rows(actual, rows)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
