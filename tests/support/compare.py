"""Helpers for comparing job results against DuckDB queries and expected rows defined in Python."""

import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ledgerloom.sources.schemas import SCHEMAS

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def _is_inexact(value: object) -> bool:
    return isinstance(value, float) or (
        isinstance(value, Decimal) and value.as_tuple().exponent < 0
    )


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        str(bytes(value) if isinstance(value, bytearray) else value)
        for value in row
        if not _is_inexact(value)
    ]
    return (
        exact_values,
        [float(f"{value:.8e}") for value in row if _is_inexact(value)],
        [value is None for value in row],
    )


def _values_match(actual: object, expected: object) -> bool:
    if _is_inexact(actual) and _is_inexact(expected):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Integers must match exactly. Fractional values use a tolerance because they can vary with summation order.
    """
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"\n found {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(sql)
    types = [
        _SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual.dtypes == list(
        zip(expected.columns, types)
    ), f"\n{actual.dtypes}\n{expected.columns}\n{types}"
    assert_same_rows(actual, expected.fetchall())
