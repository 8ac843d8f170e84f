"""Helpers for comparing actual and expected job output as multisets of rows."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from firmatlas.catalog import DATASETS
from firmatlas.verification import prepend_typed_views

TABLES = (
    *(dataset.name for dataset in DATASETS),
    "source_archives",
    "load_log",
    "lookup_requests",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the Parquet tables in ``data_dir`` registered as views."""
    connection = duckdb.connect(config={"threads": 4})
    for name in TABLES:
        path = f"{data_dir}/{name}.parquet"
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a SQL query with the typed views available and return its rows."""
    with connect(data_dir) as connection:
        return connection.execute(prepend_typed_views(sql)).fetchall()


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under ``directory``, searching recursively."""
    return {
        path: path.stat().st_mtime_ns
        for path in directory.rglob("*.parquet")
        if path.is_file()
    }


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def arrow_to_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values first, so rounding errors do not change which rows are compared."""

    def sort_key(row: tuple):
        exact_values = [
            repr(None if isinstance(value, float) else value) for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def _same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual, expected = (
        _sort_rows(arrow_to_rows(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_same, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``actual_df`` has the same column names, types and rows as a self-contained DuckDB query."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema):
        assert (
            left.type.id == right.type.id
        ), f"{left.name} is {left.type}, expected {right.type}"
    assert_same_rows(arrow_to_rows(actual), arrow_to_rows(expected))
