"""Helpers for comparing Spark results with DuckDB reference queries and with each other."""

import math
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.cli import discover_queries
from shelfcast.sources.schemas import SCHEMAS

QUERIES = discover_queries()


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for a built-in query, or None if it has none."""
    module = QUERIES[name].__module__
    return (
        None
        if module.endswith(".models")
        else getattr(import_module(f"{module}_sql"), name.upper(), None)
    )


def query_duckdb_table(statement: str, source_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(statement))


def query_duckdb_rows(statement: str, source_dir: str | Path) -> list[dict]:
    return query_duckdb_table(statement, source_dir).to_pylist()


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def by(key: str, df: DataFrame) -> dict:
    """Collect the rows into a dict indexed by the `key` column, asserting that it is unique."""
    records = rows(df)
    rows_by_key = {row[key]: row for row in records}
    assert len(rows_by_key) == len(records)
    return rows_by_key


def same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            same(left[name], right[name]) for name in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(same, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns, types and values match, ignoring row order and comparing floats with a tolerance."""
    assert len(actual) == len(expected)
    inexact_columns = {
        name
        for row in expected
        for name, v in row.items()
        if isinstance(v, float | list | dict)
    }

    def sort_key(row: dict) -> list:
        return [
            (value is None, value)
            for name, value in row.items()
            if name not in inexact_columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert same(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, statement: str, source_dir: str | Path) -> None:
    expected = query_duckdb_table(statement, source_dir)
    assert df.columns == expected.column_names
    assert_same_rows(rows(df), expected.to_pylist())
