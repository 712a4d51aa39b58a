"""Assertion helpers that ignore row order and allow for floating-point error."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from topicloom.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_rows(df, rows)


def assert_rows(actual, expected) -> None:
    """Assert that two DataFrames or collections of tuples have the same rows, including duplicates, in any order."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row!r:.600}, expected {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sorted_rows(rows) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(_to_tuples, rows), key=lambda row: (repr(_mask_floats(row)), repr(row))
    )


def _to_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_tuples, value)) if isinstance(value, (list, tuple)) else value


def _mask_floats(value):
    if isinstance(value, tuple):
        return tuple(map(_mask_floats, value))
    return None if isinstance(value, float) else value


def _is_close(first, second) -> bool:
    if isinstance(first, tuple) and isinstance(second, tuple):
        return len(first) == len(second) and all(map(_is_close, first, second))
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second
