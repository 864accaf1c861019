"""Helpers for collecting and comparing Spark and DuckDB results."""

from __future__ import annotations

import contextlib
import io
from pathlib import Path

import duckdb
import pytest

from paytide.queries import discover_queries
from paytide.sqlfiles import has_sql, load_sql

QUERIES = discover_queries()
_SQL_NAMES = {
    name: f"{query.__module__.split('.')[1]}/{name}" for name, query in QUERIES.items()
}
QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if has_sql(_SQL_NAMES[name])]


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_values(df, *columns: str) -> list:
    """Collect the given columns in row order, as tuples or, for a single column, as scalars."""
    selected_rows = [
        tuple(row[column] for column in columns) for row in collect_rows(df)
    ]
    return [row[0] for row in selected_rows] if len(columns) == 1 else selected_rows


def collect_by_key(df, key: str) -> dict:
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def query_duckdb(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        cursor = connection.execute(statement)
        columns = [description[0] for description in cursor.description]
        return [dict(zip(columns, row, strict=True)) for row in cursor.fetchall()]


def run_reference_sql(data_dir: str, query_name: str) -> list[dict]:
    """Run a query's reference SQL in DuckDB against the tables in ``data_dir``."""
    return query_duckdb(data_dir, load_sql(_SQL_NAMES[query_name]))


def assert_same_rows(
    actual: list[dict], expected: list[dict], ordered: bool = False
) -> None:
    """Assert that rows match, ignoring order unless ``ordered``. Only floats get a tolerance."""

    def sort_key(row: dict) -> str:
        return repr([value for value in row.values() if not isinstance(value, float)])

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-12)
            if isinstance(value, float)
            else value
        )

    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert list(actual_row.items()) == [
            (name, approx_if_float(value)) for name, value in expected_row.items()
        ]


def get_physical_plan(df, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def data_files(directory) -> list[Path]:
    """Recursively list the part files in a directory, sorted by path."""
    return sorted(Path(directory).rglob("part-*"))
