"""Helpers for comparing query results with each other and with their DuckDB reference SQL."""

import math
import sys
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from halfstar.queries import Query
from halfstar.sources.tables import SCHEMAS


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL defined in the query's module, or None if there is none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
        return conn.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    rounded_floats = [round(value, 7) for value in row if isinstance(value, float)]
    return repr(non_floats), rounded_floats


def assert_rows_equal(
    actual: pa.Table | DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal ignoring order, comparing floats within ``tolerance``."""
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_equal = actual_row == expected_row or all(
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert is_equal, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that a result has the same column names, types and rows as the SQL's output."""
    expected = run_duckdb_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, to_tuples(expected))


def parametrize_query(query: str, *data_sets: str) -> pytest.MarkDecorator:
    """Parametrize a query's ``result`` fixture over data sets (default: small, awkward, empty)."""
    cases = [
        (query, data_set) for data_set in data_sets or ("small", "awkward", "empty")
    ]
    return pytest.mark.parametrize(("query", "data_set"), cases)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
