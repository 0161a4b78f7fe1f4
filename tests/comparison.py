"""Compare query results with each other and with DuckDB, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from hoopmill.sources.tables import SCHEMAS, table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement).arrow())


def records(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Convert a result to a list of dictionaries."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else result


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results have the same columns and rows, including duplicates."""
    actual, expected = (
        sorted(records(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"\n{actual_row}\ninstead of\n{expected_row}"


def assert_rows(result: DataFrame, columns: str, *expected: tuple) -> None:
    """Assert that the space-separated ``columns`` contain exactly the expected rows."""
    column_names = columns.split()
    assert_same_rows(
        result.select(*column_names),
        [dict(zip(column_names, row, strict=True)) for row in expected],
    )


def _sort_key(row: dict) -> tuple:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [
        round(value, 6) for value in row.values() if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        same_values = _values_match(
            list(actual.values()), list(expected.values()), tolerance
        )
        return list(actual) == list(expected) and same_values
    if isinstance(actual, list) and isinstance(expected, list):
        same_items = all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
        return len(actual) == len(expected) and same_items
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected
