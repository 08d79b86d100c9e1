"""Helpers for comparing DataFrames with reference SQL results from DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB, exposing each Parquet table in `folder` as a view of the same name."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return conn.sql(sql).to_arrow_table()


def fetch_sql_rows(folder: str, sql: str) -> list[tuple]:
    """Return the result of `run_sql` as a list of tuples."""
    return list(zip(*(column.to_pylist() for column in run_sql(folder, sql).columns)))


def assert_same_result(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = _normalize_columns(actual)
    expected = _normalize_columns(expected)
    assert list(actual) == list(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_columns(result: DataFrame | pa.Table) -> dict[tuple[str, str], list]:
    """Map each column's (name, type) to its values, with timestamps as epoch microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_timestamp(column.type):
            columns[name, "instant"] = column.cast(pa.int64()).to_pylist()
        else:
            columns[name, str(column.type)] = column.to_pylist()
    return columns


def _sorted_rows(columns: dict[tuple[str, str], list]) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(zip(*columns.values()), key=sort_key)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
