"""Helpers for comparing Spark results with DuckDB results on the same archive."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

ARCHIVE_TABLES = (
    "aircraft_files",
    "weather_files",
    "plane_states",
    "weather_readings",
    "tagged_states",
    "city_lines",
    "weather_replies",
    "flight_plans",
    "flight_tracks",
)


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in an in-process DuckDB database with one view per archive table."""
    with duckdb.connect() as connection:
        for table in ARCHIVE_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def _normalize_type(dtype: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(dtype):
        return pa.timestamp("us")
    return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return sorted rows, comparing double columns last because their values may differ slightly."""
    rows = zip(
        *(
            column.cast(_normalize_type(column.type)).to_pylist()
            for column in table.columns
        )
    )
    double_mask = [pa.types.is_float64(dtype) for dtype in table.schema.types]

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value, is_double in zip(row, double_mask) if not is_double
        ]
        doubles = [value for value, is_double in zip(row, double_mask) if is_double]
        return exact_values, [
            -math.inf if value is None else round(value, 6) for value in doubles
        ]

    return sorted(rows, key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    schemas = [
        [(f.name, _normalize_type(f.type)) for f in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]} instead of {schemas[1]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
