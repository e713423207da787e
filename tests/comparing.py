"""Helpers for comparing Spark results with DuckDB results or hard-coded expected rows."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickmood import schemas


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in schemas.DATASET_SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_type(dtype: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(dtype):
        return pa.timestamp("us")
    if pa.types.is_struct(dtype):
        return pa.struct([(field.name, _normalize_type(field.type)) for field in dtype])
    return (
        pa.list_(_normalize_type(dtype.value_type))
        if pa.types.is_list(dtype)
        else dtype
    )


def _normalize_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.cast(
        pa.schema([(field.name, _normalize_type(field.type)) for field in table.schema])
    )


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with timestamps as naive UTC datetimes."""
    return _normalize_table(result).to_pylist()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples. Nulls sort first; floats and lists only break ties."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float | list) else value)
            for value in row
        ]
        return exact_key, [
            (value is not None, f"{value:.9e}" if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(
        (tuple(row[name] for name in columns or row) for row in records(result)),
        key=sort_key,
    )


def close(first: object, second: object) -> bool:
    """Compare values recursively, tolerating floating-point differences caused by summation order."""
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-14) or (
            math.isnan(first) and math.isnan(second)
        )
    if isinstance(first, list | tuple) and isinstance(second, list | tuple):
        return len(first) == len(second) and all(map(close, first, second))
    if isinstance(first, dict) and isinstance(second, dict):
        return first.keys() == second.keys() and all(
            close(value, second[name]) for name, value in first.items()
        )
    return first == second


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same schema and rows, ignoring row order."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert close(actual_row, expected_row), f"{actual_row}\n!=\n{expected_row}"


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp for comparison with the output of :func:`records`."""
    return datetime.fromisoformat(text)
