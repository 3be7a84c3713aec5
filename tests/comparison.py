"""Helpers to compare results regardless of row order and to query a data directory with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

Rows = DataFrame | pa.Table | Iterable[tuple]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    normalized_types = {
        field.name: (
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        )
        for field in table.schema
    }
    return table.cast(pa.schema(normalized_types))


def to_tuples(result: Rows) -> list[tuple]:
    """Convert a result to a list of tuples, preserving row order."""
    if isinstance(result, DataFrame | pa.Table):
        return list(
            zip(*(column.to_pylist() for column in to_arrow_table(result).columns))
        )
    return [tuple(row) for row in result]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance for summation order."""
    actual_rows, expected_rows = (
        sorted(to_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that both tables have the same schema and rows."""
    actual_table = to_arrow_table(actual)
    expected_table = to_arrow_table(expected)
    assert (
        actual_table.schema == expected_table.schema
    ), f"found\n{actual_table.schema}\nexpected\n{expected_table.schema}"
    assert_same_rows(actual_table, expected_table)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]
