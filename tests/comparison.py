"""Helpers for comparing results as multisets of rows, with a tolerance for floating-point sums."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa

from gridtally import schemas

ALL_INPUTS = (*schemas.RAW_TABLES, schemas.UPLOADS, schemas.RATES, schemas.TARGETS)


def open_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in ALL_INPUTS:
        path = Path(data_dir) / f"{table.name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table.name)
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, (int, float)):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_sequence(
    actual: Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows in the same order."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if len(actual_row) != len(expected_row)
        or not all(map(_values_equal, actual_row, expected_row))
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {mismatches[:1]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; (actual, expected): {mismatches[:2]}"


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows, ignoring order."""
    assert_same_sequence(sorted(actual, key=_sort_key), sorted(expected, key=_sort_key))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""

    def iter_rows(table: pa.Table) -> Iterable[tuple]:
        return zip(*(column.to_pylist() for column in table.columns))

    schema_fields = [
        [(field.name, str(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert schema_fields[0] == schema_fields[1], (
        set(schema_fields[0]) ^ set(schema_fields[1]) or schema_fields
    )
    assert_same_rows(iter_rows(actual), iter_rows(expected))
