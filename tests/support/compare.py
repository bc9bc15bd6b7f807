"""Helpers for comparing results as multisets of rows."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame

Rows = DataFrame | pa.Table | list[dict]


def as_dicts(rows: Rows) -> list[dict]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return table.to_pylist() if isinstance(table, pa.Table) else table


def get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    """Return column names and types in order, ignoring list element nullability since DuckDB does not report it."""
    types = (
        pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    )
    return list(zip(table.column_names, types))


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows match, ignoring row and column order and allowing a small floating-point tolerance."""
    left, right = (sorted(as_dicts(rows), key=_sort_key) for rows in (actual, expected))
    for left_row, right_row in zip(left, right):
        is_match = left_row.keys() == right_row.keys() and all(
            _values_match(left_row[key], right_row[key]) for key in left_row
        )
        assert (
            is_match
        ), f"{len(left)} rows for {len(right)} expected; first difference:\n{left_row}\n{right_row}"
    unmatched = (left[len(right) :] + right[len(left) :])[:1]
    assert (
        not unmatched
    ), f"{len(left)} rows for {len(right)} expected; first unmatched: {unmatched}"


def _sort_key(row: dict) -> list[tuple]:
    fields = ((isinstance(value, float), name, value) for name, value in row.items())
    return sorted(
        (is_float, name, f"{value + 0:.7g}" if is_float else repr(value))
        for is_float, name, value in fields
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
