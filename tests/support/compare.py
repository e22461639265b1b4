"""Helpers for comparing results as multisets of rows."""

import math
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def _sort_key(row: dict) -> str:
    non_floats = (row[name] for name in sorted(row) if not isinstance(row[name], float))
    return repr(
        [
            value.timestamp() if isinstance(value, datetime) else value
            for value in non_floats
        ]
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that two results are equal, ignoring row order and floating-point rounding."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in actual_row
        ), f"\n{actual_row}\nis not\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
