"""Helpers for comparing tables regardless of row order."""

import math

from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def sorted_rows(table) -> list[tuple]:
    """Return the rows of a DataFrame or iterable as plain tuples in a deterministic order."""
    return sorted(
        map(tuple, table.collect() if isinstance(table, DataFrame) else table),
        key=_sort_key,
    )


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same rows, including duplicates, comparing floats with a relative tolerance."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row)
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual: DataFrame, relation) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB relation."""
    expected_types = [
        _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
        for duckdb_type in relation.types
    ]
    assert actual.dtypes == list(zip(relation.columns, expected_types, strict=True))
    assert_rows_equal(actual, relation.fetchall())
