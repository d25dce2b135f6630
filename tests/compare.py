"""Helpers for comparing results regardless of row order."""

import math
from datetime import datetime, timezone

import pyarrow as pa


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally limited to ``columns``."""
    rows = [
        tuple(row[c] for c in columns) if columns else tuple(row)
        for row in df.collect()
    ]
    return sorted(rows, key=lambda row: [(cell is None, cell) for cell in row])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, within a floating-point tolerance."""
    assert actual.column_names == expected.column_names
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            row, expected_row
        ), f"{row} is not {expected_row} in {actual.column_names}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(table: pa.Table) -> list[list]:
    rows = [
        [_normalize_cell(cell) for cell in row.values()] for row in table.to_pylist()
    ]
    return sorted(
        rows,
        key=lambda row: [repr(cell) for cell in row if not isinstance(cell, float)],
    )


def _normalize_cell(cell):
    if isinstance(cell, datetime) and cell.tzinfo:
        return cell.astimezone(timezone.utc).replace(tzinfo=None)
    return cell


def _is_close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-10)
    return type(got) is type(wanted) and got == wanted
