"""Tests for cell-level SQL expressions, identifier quoting and literals."""

import math
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.types import StringType

from tabforge.frames import with_columns, project
from tabforge.functions import cells
from tabforge.functions.power import boxcox, inverse_boxcox
from tabforge.functions.sql import literal, quote, sum_of
from tests.datasets import EDGE_CASE_STRINGS

INF, NAN = math.inf, math.nan


@pytest.fixture
def evaluate(table):
    def evaluate_expression(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0] for row in project(table(schema, rows), result=expression).collect()
        ]

    return evaluate_expression


def test_number_parses_only_decimals_and_infinities(evaluate):
    valid_inputs = {
        "1": 1,
        " -2.5\t": -2.5,
        "+.5": 0.5,
        "5.": 5,
        "1E3": 1e3,
        "-Inf": -INF,
        "7\n": 7,
    }
    invalid_inputs = [
        "12D",
        "01014F",
        "0x1p3",
        "1,204",
        "NaN",
        "",
        ".",
        "1e",
        "١٢",
        "1 2",
        "\xa01",
        None,
    ]
    expected = (
        valid_inputs | {"+infinity ": INF, "1e999": INF} | dict.fromkeys(invalid_inputs)
    )
    assert evaluate(cells.number("x"), "x string", expected) == list(expected.values())


def test_join_keys_parse_without_precision_loss(evaluate):
    valid_keys = {
        "000010021": 10021,
        " 10021 ": 10021,
        "10021.0": 10021,
        "1.0021e4": 10021,
        "100210e-1": 10021,
        "10021." + "0" * 60: 10021,
        "0" * 60 + "10021": 10021,
        "-0.0": 0,
        "0e999": 0,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807.0": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid_keys = [
        str(2**63),
        "1.5",
        "1." + "0" * 50 + "1",
        "1e-30",
        "1e-99999999999",
        "1e9999999999",
    ]
    expected = valid_keys | dict.fromkeys([*invalid_keys, "inf", "01014F", "", None])
    assert evaluate(cells.integer_key("x"), "x string", expected) == list(
        expected.values()
    )
    assert evaluate(cells.integer_key("x"), "x double", [10001.0, 1.2e10]) == [
        10001,
        12 * 10**9,
    ]


def test_edge_case_literals_and_identifiers_round_trip(table):
    extremes = [5e-324, -1.7976931348623157e308, -(2**63)]
    values = [*EDGE_CASE_STRINGS, "a`b.c", "${env:PATH}", *extremes, True]
    names = [f"column {value}{position}" for position, value in enumerate(values)]
    df = with_columns(table("x int", [(1,)]), **dict(zip(names, map(literal, values))))
    selected_df = project(df, **{name: quote(name) for name in names})
    assert selected_df.first().asDict() == dict(zip(names, values))


def test_sum_of_handles_thousands_of_terms(evaluate):
    assert evaluate(sum_of(["x"] * 2000), "x int", [2]) == [4000]


def test_fingerprint_distinguishes_null_positions(evaluate):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", None)]
    first_hash_expr, _ = cells.fingerprint({"x": StringType(), "y": StringType()})
    hashes = evaluate(first_hash_expr, "x string, y string", rows)
    assert len(set(hashes)) == 4 and hashes[0] == hashes[-1]


def test_utc_day_returns_date_in_utc(evaluate):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, tzinfo=timezone.utc) for year in (1969, 2025)
    ]
    days = evaluate(cells.utc_day("x"), "x timestamp", timestamps)
    assert days == [date(1969, 12, 31), date(2025, 12, 31)]


def test_boxcox_round_trips(evaluate):
    rows = [(x, power) for x in (0.01, 1.0, 250.0) for power in (-1.5, -0.3, 0.0, 2.0)]
    actual = evaluate(inverse_boxcox(boxcox("x", "p"), "p"), "x double, p double", rows)
    assert actual == pytest.approx([x for x, _ in rows])


def test_inverse_boxcox_returns_null_outside_domain(evaluate):
    rows = [
        (0.95, -0.3),
        (0.95, None),
        (2, -0.5),
        (5, -0.5),
        (1e3, 0),
        (NAN, None),
        (1, INF),
    ]
    actual = evaluate(inverse_boxcox("x", "p"), "x double, p double", rows)
    assert actual == [pytest.approx(3.059472), 0.95, None, None, None, None, None]
