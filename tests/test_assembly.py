"""Tests for pivots, joins and unions."""

import pytest

from tabforge.errors import MissingInputError, RecipeError, ValidationError
from tabforge.operators import assembly
from tabforge.operators.assembly import DirectJoin, JoinStrategy, Pivot, Spine
from tabforge.operators.keys import profile_join_keys
from tests.compare import collect_sorted_rows

JOIN_STRATEGY = JoinStrategy(
    "Facility ID",
    Spine("target", "measure", "PN"),
    pivots=(Pivot("long", "question", "value", "score", " - score"),),
    direct_joins=(DirectJoin("wide"),),
)
LONG_SCHEMA = "`Facility ID` string, question string, value string"


@pytest.fixture
def spine(table):
    rows = [
        ("001", "HF", "QA"),
        ("001", "PN", None),
        ("1.0", "PN", "QC"),
        ("2", "PN", "QD"),
        ("01014F", "PN", "QE"),
        (None, "PN", "QF"),
    ]
    return table("`Facility ID` string, measure string, state string", rows)


def test_spine_deduplicates_by_key_treating_null_keys_as_equal(spine):
    wide_df = assembly.assemble({"target": spine, "stray": spine}, JOIN_STRATEGY).table
    assert collect_sorted_rows(wide_df, "row_id", "entity_key") == [
        (2, 1),
        (4, 2),
        (5, None),
    ]


@pytest.mark.parametrize("narrow_limit", [assembly.NARROW_PIVOT_COLUMNS, 0])
def test_pivot_takes_first_numeric_value_per_cell(
    spine, table, monkeypatch, narrow_limit
):
    monkeypatch.setattr(assembly, "NARROW_PIVOT_COLUMNS", narrow_limit)
    answers = [
        ("1", "No. 1 - score", "n/a"),
        (" 1", "No. 1 - score - score", "80"),
        ("1", "No. 1 - score", "99"),
        ("2", "Quiet - score", "70"),
        ("2", "Quiet - stars", "5"),
        ("2", "Never - score", None),
        (None, "Keyless - score", "1"),
    ]
    wide_df = assembly.assemble(
        {"target": spine, "long": table(LONG_SCHEMA, answers)}, JOIN_STRATEGY
    ).table
    assert wide_df.columns == [
        "row_id",
        "entity_key",
        "measure",
        "state",
        "No. 1",
        "Quiet",
    ]
    assert collect_sorted_rows(wide_df, "row_id", "No. 1", "Quiet") == [
        (2, 80, None),
        (4, None, 70),
        (5, None, None),
    ]


def test_conflicting_columns_are_dropped_and_null_keys_do_not_match(spine, table):
    facility_rows = [(1, "XX", 10), (1, "YY", 20), (None, "ZZ", 30)]
    sources = {
        "target": spine,
        "a wide": table("`Facility ID` int, state string, beds int", facility_rows),
        "b long": table(
            LONG_SCHEMA, [("2", "beds - score", "5"), ("2", "Beds - score", "6")]
        ),
        "c long": table("`Facility ID` string, value string", [("1", "1")]),
    }
    result = assembly.assemble(sources, JOIN_STRATEGY)
    assert result.discarded == {"a wide": ["state"], "b long": ["beds"]}
    assert result.renamed == {"Beds~": "Beds"}
    assert collect_sorted_rows(result.table, "row_id", "state", "beds", "Beds~") == [
        (2, None, 10, None),
        (4, "QD", None, 6),
        (5, "QE", None, None),
    ]


def test_assemble_requires_exactly_one_spine(spine):
    with pytest.raises(MissingInputError):
        assembly.assemble({"long": spine}, JOIN_STRATEGY)
    with pytest.raises(RecipeError, match="several"):
        assembly.assemble({"target": spine, "target copy": spine}, JOIN_STRATEGY)


def test_union_matches_columns_by_name(table):
    first_df = table("a int, b string", [(1, "x")])
    second_df = table("b double, c int, a double", [(2.5, 3, 0.5)])
    union_df = assembly.union_sources([first_df, second_df]).table
    assert collect_sorted_rows(union_df, "a", "b", "c") == [
        (0.5, "2.5", 3),
        (1.0, "x", None),
    ]


def test_strict_join_key_validation_rejects_only_fractional_keys(table):
    assert (
        profile_join_keys(
            [table("id string", [("1",), ("1F",)])], "id", strict=True
        ).count()
        == 2
    )
    with pytest.raises(ValidationError, match="1.5"):
        profile_join_keys([table("id string", [("1",), ("1.5",)])], "id", strict=True)
