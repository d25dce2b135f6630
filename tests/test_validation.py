"""Tests for validation of sources, landing files and feature matrices."""

import math

import pytest

from tabforge.errors import ValidationError
from tabforge.frames import create_local_df
from tabforge.operators import validation
from tabforge.operators.file_validation import get_recipe_rules, validate_csv_files
from tabforge.operators.validation import Bounds, RuleSet, ValidationRules
from tabforge.queries.domain import SCHEMAS
from tests.compare import collect_sorted_rows

SOURCE_SCHEMA = "source_file string, name string, score string"
RULES = ValidationRules(
    ("name",), {"score": Bounds(0, 100)}, sentinel_values=("Not Available",)
)


def collect_validation_failures(df, rules):
    failures_df = validation.validate_sources(df, rules).filter("NOT passed")
    return collect_sorted_rows(
        failures_df, "source_file", "rule_name", "column_name", "n_failed"
    )


def test_bounds_check_accepts_boundary_values_sentinels_and_nulls(table):
    rows = [
        ("a.csv", "n", score) for score in ("0", "100", " 50.0 ", "Not Available", None)
    ]
    assert collect_validation_failures(table(SOURCE_SCHEMA, rows), RULES) == []


def test_missing_column_fails_required_check_but_not_bounds_check(table):
    df = table("source_file string, other int", [("a.csv", 1), ("a.csv", 2)])
    assert collect_validation_failures(df, RULES) == [("a.csv", "required", "name", 2)]


def test_reports_all_invalid_cells_and_failed_sources(table):
    df = table(
        SOURCE_SCHEMA, [("a.csv", "Not Available", "12D"), ("b.csv", "n", "inf")]
    )
    assert collect_sorted_rows(validation.find_failure_cases(df, RULES)) == [
        ("a.csv", 1, "name", "required", "Not Available", None),
        ("a.csv", 1, "score", "numeric", "12D", None),
        ("b.csv", 2, "score", "bounds", "inf", math.inf),
    ]
    with pytest.raises(ValidationError, match=r"(?s)a\.csv: numeric.*b\.csv: bounds"):
        validation.raise_on_failures(validation.validate_sources(df, RULES))


def test_applies_only_first_matching_rule_set(table):
    per_file_rules = RuleSet(("score",), file_pattern="scores"), RuleSet(
        min_rows=2, file_pattern=".csv"
    )
    rules = ValidationRules(("name",), per_file_schemas=per_file_rules)
    rows = [
        (source, None, None) for source in ("scores.csv", "Scores.csv", "x.parquet")
    ]
    assert collect_validation_failures(table(SOURCE_SCHEMA, rows), rules) == [
        ("Scores.csv", "min_rows", "*", 1),
        ("scores.csv", "required", "score", 1),
        ("x.parquet", "required", "name", 1),
    ]


@pytest.mark.parametrize(
    "schema, row, n_rows, reason",
    [
        ("x double, y double", (None, 1.0), 100, None),
        ("x double, y double", (1.0, 1.0), 99, "fewer than 100 training rows"),
        ("x string, y double", ("a", 1.0), 100, "x is not numeric"),
        ("x int", (1,), 0, "fewer than 100 training rows; y is absent"),
    ],
)
def test_feature_validation_reports_failure_reasons(table, schema, row, n_rows, reason):
    features_df = table(f"split_name string, {schema}", [("train", *row)] * n_rows)
    result = validation.validate_features(features_df, ["x"], "y").first()
    assert (result.passed, result.reason) == (reason is None, reason)
    assert result.n_duplicate_rows == max(n_rows - 1, 0)


def test_csv_validation_matches_rule_sets_and_counts_failures(spark, table):
    bounds = [("v", 0.0, None), ("v", 2.0, 5.0), ("absent", 0.0, 1.0)]
    rule_sets_df = create_local_df(
        spark,
        [
            (1, "r", None, 2, [], []),
            (3, "r", "a", 0, [], []),
            (2, "r", "ab", 1, ["k", "z", "z"], bounds),
        ],
        SCHEMAS["validation_rules"],
    )
    # Synthetic test data: the last file is intentionally malformed.
    files = [
        ("r", "ab.csv", b"k,v\n1,-1\nNA,x\n-,5\n2"),
        ("r", "a.CSV", b"k\n"),
        ("r", "AB.csv", b"k\n1"),
        ("unknown", "ab.csv", b"k\nNA"),
        ("r", "ab.csv", b'k\n"open'),
    ]
    files = table("recipe string, file_name string, file_bytes binary", files)
    results_df = validate_csv_files(
        files.withColumnRenamed("row_id", "file_id"), rule_sets_df, ["-"]
    )
    assert collect_sorted_rows(results_df.drop("file_name", "problem")) == [
        (1, 2, 4, "failed", 1, 2, 1, 1),
        (2, 3, 0, "passed", 0, 0, 0, 0),
        (3, 1, 1, "too_few_rows", None, None, None, None),
        (4, None, 1, "passed", 0, 0, 0, 0),
        (5, 2, None, "unreadable", None, None, None, None),
    ]
    rules = get_recipe_rules(rule_sets_df, "r", ["-"])
    assert [(s.file_pattern, s.min_rows) for s in rules.rule_sets] == [
        ("ab", 1),
        ("a", 0),
        ("", 2),
    ]
