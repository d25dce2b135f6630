"""Tests for cleaning, deduplication and chained imputation."""

import math
from datetime import date

import numpy as np
import pytest

from tabforge.frames import with_columns
from tabforge.operators import imputation
from tabforge.operators.cleaning import CleaningRules, fit_cleaning, group_sources
from tabforge.operators.dedup import deduplicate_by_key
from tabforge.plans.steps import write_cleaned
from tests.compare import collect_sorted_rows


@pytest.fixture
def clean(table):
    """Return a helper that cleans one source, taking column lists and returning them by name."""

    def clean_source(schema, columns, **rules):
        tables = {"t": with_columns(table(schema, zip(*columns)), source_file="'s'")}
        (plan,) = fit_cleaning(tables, CleaningRules(**rules))
        return plan.clean(tables).orderBy("row_id").toArrow().to_pydict()

    return clean_source


def test_string_column_is_cast_to_numeric_only_if_most_values_parse(clean):
    cleaned = clean(
        "half string, most string", [["1", "2", "x", "y"], ["1", "2", "6", "01014F"]]
    )
    assert cleaned["half"] == ["1", "2", "x", "y"]
    assert cleaned["most"] == [1.0, 2.0, 6.0, 2.0]


def test_columns_are_dropped_if_mostly_null_or_name_matches_pattern(clean):
    columns = [[1, 2, None, None], [1, None, None, None], [1, 2, 3, 4], [1, 2, 3, 4]]
    cleaned = clean(
        "half int, sparse int, `A Foot.note` int, id int",
        columns,
        drop_column_patterns=("FOOT.",),
        protect_columns=("A Foot.note",),
    )
    assert cleaned == {
        "row_id": [1, 2, 3, 4],
        "half": [1, 2, 1.5, 1.5],
        "id": [1, 2, 3, 4],
    }


def test_protected_and_label_columns_are_not_imputed(clean):
    cleaned = clean(
        "id string, label string, word string",
        [["010", "?", None, None], ["1.5", None, "?", None], ["b", "a", "c", "?"]],
        sentinel_values=("?",),
        protect_columns=("id",),
        label_columns=("label",),
    )
    assert cleaned == {
        "row_id": [1, 2, 3],
        "id": ["010", None, None],
        "label": [1.5, None, None],
        "word": ["b", "a", "c"],
    }


def test_keep_columns_are_imputed_regardless_of_null_ratio(clean):
    columns = [[1, 2, 3], ["x", None, None], [None] * 3]
    cleaned = clean(
        "n int, rare string, empty string", columns, keep_columns=("rare", "empty")
    )
    assert (cleaned["rare"], cleaned["empty"]) == (["x"] * 3, ["unknown"] * 3)


def test_nan_is_imputed_while_infinity_and_other_types_are_preserved(clean):
    days = [date(2026, 1, 1), None, date(2026, 1, 3), date(2026, 1, 4)]
    cleaned = clean("x double, day date", [[1.0, math.inf, math.inf, math.nan], days])
    assert (cleaned["x"], cleaned["day"]) == ([1.0] + [math.inf] * 3, days)


def test_deduplicates_on_column_subset(clean):
    cleaned = clean(
        "k string, v int", [["a", "b", "a"], [3, 2, 1]], duplicates_subset=("k",)
    )
    assert cleaned["v"] == [3, 2]


def test_deduplication_keeps_entire_first_row_regardless_of_partitioning(table):
    df = table(
        "k string, v int", [(None, None), ("a", 1), (None, 5), ("a", 0), ("A", 2)]
    )
    deduplicated_df = deduplicate_by_key(
        df.orderBy("v", ascending=False).repartition(3), ["k"], "n"
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (1, None, None, 2),
        (2, "a", 1, 2),
        (5, "A", 2, 1),
    ]


def test_sources_are_written_separately_and_heavy_row_loss_is_flagged(table, folder):
    rows = [("../a", "1")] * 2 + [("b", word) for word in "vwxyy"]
    tables = {"t": table("source_file string, x string", rows)}
    result = write_cleaned(tables, CleaningRules(), folder)
    assert [source["heavy_row_loss"] for source in result.facts["sources"]] == [
        True,
        False,
    ]
    output_dfs = [output.folder.read_table() for output in result.outputs]
    assert [dict(df.dtypes)["x"] for df in output_dfs] == ["double", "string"]
    assert (
        [df.count() for df in output_dfs]
        == [o.n_rows for o in result.outputs]
        == [1, 4]
    )


def with_scan_counter(df):
    """Return ``df`` coalesced to one partition and an accumulator that counts its scans."""
    scan_counter = df.sparkSession.sparkContext.accumulator(0)

    def record_scan(batches):
        scan_counter.add(1)
        return batches

    return df.coalesce(1).mapInArrow(record_scan, df.schema), scan_counter


def test_scan_count_is_constant_and_imputation_is_per_source(table, folder):
    def count_scans(n_sources):
        rows = [
            (f"s{i}", cell)
            for i in range(n_sources)
            for cell in (str(i), str(i), None, "99")
        ]
        tracked_df, scan_counter = with_scan_counter(
            table("source_file string, x string", rows)
        )
        result = write_cleaned(
            {"t": tracked_df}, CleaningRules(), folder / str(n_sources)
        )
        actual = {
            out.name: collect_sorted_rows(out.folder.read_table(), "x")
            for out in result.outputs
        }
        assert actual == {f"s{i}": [(i,), (99,)] for i in range(n_sources)}
        return scan_counter.value

    assert count_scans(12) == count_scans(1) == 2


def test_deduplicates_per_source_ignoring_missing_subset_columns(table):
    rows = [("a", "1", "x"), ("a", "1", "y"), ("b", "1", "x")]
    tables = {"t": table("source_file string, id string, note string", rows)}
    for subset, expected_ids in ((("id", "absent"), [1, 3]), (("absent",), [1, 2, 3])):
        plans = fit_cleaning(tables, CleaningRules(duplicates_subset=subset))
        (group,) = group_sources(tables, plans)
        assert [
            row_id for row_id, in collect_sorted_rows(group.clean(), "row_id")
        ] == expected_ids


def test_wide_table_imputation_does_not_rescan_source_per_regression(table):
    rng = np.random.default_rng(1)
    columns = [f"x{i}" for i in range(40)]
    ground_truth = rng.normal(size=(1500, 1)) + 0.1 * rng.normal(size=(1500, 40))
    values = np.where(rng.random(ground_truth.shape) < 0.15, np.nan, ground_truth)
    df = table(", ".join(f"{name} double" for name in columns), values.tolist())
    tracked_df, scan_counter = with_scan_counter(df)
    imputer = imputation.fit_chained_imputer(tracked_df, columns, max_sweeps=2)
    assert len(imputer.regressions) == 80 and scan_counter.value <= 4
    assert (
        np.abs(
            np.array(collect_sorted_rows(imputer.apply(df)))[:, 1:] - ground_truth
        ).max()
        < 0.7
    )


@pytest.fixture
def gappy() -> np.ndarray:
    rng = np.random.default_rng(0)
    values = rng.normal(size=(1500, 1)) * [1, 2, -30] + rng.normal(size=(1500, 3)) * [
        1,
        1,
        9,
    ]
    values[rng.random(values.shape) < [0.05, 0.1, 0.2]] = np.nan
    values[0, 0] = np.inf
    return values


def test_iterative_imputation_predicts_from_protected_columns_and_skips_strings(clean):
    base = [*range(1, 20), None]
    cleaned = clean(
        "base double, twice double, word string",
        [base, [None, *range(4, 40, 2), 21], ["a"] * 19 + [None]],
        impute_strategy="iterative",
        protect_columns=("base",),
    )
    assert cleaned["twice"][0] == pytest.approx(2, abs=0.1)
    assert (cleaned["base"], cleaned["word"][-1]) == (base, None)
