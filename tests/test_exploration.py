"""Tests for profiling and drift detection on synthetic data with known structure."""

import json
import math

import numpy as np
import pytest

from tabforge.operators import profiling
from tabforge.operators.drift import dataset_drift, drift_between_runs
from tabforge.operators.moments import compute_moments
from tests.compare import collect_sorted_rows


def test_profiling_handles_constant_sparse_and_non_finite_columns(table):
    rows = [("s", 0.1, x, math.inf) for x in (1.0, 2.0, None, math.nan)]
    df = table("part string, same double, two double, none double", rows)
    columns = ["none", "same", "two"]
    stats_df = profiling.compute_numeric_statistics(df, columns, ["part"])
    assert collect_sorted_rows(
        stats_df, "column_name", "p50", "mad", "skew", "excess_kurtosis"
    ) == [
        ("none", None, None, None, None),
        ("same", 0.1, 0, 0, 0),
        ("two", 1.5, 0.5, None, None),
    ]
    histograms_df = profiling.compute_histograms(df, columns, ["part"], n_bins=3)
    assert collect_sorted_rows(histograms_df, "column_name", "bin_no", "n_values") == [
        ("same", 0, 4),
        ("two", 0, 1),
        ("two", 1, 0),
        ("two", 2, 1),
    ]


def test_distinct_estimates_ignore_row_order_and_count_empty_strings(spark):
    cardinalities = {"few": 45, "some": 1600, "many": 30_000}
    columns = (
        f"string(id % {cardinality}) AS {name}"
        for name, cardinality in cardinalities.items()
    )
    constants = "'s' AS source_file", "'' AS blank", "string(NULL) AS none"
    source_df = spark.range(0, 40_000, 1, 1).selectExpr(*constants, *columns)
    baseline, *reordered_estimates = (
        dict(
            collect_sorted_rows(
                profiling.estimate_distinct_counts(df), "column_name", "approx_distinct"
            )
        )
        for df in (
            source_df,
            source_df.sortWithinPartitions("few"),
            source_df.repartition(40),
        )
    )
    assert baseline == pytest.approx(cardinalities | {"blank": 1, "none": 0}, rel=0.03)
    assert reordered_estimates == [baseline, baseline]


@pytest.mark.parametrize(
    "n_rows, tests",
    [
        (1000, ["z", "chi_square", "ks"]),
        (1001, ["jensen_shannon", "jensen_shannon", "wasserstein"]),
    ],
)
@pytest.mark.parametrize("has_moved", [False, True])
def test_drift_method_depends_on_sample_size_and_cardinality(
    spark, n_rows, tests, has_moved
):
    def create_sample_df(value_expr: str):
        columns = (
            f"{value_expr} % {cardinality} AS c{cardinality}"
            for cardinality in (2, 5, 6)
        )
        return spark.range(n_rows).selectExpr(*columns, "double(NULL) AS empty")

    current_df = create_sample_df("if(id % 7 < 3, 0, id)" if has_moved else "id")
    report_df = dataset_drift(create_sample_df("id"), current_df, current_df.columns)
    rows = collect_sorted_rows(
        report_df, "column_name", "test_name", "drifted", "dataset_drift"
    )
    actual = [row[1:] for row in rows]
    assert actual == [(test, has_moved, has_moved) for test in tests] + [
        (None, None, has_moved)
    ]


def test_run_without_training_rows_is_still_baseline_for_next_run(table):
    rows = [("1", True, 1), ("2", False, 1), ("3", True, 1)]
    df = table("run string, keep boolean, x double", rows)
    report_df = drift_between_runs(df, ["x"], "run", counts_if="keep")
    columns = "run", "baseline_run_id", "n_baseline", "n_current", "dataset_drift"
    assert collect_sorted_rows(report_df, *columns) == [
        ("1", "1", 1, 1, False),
        ("2", "1", 1, 0, None),
        ("3", "2", 0, 1, None),
    ]
