"""Tests that the code paths for large and small datasets give the same results.

Each test lowers the size threshold that selects the path, so a few hundred rows exceed it.
"""

import numpy as np
import pandas as pd
import pytest

from tabforge import execution
from tabforge.errors import SummaryTooLargeError
from tabforge.operators import lookup, moments, ordering, profiling
from tabforge.operators.counts import value_counts
from tabforge.operators.encoding import fit_encoder
from tests.compare import collect_sorted_rows


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("large")


@pytest.fixture
def large(monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 40)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 20)


@pytest.fixture
def skewed() -> pd.DataFrame:
    """Return skewed data with most rows in one group and about half of ``y`` equal to zero."""
    rng = np.random.default_rng(1)
    x = rng.normal(size=300).round(2)
    y = np.where(rng.random(300) < 0.5, 0.0, x + rng.normal(size=300))
    x[rng.random(300) < 0.1] = np.nan
    return pd.DataFrame(
        {"part": rng.choice(["hot", "cold"], 300, p=[0.8, 0.2]), "x": x, "y": y}
    )


@pytest.fixture
def rows(table, skewed):
    return table("part string, x double, y double", skewed.itertuples(index=False))


def test_running_totals(any_size, table):
    values = [
        (part, v, v % 3)
        for part, n in (("a", 150), (None, 60), ("b", 1))
        for v in range(n)
    ]
    df = table("part string, value int, n bigint", values[::-1])
    totals = ordering.add_running_totals(df, ["part"], "value", ["n"]).collect()
    assert len(totals) == len(values)
    for row in totals:
        weights = [n for part, _, n in values if part == row.part]
        assert (row.n_through, row.n_total) == (
            sum(weights[: row.value + 1]),
            sum(weights),
        )
        assert row.previous == (row.value - 1 if row.value else None)


def test_percentiles_are_exact(any_size, rows, skewed):
    for stats in profiling.compute_numeric_statistics(
        rows, ["x", "y"], ["part"]
    ).collect():
        values = skewed[stats.column_name][skewed.part == stats.part].dropna()
        expected = values.quantile(list(profiling.PERCENTILES.values()))
        assert [stats[name] for name in profiling.PERCENTILES] == pytest.approx(
            list(expected)
        )
        assert stats.mad == pytest.approx((values - values.median()).abs().median())


def test_encoders_handle_high_cardinality_and_skew(large, table):
    categories = ["hot"] * 150 + [str(i) for i in range(100)] + [None] * 50
    df = table("counted string, ranked string", zip(categories, categories))
    encoded_df = fit_encoder(df, {"counted": "frequency", "ranked": "label"}).apply(df)
    labels = sorted({name or "nan" for name in categories})
    expected = [
        (categories.count(name) if name else 0, labels.index(name or "nan"))
        for name in categories
    ]
    assert [row[1:] for row in collect_sorted_rows(encoded_df)] == expected


def test_large_lookup_uses_salted_sort_merge_join(large, table, capsys):
    code_lookup = lookup.Lookup.of(
        table("key int", [(0,), (1,)]).withColumnRenamed("row_id", "code")
    )
    df = table("key int", zip([0] * 200 + [1, 2, None]))
    joined_df = code_lookup.attach(df, ["key"], spread_by=["row_id"])
    assert [code for _, code in collect_sorted_rows(joined_df, "row_id", "code")] == [
        1
    ] * 200 + [2, None, None]
    joined_df.explain()
    join_node = next(
        line for line in capsys.readouterr().out.splitlines() if "SortMergeJoin" in line
    )
    assert "_salt" in join_node


@pytest.mark.parametrize("max_sql_columns", [moments.MAX_SQL_COLUMNS, 0])
def test_moments_are_numerically_stable_with_large_means(
    table, monkeypatch, max_sql_columns
):
    monkeypatch.setattr(moments, "MAX_SQL_COLUMNS", max_sql_columns)
    values = np.random.default_rng(0).normal(size=(200, 3)) * [1, 1e-6, 0] + [
        1e7,
        0,
        0.1,
    ]
    df = table("far double, `tiny.1` double, same double", values.tolist()).repartition(
        6
    )
    actual = moments.compute_moments(df, df.columns[1:])
    assert (actual.n_rows, actual.deviation[2]) == (200, 0)
    assert actual.mean == pytest.approx(values.mean(axis=0), rel=1e-12)
    assert actual.covariance[:2, :2] == pytest.approx(
        np.cov(values.T[:2], ddof=0), rel=1e-6, abs=0
    )
    assert moments.compute_moments(df.limit(0), df.columns[1:]) is None


def test_constant_columns_have_zero_variance_across_partitions(spark):
    constants = [
        f"{value}D AS c{i}" for i, value in enumerate(np.linspace(0.1, 9.7, 16))
    ]
    df = spark.range(0, 343, 1, 7).selectExpr("id", *constants)
    assert not moments.compute_moments(df, df.columns).covariance[1:].any()


def test_collect_summary_raises_when_limit_is_exceeded(spark):
    assert len(execution.collect_summary(spark.range(10), "things", limit=10)) == 10
    with pytest.raises(SummaryTooLargeError, match="more than 10 things"):
        execution.collect_summary(spark.range(11), "things", limit=10)
