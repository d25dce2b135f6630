"""Test sketches, PCA, clustering, confidence intervals and drift against exact computations."""

import numpy as np
import pandas as pd
import pytest

from tabforge.operators.counts import COLUMN_KEYS
from tabforge.queries import drift, evaluation, exploration, profiling, profiling_sql
from tabforge.queries.domain import FEATURES, SENTINELS, TARGET


@pytest.fixture(scope="module", autouse=True)
def started(data):
    data.start(
        profiling.profile_distinct_approx,
        exploration.kmeans_segments,
        exploration.kmeans_select_k,
        exploration.explore_training_set,
        exploration.silhouette_by_group,
        evaluation.bootstrap_rmse_interval,
        evaluation.challenger_check,
        evaluation.retrain_against_production,
        drift.drift_report,
    )


def compute_residuals(model_version, rows: pd.DataFrame) -> pd.Series:
    weights = pd.Series(model_version.weights, dtype=float).fillna(0)
    return rows[TARGET] - rows[weights.index] @ weights - model_version.intercept


def test_approx_distinct_counts_are_within_tolerance(data):
    exact = (
        data.sql(profiling_sql.UNIFORMITY)
        .to_pandas()
        .set_index(list(COLUMN_KEYS))
        .sort_index()
    )
    estimates = data.frame(profiling.profile_distinct_approx, list(COLUMN_KEYS))
    assert estimates.n_values.equals(exact.n_values)
    error = (estimates.approx_distinct - exact.n_categories).abs()
    assert (error <= np.maximum(2, 0.05 * exact.n_categories)).all()
    assert ((estimates.approx_distinct == 0) == (exact.n_values == 0)).all()


def test_exploration_report_matches_kmeans_and_pca_results(data):
    report = data.frame(exploration.explore_training_set, "cluster_id")
    best = data.frame(exploration.kmeans_select_k).query("is_best").iloc[0]
    components = data.frame(exploration.pca_variance, "component")
    n_components = components.index[components.first_to_reach_80][0]
    summary = (
        best.n_rows,
        best.k,
        best.silhouette,
        components.variance_ratio[1],
        n_components,
    )
    for row in report.loc[:, "n_rows":].to_numpy():
        assert row == pytest.approx(
            [*summary, components.cumulative_ratio[n_components]]
        )
    assert report.target_mean.is_monotonic_increasing
    assert list(report.performance) == ["high_performance"] + ["low_performance"] * (
        best.k - 1
    )
    target_sum = data.complete_rows()[TARGET].sum()
    assert report.cluster_size @ report.target_mean == pytest.approx(target_sum)
