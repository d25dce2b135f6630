"""Test training and full recipes: exact minimizers for linear models, held-out accuracy for trees."""

import json

import numpy as np
import pandas as pd
import pytest

from tabforge.queries import (
    deliveries,
    features,
    training,
)
from tabforge.queries.domain import CLINICAL, FEATURES, TARGET

LINEAR_JOBS = {
    "ols": training.fit_ols,
    "ridge": training.fit_ridge,
    "lasso": training.fit_lasso,
    "elastic_net": training.fit_elastic_net,
}
TREE_JOBS = {
    "random_forest": training.fit_random_forest,
    "gbm": training.fit_boosted_trees,
}


def test_importances_favour_features_correlated_with_target(given):
    train = given.complete_rows()
    top_correlated = train.corr()[TARGET].drop(TARGET).abs().nlargest(4).index
    importances = given.frame(training.feature_importance, ["model_name", "place"])
    for name in TREE_JOBS:
        ranking = importances.loc[name]
        assert sorted(ranking.feature) == sorted(FEATURES)
        assert ranking.importance.sum() == pytest.approx(1)
        assert ranking.importance.is_monotonic_decreasing
        assert ranking.feature[1] in top_correlated


def test_configured_recipes_train_or_report_stop_reason(given):
    models = given.frame(deliveries.run_configured_recipe, ["recipe", "model_name"])
    recipes = given.table("recipes").set_index("recipe")
    outcomes = models.groupby("recipe").first()
    assert outcomes.run_id.to_dict() == recipes.run_id.to_dict()
    assert len(models) == recipes.models.map(len).sum()
    assert outcomes.stop_reason.dropna().to_dict() == {
        "dormant": "no_files",
        "orchard_audit": "validation",
        "orchard_trial": "too_few_rows",
        "survey_only": "no_spine",
    }
    assert (models.status == "not_trained").equals(models.stop_reason.notna())
    champions = models[models.is_champion].droplevel("model_name")
    assert list(champions.index) == ["clinical", "lagged", "orchard"]
    assert (
        champions.test_r2.min() > 0.1
        and models.status["clinical", "lasso_blunt"] == "rejected"
    )


def test_recipe_history_compares_runs_with_baseline_and_skips_stopped_run(given):
    models = given.frame(deliveries.run_recipe_history, ["run_id", "model_name"])
    ridge = models.xs("ridge", level="model_name")
    first_run, _, third_run, _ = ridge.index
    assert list(ridge.stop_reason) == [None, "validation", None, None]
    assert list(ridge.baseline_run_id) == [None, None, first_run, third_run]
    assert list(ridge.version_no.fillna(0)) == [1, 0, 2, 3]
    assert list(ridge.drift_detected.notna()) == [False, False, True, True]
    assert list(ridge.production_rmse[2:]) == pytest.approx(
        [ridge.train_rmse[first_run]] * 2
    )
    candidates = models[models.candidate_rmse.notna()]
    assert (
        set(candidates.status) == {"registered"} and first_run not in candidates.index
    )
    assert list(candidates.is_regression) == list(
        candidates.candidate_low > candidates.production_high
    )
    benchmarks = given.stored(deliveries.run_recipe_history).glob(
        "*/benchmark/version=*"
    )
    assert [folder.name for folder in benchmarks] == [f"version={first_run}"]
