"""Tests for recipes, manifests and the model lifecycle: run, promote, retrain and score."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tabforge.cli import main
from tabforge.errors import RecipeError
from tabforge.operators.evaluation import Thresholds
from tabforge.plans.recipe import (
    StageOptions,
    builtin_recipe,
    load_recipe,
    parse_recipe,
)
from tabforge.streaming.replay import replay

BASIC_RECIPE = {
    "name": "plain",
    "target": "y",
    "models": [{"name": "line", "type": "ols"}],
    "stages": {"profile": False, "explore": False, "drift": False},
}

YAML_RECIPE = """
name: sites
target: Ratio
sentinel_values: [Not Available]
stages: {benchmark: true, drift_before_scaling: true, max_k: 3}
validation: {required_columns: [Site ID]}
cleaning: {protect_columns: [Site ID, Score]}
join_strategy:
  id_column: Site ID
  spine: {file_pattern: ratios}
  pivots: [{file_pattern: scores, measure_column: Measure, value_column: Score}]
features: {encoding: {State: frequency}, boxcox_target: true}
evaluation: {min_test_r2: 0.5}
models:
  - {name: ridge, type: ridge}
  - {name: flat, type: lasso, hyperparameters: {alpha: 100}}
"""


@pytest.fixture
def tables(table):
    rows = [("s.csv", i, 2 * i + i % 3) for i in range(130)]
    return {"t": table("source_file string, x double, y double", rows)}


def test_recipe_can_extend_builtin_recipe():
    clinical = builtin_recipe("clinical")
    lagged = builtin_recipe("lagged")
    assert lagged.cleaning == clinical.cleaning and lagged.evaluation == Thresholds()
    assert clinical.cleaning.label_columns == (clinical.target,)
    custom = parse_recipe(
        {"extends": "lagged", "impute_target": True, "features": {"scale": False}}
    )
    assert custom.features == replace(lagged.features, scale=False)
    assert custom.cleaning.label_columns == ()


def test_loads_recipe_from_yaml_directory(tmp_path):
    files = {
        "problem": """
            target: {name: Ratio, type: continuous}
            validation: {required_columns: [Site ID], sentinel_values: [Not Available]}
            unsupervised: {clustering: {max_k: 3}}
            benchmark: {enabled: true}""",
        "preparation": """
            protect_columns: [Site ID, Score]
            duplicates_subset: null
            encoding: {State: frequency}
            boxcox_target: true
            join_strategy:
              enabled: true
              id_column: Site ID
              spine: {file_pattern: ratios}
              pivots: [{file_pattern: scores, measure_column: Measure, value_column: Score}]""",
        "training": YAML_RECIPE[YAML_RECIPE.index("evaluation") :],
        "schedule": "{schedule: weekly, tasks: {enabled: {drift_report: false}}}",
    }
    (tmp_path / "sites").mkdir()
    for name, text in files.items():
        (tmp_path / "sites" / f"{name}.yaml").write_text(text)
    (tmp_path / "single.yaml").write_text(YAML_RECIPE)
    options = StageOptions(benchmark=True, drift=False, max_k=3)
    expected = replace(load_recipe(tmp_path / "single.yaml"), stages=options)
    assert load_recipe(tmp_path / "sites") == expected


@pytest.mark.parametrize(
    "change, message",
    [
        (
            {"features": {"scaling": True}},
            "recipe.features has unknown settings: scaling",
        ),
        ({"cleaning": {"protect_columns": "id"}}, "protect_columns cannot be 'id'"),
        ({"join_strategy": {"id_column": "id"}}, "join_strategy is incomplete"),
        ({"train_test_split": 1.5}, "between 0 and 1"),
        ({"models": BASIC_RECIPE["models"] * 2}, "name of its own"),
        ({"stages": {"max_k": 1}}, "at least 2"),
        ({"extends": "nothing"}, "no built-in recipe"),
    ],
)
def test_invalid_recipe_raises_descriptive_error(change, message):
    with pytest.raises(RecipeError, match=message):
        parse_recipe(BASIC_RECIPE | change)


def write_input_batch(path, mean: float, slope: float) -> pd.DataFrame:
    """Write a batch of two input files and return the expected encoded wide table."""
    scores = np.random.default_rng(round(mean)).normal(mean, 5, size=(160, 2))
    wide_pdf = pd.DataFrame(scores, index=range(1, 161), columns=["No. 1", "a/b"])
    ratios = np.exp(slope * (wide_pdf["No. 1"] - wide_pdf["a/b"])).where(
        wide_pdf.index % 16 > 0
    )
    ids = {"Site ID": [f"{site:05}" for site in wide_pdf.index]}
    path.mkdir()
    sites_pdf = pd.DataFrame({**ids, "State": list("AAAB") * 40, "Ratio": ratios})
    sites_pdf.to_csv(path / "ratios.csv", index=False, na_rep="Not Available")
    long_pdf = wide_pdf.assign(**ids).melt(
        "Site ID", var_name="Measure", value_name="Score"
    )
    long_pdf.to_parquet(path / "scores.parquet")
    return wide_pdf.assign(State=[120, 120, 120, 40] * 40, Ratio=ratios)


def test_run_with_no_registered_model_fails_but_writes_report(spark, tmp_path):
    recipe_path = tmp_path / "recipe.json"
    recipe_path.write_text(
        json.dumps(BASIC_RECIPE | {"evaluation": {"max_test_rmse": 0}})
    )
    (tmp_path / "s.csv").write_text(
        "x,y\n" + "".join(f"{i},{i % 7}\n" for i in range(130))
    )
    assert (
        main(
            [
                "run",
                str(recipe_path),
                "--workspace",
                str(tmp_path),
                "--landing",
                str(tmp_path),
            ]
        )
        == 1
    )
    (report_path,) = tmp_path.rglob("evaluation.json")
    assert json.loads(report_path.read_text())["models"][0]["reason"] == "rmse"
