"""Run user-configured recipes on delivered files, without requiring custom code."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession

from tabforge.execution import collect_summary, map_in_parallel
from tabforge.frames import extreme_value, create_local_df
from tabforge.functions.sql import literal
from tabforge.operators.file_validation import get_recipe_rules
from tabforge.operators.validation import ValidationRules
from tabforge.plans.recipe import Recipe, builtin_recipe
from tabforge.plans.recipe_table import recipe_from_row
from tabforge.plans.run import Run
from tabforge.plans.runner import (
    SUMMARY_SCHEMA,
    model_rows,
    recording_stops,
    run_delivery,
)
from tabforge.queries.domain import output_folder, read_table, typed
from tabforge.sources.storage import Folder, today

LANDING_RECIPES = ("landing_clinical", "landing_lagged", "landing_gene")

_OUTCOME_SCHEMA = f"recipe string, run_id string, stop_reason string, {SUMMARY_SCHEMA}"
_COMPARISON_COLUMNS = (
    "candidate_rmse",
    "production_rmse",
    "candidate_low",
    "production_high",
)


def run_configured_recipe(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recipe: str | None = None,
    run_id: str | None = None,
    strict: bool | None = None,
    refresh_benchmark: bool = False,
) -> DataFrame:
    """Run one or all recipes in the ``recipes`` table on the files for their configured run.

    ``run_id`` and ``strict`` override the table values. Returns one row per recipe and model.
    A run that stops early has status 'not_trained', with the cause in ``stop_reason``.
    """
    workspace = output_folder(spark, out_dir, "workspace")
    files_df, rules_df = (
        read_table(spark, data_dir, t) for t in ("recipe_files", "recipe_rules")
    )

    def process_recipe(row: Row) -> list[dict]:
        recipe_config = recipe_from_row(row, rules_df)
        return _run_landing_recipe(
            workspace,
            recipe_config,
            files_df,
            run_id or row.run_id,
            strict,
            refresh_benchmark,
        )

    results = map_in_parallel(
        spark, process_recipe, _load_recipe_rows(spark, data_dir, recipe)
    )
    return create_local_df(
        spark, (model for models in results for model in models), _OUTCOME_SCHEMA
    )


def run_recipe_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recipe: str = "clinical",
) -> DataFrame:
    """Backfill a recipe over its deliveries in run order, returning one row per run and model.

    The first run that trains successfully sets the benchmark, and its model versions are promoted
    to Production. Later runs are compared with those versions and checked for drift against the
    previous run.
    """
    workspace, models = output_folder(spark, out_dir, "workspace"), []
    files_df, rules_df = (
        read_table(spark, data_dir, t) for t in ("recipe_files", "recipe_rules")
    )
    run_ids_df = (
        files_df.filter(f"recipe = {literal(recipe)}").select("run_id").distinct()
    )
    for row in _load_recipe_rows(spark, data_dir, recipe):
        recipe_config = recipe_from_row(row, rules_df).with_stages(drift=True)
        for (run_id,) in sorted(collect_summary(run_ids_df, "runs")):
            needs_benchmark = all(model["stop_reason"] for model in models)
            run_results = _run_landing_recipe(
                workspace,
                recipe_config,
                files_df,
                run_id,
                refresh_benchmark=needs_benchmark,
            )
            if needs_benchmark:
                _promote_registered_models(
                    Run(workspace, recipe_config, run_id), run_results
                )
            models += run_results
    schema = f"""run_id string, model_name string, stop_reason string, n_train bigint,
        train_rmse double, test_rmse double, test_r2 double, status string, version_no int,
        baseline_run_id string, drift_detected boolean, {typed(_COMPARISON_COLUMNS)}, is_regression boolean"""
    return create_local_df(spark, models, schema)


def run_landing_recipes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recipes: Sequence[Recipe] = (),
    run_id: str | None = None,
) -> DataFrame:
    """Run file-based recipes on the ``landing_files`` of one run, the latest by default.

    Recipes that define no validation rules fall back to the ``validation_rules`` table. The
    output has the same format as :func:`run_configured_recipe`.
    """
    workspace = output_folder(spark, out_dir, "workspace")
    files_df = read_table(spark, data_dir, "landing_files")
    rules_df = read_table(spark, data_dir, "validation_rules")
    run_id = run_id or extreme_value(files_df, "run_id") or today()

    def process_recipe(recipe: Recipe) -> list[dict]:
        sentinels = recipe.validation.sentinel_values
        if recipe.validation == ValidationRules(sentinel_values=sentinels):
            recipe = replace(
                recipe, validation=get_recipe_rules(rules_df, recipe.name, sentinels)
            )
        return _run_landing_recipe(workspace, recipe, files_df, run_id)

    results = map_in_parallel(
        spark, process_recipe, recipes or map(builtin_recipe, LANDING_RECIPES)
    )
    return create_local_df(
        spark, (model for models in results for model in models), _OUTCOME_SCHEMA
    )


def _load_recipe_rows(
    spark: SparkSession, data_dir: str, recipe_name: str | None
) -> list[Row]:
    recipes_df = read_table(spark, data_dir, "recipes")
    return collect_summary(
        recipes_df.filter(f"recipe = nvl({literal(recipe_name)}, recipe)"), "recipes"
    )


def _run_landing_recipe(
    workspace: Folder,
    recipe: Recipe,
    files_df: DataFrame,
    run_id: str,
    strict: bool | None = None,
    refresh_benchmark: bool = False,
) -> list[dict]:
    run = Run(
        workspace, recipe.with_stages(strict_validation=strict, benchmark=True), run_id
    )
    run_files_df = files_df.filter(
        f"recipe = {literal(recipe.name)} AND run_id = {literal(run_id)}"
    )
    with recording_stops(run):
        run_delivery(run, run_files_df, refresh_benchmark)
    return model_rows(run)


def _promote_registered_models(run: Run, models: list[dict]) -> None:
    for model in models:
        if model["status"] == "registered":
            name = model["model_name"]
            version_no = model["version_no"]
            run.registry.set_stage(run.recipe.name, name, version_no, "Production")
