"""Metrics, quality gates and model comparisons over logged predictions and the model registry."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.execution import collect_summary, run_in_parallel, materialize
from tabforge.frames import SPLIT, with_columns, create_local_df
from tabforge.models.catalog import load_version
from tabforge.operators import evaluation, metrics
from tabforge.operators.bootstrap import rmse_intervals
from tabforge.operators.drift import dataset_drift
from tabforge.operators.evaluation import MODEL_KEYS, RUN_KEYS
from tabforge.operators.moments import complete_rows
from tabforge.operators.versions import mark_serving
from tabforge.plans import steps
from tabforge.queries import domain
from tabforge.queries.domain import (
    CLINICAL,
    TARGET,
    VALUE_COLUMNS,
    output_folder,
    read_table,
)
from tabforge.sources.registry import ModelRegistry
from tabforge.sources.storage import Folder, today
from tabforge.sources.zones import replace_partitions

THRESHOLDS = {
    recipe.name: recipe.evaluation for recipe in (CLINICAL, domain.LAGGED, domain.GENE)
}


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for every logged run, model and split."""
    predictions_df = read_table(spark, data_dir, "logged_predictions")
    return metrics.regression_metrics(predictions_df, [*MODEL_KEYS, SPLIT]).drop(
        "target_deviation"
    )


def model_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged model with a mean-prediction baseline and check for overfitting."""
    metrics_df = evaluation.compute_model_metrics(
        read_table(spark, data_dir, "logged_predictions")
    )
    rmse_columns = ["train_rmse", "test_rmse", "baseline_rmse"]
    diagnostic_columns = [
        "improvement",
        "improvement_verdict",
        "overfit_gap",
        "overfit_verdict",
    ]
    return metrics.diagnose(metrics_df).select(
        *MODEL_KEYS, *rmse_columns, *diagnostic_columns
    )


def bootstrap_rmse_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each logged model's test RMSE."""
    test_df = read_table(spark, data_dir, "logged_predictions").filter(
        f"{SPLIT} = 'test'"
    )
    return rmse_intervals(test_df, MODEL_KEYS, {"error": "actual - predicted"}).drop(
        "error_name"
    )


def evaluate_and_register(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the quality gate to logged models, register those that pass, and pick run champions.

    A report is written for every run before failed runs are recorded under ``outcomes``.
    """
    folder = output_folder(spark, out_dir, "evaluation")
    metrics_df = evaluation.compute_model_metrics(
        read_table(spark, data_dir, "logged_predictions")
    )
    evaluated_df = with_columns(
        evaluation.apply_quality_gate(metrics_df, THRESHOLDS, tie_decimals=9),
        model_path="string(NULL)",
    )
    results_df = materialize(
        steps.register_passing_models(evaluated_df, _copy_registry(data_dir, folder))
    )

    recipe_thresholds = [
        (recipe, *astuple(thresholds)) for recipe, thresholds in THRESHOLDS.items()
    ]
    recipe_thresholds = create_local_df(
        spark,
        recipe_thresholds,
        "recipe string, min_test_r2 double, max_test_rmse double",
    )
    reports_df = results_df.join(F.broadcast(recipe_thresholds), "recipe", "left")
    replace_partitions(reports_df, folder / "reports", *RUN_KEYS, file_format="json")
    (folder / "outcomes").write_table(evaluation.summarize_runs(results_df))
    output_columns = [
        "test_rmse",
        "test_r2",
        "status",
        "reason",
        "version_no",
        "is_champion",
    ]
    return results_df.select(*MODEL_KEYS, *output_columns)


def challenger_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each clinical model's Staging versions with Production on the latest training set."""
    versions_df = read_table(spark, data_dir, "model_versions").filter(
        "recipe = 'clinical'"
    )
    active_versions_df = mark_serving(versions_df).filter(
        "is_serving OR stage = 'Staging'"
    )
    version_rows = collect_summary(active_versions_df, "model versions")
    models = {row.version_id: load_version(spark, row) for row in version_rows}
    production_by_name = {
        row.model_name: row for row in version_rows if row.stage == "Production"
    }
    version_pairs = [
        (row, production_by_name[row.model_name])
        for row in version_rows
        if row.stage == "Staging" and row.model_name in production_by_name
    ]
    model_pairs = [
        (models[candidate.version_id], models[production.version_id])
        for candidate, production in version_pairs
    ]
    comparisons = evaluation.compare_model_pairs(
        domain.read_training_set(spark, data_dir), TARGET, model_pairs
    )
    comparison_rows = [
        (candidate.model_name, candidate.version_no, production.version_no, *comparison)
        for (candidate, production), comparison in zip(version_pairs, comparisons)
        if comparison
    ]
    schema = """model_name string, candidate_version_no int, production_version_no int,
        n_rows bigint, candidate_rmse double, production_rmse double, candidate_low double,
        candidate_high double, production_low double, production_high double,
        is_regression boolean"""
    return create_local_df(spark, comparison_rows, schema)


def retrain_against_production(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit the linear models on the latest run, register them, and compare with Production.

    The previous run's training rows serve as both the benchmark and the drift baseline.
    """
    folder = output_folder(spark, out_dir, "retrain")
    features_df = read_table(spark, data_dir, "feature_rows")
    run_id = domain.latest_run_id(features_df) or today()
    previous_train_df = domain.filter_run_rows(
        features_df, domain.latest_run_id(features_df, before=run_id), "train"
    )
    specs = [spec for spec in CLINICAL.models if spec.is_linear]

    def retrain() -> dict:
        run_df = domain.filter_run_rows(features_df, run_id)
        models_folder = (folder / "models").partition("run_id", run_id)
        predictions, registry = run_in_parallel(
            spark,
            lambda: steps.train_and_predict(
                specs, run_df, domain.FEATURES, TARGET, models_folder
            ),
            lambda: _copy_registry(data_dir, folder),
        )
        trained_run = steps.TrainedRun(
            CLINICAL.name, run_id, specs, TARGET, models_folder, predictions
        )
        benchmark_df = complete_rows(previous_train_df, VALUE_COLUMNS)
        return steps.evaluate_run(
            trained_run, CLINICAL.evaluation, registry, benchmark_df
        )

    def has_drifted() -> bool | None:
        current_train_df = domain.filter_run_rows(features_df, run_id, "train")
        drift_row = dataset_drift(
            previous_train_df, current_train_df, VALUE_COLUMNS
        ).first()
        return drift_row and drift_row.dataset_drift

    report, drift_detected = run_in_parallel(spark, retrain, has_drifted)
    drift_fields = {"drift_detected": drift_detected}
    folder.write_json("evaluation", report | drift_fields)
    schema = """model_name string, test_rmse double, test_r2 double, status string, version_no int,
        candidate_rmse double, production_rmse double, is_regression boolean,
        drift_detected boolean"""
    result_rows = [
        model | (model["production"] or {}) | drift_fields for model in report["models"]
    ]
    return create_local_df(spark, result_rows, schema)


def merge_stage_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge logged stage changes into a registry copy and flag each model's serving version."""
    registry = _copy_registry(data_dir, output_folder(spark, out_dir, "stage-changes"))
    merged_df = registry.merge_stage_changes(
        read_table(spark, data_dir, "stage_changes")
    )
    output_columns = [
        "version_id",
        "recipe",
        "model_name",
        "version_no",
        "stage",
        "updated_at",
    ]
    return mark_serving(merged_df.select(*output_columns))


def _copy_registry(data_dir: str, folder: Folder) -> ModelRegistry:
    registry = ModelRegistry(folder / "registry")
    registry.import_versions(read_table(folder.spark, data_dir, "model_versions"))
    return registry
