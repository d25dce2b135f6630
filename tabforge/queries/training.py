"""Training jobs that fit the clinical recipe's six models on the latest run's feature rows."""

from pyspark.sql import DataFrame, SparkSession

from tabforge.execution import collect_summary
from tabforge.frames import ROW_ID, SPLIT, create_local_df
from tabforge.models.catalog import Model, fit_models
from tabforge.models.tuning import Candidate, best_candidates, cross_validate
from tabforge.operators.metrics import regression_metrics
from tabforge.plans.steps import train_and_predict
from tabforge.queries.domain import (
    CLINICAL,
    FEATURES,
    TARGET,
    read_latest_run,
    output_folder,
)

# Model name -> (hyperparameter to tune, label used in reports, candidate values).
TUNING_GRID = {
    "ridge": ("alpha", "alpha", (1, 100, 10000)),
    "lasso": ("alpha", "alpha", (0.0001, 0.001, 0.01)),
    "elastic_net": ("alpha", "alpha", (0.0001, 0.001, 0.01)),
    "gbm": ("max_depth", "depth", (3, 7)),
}


def fit_ols(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the ordinary least squares baseline and return its coefficients."""
    return _fit_coefficients(spark, data_dir, out_dir, "ols")


def fit_ridge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit ridge and return its coefficients. The L2 penalty stabilizes collinear features."""
    return _fit_coefficients(spark, data_dir, out_dir, "ridge")


def fit_lasso(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit lasso and return its coefficients. The L1 penalty zeroes out weak features."""
    return _fit_coefficients(spark, data_dir, out_dir, "lasso")


def fit_elastic_net(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit an elastic net (combined L1 and L2 penalties) and return its coefficients."""
    return _fit_coefficients(spark, data_dir, out_dir, "elastic_net")


def fit_random_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a random forest and return predictions for all train and test rows."""
    return _fit_and_predict(spark, data_dir, out_dir, "random_forest")


def fit_boosted_trees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit gradient-boosted trees and return predictions for all train and test rows."""
    return _fit_and_predict(spark, data_dir, out_dir, "gbm")


def feature_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return ranked feature importances for the random forest and gradient-boosted trees."""
    rows = []
    for model in _fit_and_save(spark, data_dir, out_dir, "random_forest", "gbm"):
        ranked = sorted(
            model.importances().items(), key=lambda item: (-item[1], item[0])
        )
        rows += [
            (model.spec.name, *item, rank) for rank, item in enumerate(ranked, start=1)
        ]
    schema = "model_name string, feature string, importance double, place int"
    return create_local_df(spark, rows, schema)


def train_model_ladder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train all six models, save them with their predictions, and return metrics by split."""
    folder = output_folder(spark, out_dir, "models")
    features_df = read_latest_run(spark, data_dir)
    predictions = train_and_predict(
        CLINICAL.models, features_df, FEATURES, TARGET, folder
    )
    metrics = regression_metrics(predictions, ["model_name", SPLIT])
    metrics = (folder / "metrics").write_table(metrics)
    shape_exprs = ["n_rows", f"{len(FEATURES)} AS n_features"]
    return metrics.selectExpr("model_name", SPLIT, *shape_exprs, "mse", "rmse", "r2")


def tune_by_cross_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a cross-validated grid search, then refit, save and test each model's best candidate."""
    folder = output_folder(spark, out_dir, "tuning")
    features_df = read_latest_run(spark, data_dir)
    candidates = [
        Candidate.of(CLINICAL.model(name), f"{label}={value}", {hyperparameter: value})
        for name, (hyperparameter, label, values) in TUNING_GRID.items()
        for value in values
    ]
    trials = cross_validate(
        candidates, features_df.filter(f"{SPLIT} = 'train'"), FEATURES, TARGET
    )
    folds = [
        (trial.candidate.spec.name, trial.candidate.setting, fold, *fold_metrics)
        for trial in trials
        for fold, fold_metrics in enumerate(zip(trial.fold_rows, trial.fold_rmse))
    ]
    schema = "model_name string, setting string, fold int, n_rows bigint, rmse double"
    (folder / "folds").write_table(create_local_df(spark, folds, schema))

    best, test_rmse = best_candidates(trials), {}
    if best:
        predictions = train_and_predict(
            [c.spec for c in best], features_df, FEATURES, TARGET, folder
        )
        test_metrics = regression_metrics(
            predictions.filter(f"{SPLIT} = 'test'"), ["model_name"]
        )
        test_rmse = dict(
            collect_summary(test_metrics.select("model_name", "rmse"), "models")
        )
    rows = [
        {
            "model_name": trial.candidate.spec.name,
            "setting": trial.candidate.setting,
            "n_rows": sum(trial.fold_rows),
            "cv_rmse": trial.cv_rmse,
            "worst_rmse": max(trial.fold_rmse),
            "is_best": (is_best := trial.candidate in best),
            "test_rmse": test_rmse.get(trial.candidate.spec.name) if is_best else None,
        }
        for trial in trials
    ]
    schema = """model_name string, setting string, n_rows bigint, cv_rmse double, worst_rmse double,
        is_best boolean, test_rmse double"""
    return create_local_df(spark, rows, schema)


def _fit_and_save(
    spark: SparkSession, data_dir: str, out_dir: str | None, *model_names: str
) -> list[Model]:
    specs = [CLINICAL.model(name) for name in model_names]
    train_df = read_latest_run(spark, data_dir, "train")
    return fit_models(
        specs, train_df, FEATURES, TARGET, output_folder(spark, out_dir, "models")
    )


def _fit_coefficients(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> DataFrame:
    terms = []
    for model in _fit_and_save(spark, data_dir, out_dir, name):
        terms = [*zip(model.features, model.weights), ("intercept", model.intercept)]
    return create_local_df(spark, terms, "term string, coefficient double")


def _fit_and_predict(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> DataFrame:
    features_df = read_latest_run(spark, data_dir)
    folder = output_folder(spark, out_dir, "models")
    predictions = train_and_predict(
        [CLINICAL.model(name)], features_df, FEATURES, TARGET, folder
    )
    return predictions.selectExpr(
        ROW_ID, SPLIT, f"actual AS {TARGET}", "predicted AS prediction"
    )
