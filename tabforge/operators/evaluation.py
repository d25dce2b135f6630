"""Model evaluation: quality gate, champion selection and candidate vs. Production comparison."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tabforge.execution import collect_summary
from tabforge.frames import SPLIT, with_columns, summarize
from tabforge.functions.cells import is_finite
from tabforge.functions.sql import any_of, double, literal, quote
from tabforge.models.catalog import Model
from tabforge.operators.bootstrap import rmse_intervals
from tabforge.operators.metrics import regression_metrics, train_and_test

RUN_KEYS = ("recipe", "run_id")
MODEL_KEYS = (*RUN_KEYS, "model_name")


@dataclass(frozen=True)
class Thresholds:
    """Inclusive test metric thresholds that a model must meet. None disables a threshold."""

    min_test_r2: float | None = None
    max_test_rmse: float | None = None


class ModelComparison(NamedTuple):
    """Benchmark RMSE of a candidate and the Production model, with 95% confidence intervals.

    Metrics are None for a model with any non-finite prediction.
    """

    n_rows: int
    candidate_rmse: float | None
    production_rmse: float | None
    candidate_low: float | None
    candidate_high: float | None
    production_low: float | None
    production_high: float | None
    is_regression: bool


def compute_model_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute train and test metrics per recipe, run and model from their predictions."""
    position_agg = {"model_position": "min(model_position)"}
    metrics_df = regression_metrics(
        predictions_df, [*MODEL_KEYS, SPLIT], **position_agg
    )
    return train_and_test(metrics_df, MODEL_KEYS, **position_agg)


def apply_quality_gate(
    metrics_df: DataFrame,
    thresholds: Mapping[str, Thresholds],
    tie_decimals: int | None = None,
) -> DataFrame:
    """Add status, reason and is_champion to the output of :func:`compute_model_metrics`.

    ``thresholds`` is keyed by recipe. The champion is the passing model with the lowest test RMSE;
    ties go to the first listed. With ``tie_decimals``, RMSE is rounded before ranking.
    """

    def build_violation_expr(comparison: str, threshold_name: str) -> str:
        return any_of(
            f"recipe = {literal(recipe)} AND {comparison} {double(getattr(limits, threshold_name))}"
            for recipe, limits in thresholds.items()
        )

    evaluated_df = with_columns(
        metrics_df,
        reason=f"""CASE
            WHEN NOT ({is_finite('test_rmse')} AND {is_finite('test_r2')}) THEN 'metrics'
            WHEN {build_violation_expr('test_r2 <', 'min_test_r2')} THEN 'r2'
            WHEN {build_violation_expr('test_rmse >', 'max_test_rmse')} THEN 'rmse' END""",
    )
    evaluated_df = with_columns(
        evaluated_df,
        status="if(reason IS NULL, 'registered', if(reason = 'metrics', 'error', 'rejected'))",
    )
    rmse_expr = (
        "test_rmse" if tie_decimals is None else f"round(test_rmse, {tie_decimals})"
    )
    window = f"""PARTITION BY {', '.join(RUN_KEYS)}
        ORDER BY isnotnull(reason), {rmse_expr}, model_position, model_name"""
    return with_columns(
        evaluated_df, is_champion=f"reason IS NULL AND row_number() OVER ({window}) = 1"
    )


def summarize_runs(evaluated_df: DataFrame) -> DataFrame:
    """Return each run's champion and failure flag from the output of :func:`apply_quality_gate`.

    A run fails if any model has an error or there is no champion.
    """
    return summarize(
        evaluated_df,
        RUN_KEYS,
        champion="max(model_name) FILTER (WHERE is_champion)",
        failed="bool_or(status = 'error') OR NOT bool_or(is_champion)",
    )


def compare_model_pairs(
    benchmark_df: DataFrame, target: str, pairs: Sequence[tuple[Model, Model]]
) -> list[ModelComparison | None]:
    """Score (candidate, production) pairs on a benchmark in one pass with shared bootstrap samples.

    A candidate is a regression only if its RMSE interval lies entirely above the production
    model's. An empty benchmark yields None for every pair.
    """
    if not pairs:
        return []
    prediction_columns = {}
    for model in (model for pair in pairs for model in pair):
        if id(model) not in prediction_columns:
            prediction_columns[id(model)] = f"_prediction_{len(prediction_columns)}"
            benchmark_df = model.predict(benchmark_df, prediction_columns[id(model)])
    residual_exprs = {
        name: f"{quote(target)} - {name}" for name in prediction_columns.values()
    }
    interval_rows = collect_summary(
        rmse_intervals(benchmark_df, [], residual_exprs), "models"
    )
    intervals = {row.error_name: row for row in interval_rows}

    def compare_pair(candidate: Model, production: Model) -> ModelComparison | None:
        new = intervals.get(prediction_columns[id(candidate)])
        old = intervals.get(prediction_columns[id(production)])
        if not (new and old):
            return None
        bounds = new.rmse_low, new.rmse_high, old.rmse_low, old.rmse_high
        is_regression = None not in bounds and new.rmse_low > old.rmse_high
        return ModelComparison(new.n_rows, new.rmse, old.rmse, *bounds, is_regression)

    return [compare_pair(*pair) for pair in pairs]
