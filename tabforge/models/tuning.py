"""Hyperparameter tuning with k-fold cross-validation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame

from tabforge.execution import collect_summary, map_in_parallel, materialize
from tabforge.frames import ROW_ID, SPLIT, with_columns, project
from tabforge.models.catalog import fit_models, predict_all
from tabforge.models.spec import ModelSpec
from tabforge.operators.metrics import regression_metrics
from tabforge.operators.moments import complete_rows


@dataclass(frozen=True)
class Candidate:
    """A model spec with hyperparameter overrides. ``setting`` labels the overrides in reports."""

    spec: ModelSpec
    setting: str

    @classmethod
    def of(
        cls, spec: ModelSpec, setting: str, overrides: Mapping[str, Any]
    ) -> "Candidate":
        """Create a candidate by applying ``overrides`` to the spec's hyperparameters."""
        return cls(
            replace(spec, hyperparameters={**spec.hyperparameters, **overrides}),
            setting,
        )


@dataclass(frozen=True)
class Trial:
    """Cross-validation results for a candidate: the RMSE and row count of each fold."""

    candidate: Candidate
    fold_rmse: tuple[float, ...]
    fold_rows: tuple[int, ...]

    @property
    def cv_rmse(self) -> float:
        """The unweighted mean RMSE across folds."""
        return fmean(self.fold_rmse)


def cross_validate(
    candidates: Sequence[Candidate],
    train_df: DataFrame,
    features: Sequence[str],
    target: str,
    n_folds: int = 3,
) -> list[Trial]:
    """Cross-validate candidates on rows with all-finite values, or return [] if a fold is empty.

    A row's fold is its id modulo ``n_folds``. Folds run in parallel, and linear candidates share
    one aggregation per fold. A fold with a non-finite prediction gets an infinite RMSE.
    """
    columns = [*features, target]
    fold_expr = f"pmod({ROW_ID}, {n_folds})"
    df = materialize(project(complete_rows(train_df, columns), [ROW_ID, *columns]))
    if df.selectExpr(fold_expr).distinct().count() < n_folds:
        return []
    specs = [candidate.spec for candidate in candidates]

    def evaluate_fold(fold_index: int) -> list:
        models = fit_models(
            specs, df.filter(f"{fold_expr} != {fold_index}"), features, target
        )
        holdout_df = with_columns(
            df.filter(f"{fold_expr} = {fold_index}"), **{SPLIT: "'test'"}
        )
        metrics_df = regression_metrics(
            predict_all(models, holdout_df, target), ["model_position"]
        )
        return sorted(
            collect_summary(
                with_columns(metrics_df, rmse="nvl(rmse, double('inf'))"), "models"
            )
        )

    metrics_by_fold = map_in_parallel(
        train_df.sparkSession, evaluate_fold, range(n_folds)
    )
    return [
        Trial(
            candidate,
            tuple(row.rmse for row in metrics),
            tuple(row.n_rows for row in metrics),
        )
        for candidate, *metrics in zip(candidates, *metrics_by_fold)
    ]


def best_candidates(trials: Sequence[Trial]) -> list[Candidate]:
    """Return the candidate with the lowest mean RMSE per model name, keeping the first on ties."""
    best_by_name = {}
    for trial in sorted(trials, key=lambda trial: trial.cv_rmse):
        best_by_name.setdefault(trial.candidate.spec.name, trial.candidate)
    return list(best_by_name.values())
