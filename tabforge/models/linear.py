"""Least squares, ridge, lasso and elastic net. All models share a single pass over the data."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame

from tabforge.frames import with_columns
from tabforge.functions.sql import double, quote, sum_of
from tabforge.models.solvers import solve_elastic_net
from tabforge.models.spec import ModelSpec
from tabforge.operators.moments import Moments
from tabforge.sources.storage import Folder

# The solvers are deterministic and run to convergence, so these parameters have no effect.
_IGNORED_PARAMS = ("max_iter", "tol", "random_state", "n_jobs")


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature. ``not_honoured`` explains ignored parameters."""

    spec: ModelSpec
    features: Sequence[str]
    intercept: float
    weights: Sequence[float]
    not_honoured: Mapping[str, str] = field(default_factory=dict)

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add a prediction column."""
        terms = (
            f"{double(w)} * {quote(name)}"
            for name, w in zip(self.features, self.weights)
        )
        return with_columns(
            df, **{output: f"{double(self.intercept)} + {sum_of(terms)}"}
        )

    def save(self, folder: Folder) -> None:
        """Save the model with its type, hyperparameters and feature list."""
        folder.write_json("model", asdict(self))


def fit_linear(spec: ModelSpec, moments: Moments) -> LinearModel:
    """Fit a linear model from moments whose last column is the target.

    Features are not scaled and the intercept is not penalized. Ridge adds ``alpha`` times the
    squared weights to the sum of squared errors; lasso and elastic net add their penalties to
    half the mean squared error.
    """
    params = {k: v for k, v in spec.hyperparameters.items() if k not in _IGNORED_PARAMS}
    if not params.pop("fit_intercept", True):
        uncentred = moments.covariance + np.outer(moments.mean, moments.mean)
        moments = replace(
            moments, mean=np.zeros_like(moments.mean), covariance=uncentred
        )

    l1 = l2 = 0.0
    if spec.type == "ridge":
        l2 = params.pop("alpha", 1.0) / moments.n_rows
    elif spec.type == "lasso":
        l1 = params.pop("alpha", 1.0)
    elif spec.type == "elastic_net":
        alpha = params.pop("alpha", 1.0)
        l1_ratio = params.pop("l1_ratio", 0.5)
        l1, l2 = alpha * l1_ratio, alpha * (1 - l1_ratio)

    weights = solve_elastic_net(moments, l1, l2)
    intercept = float(moments.mean[-1] - moments.mean[:-1] @ weights)
    unsupported = dict.fromkeys(params, "not supported")
    return LinearModel(
        spec, moments.columns[:-1], intercept, weights.tolist(), unsupported
    )
