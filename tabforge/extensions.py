"""Registries for custom imputers and model types, which recipes reference by name like built-ins.

Register them before building any recipe that uses them.
"""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame

from tabforge.errors import RecipeError

BUILT_IN_IMPUTERS = ("median", "iterative")
LINEAR_TYPES = ("ols", "ridge", "lasso", "elastic_net")
TREE_TYPES = ("random_forest", "gbm")

Imputer = Callable[[Column, Column], Column]
ModelFit = Callable[[DataFrame, Mapping[str, Any]], Transformer]

custom_imputers: dict[str, Imputer] = {}
custom_model_types: dict[str, ModelFit] = {}


def register_imputer(name: str, imputer: Imputer) -> None:
    """Register an aggregate that imputes missing numeric values when ``impute_strategy = name``.

    ``imputer(value, count)`` replaces the median. It aggregates one source's column, given as
    distinct values and their counts, where null represents the missing values. A null result
    leaves them unimputed.
    """
    if name in BUILT_IN_IMPUTERS:
        raise RecipeError(f"the imputer {name!r} is built in")
    custom_imputers[name] = imputer


def register_model_type(name: str, fit: ModelFit) -> None:
    """Register a function that trains a Spark ML estimator or pipeline when ``type = name``.

    ``fit(train_df, hyperparameters)`` receives a DataFrame with a ``features`` vector and a
    ``label``. It must return a persistable model that adds a ``prediction`` column.
    """
    if name in LINEAR_TYPES + TREE_TYPES:
        raise RecipeError(f"the model type {name!r} is built in")
    custom_model_types[name] = fit
