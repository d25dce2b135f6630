"""Model specification: name, type and hyperparameters."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from tabforge.errors import RecipeError
from tabforge.extensions import LINEAR_TYPES, TREE_TYPES, custom_model_types


@dataclass(frozen=True)
class ModelSpec:
    """A model to train. Hyperparameter names follow scikit-learn and LightGBM conventions."""

    name: str
    type: str
    hyperparameters: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        supported_types = (*LINEAR_TYPES, *TREE_TYPES, *custom_model_types)
        if self.type not in supported_types:
            raise RecipeError(
                f"unknown model type {self.type!r}; use one of {', '.join(supported_types)}"
            )

    @property
    def is_linear(self) -> bool:
        """Whether the model is one of the built-in linear models."""
        return self.type in LINEAR_TYPES

    @property
    def is_trees(self) -> bool:
        """Whether the model is one of the built-in tree ensembles."""
        return self.type in TREE_TYPES
