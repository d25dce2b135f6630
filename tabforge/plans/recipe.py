"""Recipes: declarative configuration for everything specific to a modelling problem."""

import json
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, is_dataclass, replace
from functools import cache
from importlib import resources
from pathlib import Path
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from tabforge.errors import RecipeError
from tabforge.models.spec import ModelSpec
from tabforge.operators.assembly import JoinStrategy
from tabforge.operators.cleaning import CleaningRules
from tabforge.operators.evaluation import Thresholds
from tabforge.operators.features import FeatureRules
from tabforge.operators.validation import ValidationRules
from tabforge.plans.recipe_folder import merge_into_sections


@dataclass(frozen=True)
class StageOptions:
    """Options that enable and configure the optional pipeline stages."""

    strict_validation: bool = True
    profile: bool = True
    full_profile: bool = False
    explore: bool = True
    components: bool = True
    segments: bool = True
    max_k: int = 10
    benchmark: bool = False
    drift: bool = True
    drift_before_scaling: bool = False

    def __post_init__(self) -> None:
        if self.max_k < 2:
            raise RecipeError("max_k must be at least 2")


@dataclass(frozen=True)
class Recipe:
    """Pipeline configuration for one modelling problem, from raw sources to the quality gate.

    ``sources`` lists the sources to include and defaults to all of them. Without a
    ``join_strategy``, the sources are unioned.
    """

    name: str
    target: str
    models: tuple[ModelSpec, ...]
    sources: tuple[str, ...] = ()
    train_test_split: float = 0.8
    random_state: int = 42
    validation: ValidationRules = ValidationRules()
    cleaning: CleaningRules = CleaningRules()
    join_strategy: JoinStrategy | None = None
    features: FeatureRules = FeatureRules()
    evaluation: Thresholds = Thresholds()
    stages: StageOptions = StageOptions()

    def __post_init__(self) -> None:
        if not 0 <= self.train_test_split <= 1:
            raise RecipeError("train_test_split must lie between 0 and 1")
        if not self.models or len({spec.name for spec in self.models}) < len(
            self.models
        ):
            raise RecipeError("a recipe needs models, each with a name of its own")

    def model(self, name: str) -> ModelSpec:
        """Return the model spec with the given name."""
        return {spec.name: spec for spec in self.models}[name]

    def with_stages(self, **options: bool | int | None) -> "Recipe":
        """Return a copy with the given :class:`StageOptions` overrides, ignoring None values."""
        overrides = {
            name: value for name, value in options.items() if value is not None
        }
        return replace(self, stages=replace(self.stages, **overrides))


def parse_recipe(settings: Mapping[str, Any]) -> Recipe:
    """Parse nested settings into a recipe, rejecting unknown keys and values of the wrong type.

    In addition to the fields of :class:`Recipe`, these top-level keys are supported:

    - ``extends``: a built-in recipe to inherit from. Sections are merged key by key, and an
      empty section resets to the defaults.
    - ``sentinel_values``: strings treated as missing values in both validation and cleaning.
    - ``impute_target``: impute missing labels during cleaning, like any other column.
    """
    settings = _merge_base_settings(settings)
    shared_settings = {"sentinel_values": settings.pop("sentinel_values", [])}
    label_columns = (
        [] if settings.pop("impute_target", False) else [settings.get("target", "")]
    )
    settings["validation"] = shared_settings | settings.get("validation", {})
    settings["cleaning"] = (
        shared_settings
        | {"label_columns": label_columns}
        | settings.get("cleaning", {})
    )
    return _convert_to_type(Recipe, settings, "recipe")


def load_recipe(path: str | Path) -> Recipe:
    """Load a recipe from a TOML, JSON or YAML file, or a folder of YAML files. YAML requires PyYAML."""
    path = Path(path)
    if path.is_dir():
        contents = (
            file.read_text(encoding="utf-8") for file in sorted(path.glob("*.yaml"))
        )
        return parse_recipe(
            merge_into_sections(map(_parse_yaml, contents), path.resolve().name)
        )
    parsers = {
        ".toml": tomllib.loads,
        ".json": json.loads,
        ".yaml": _parse_yaml,
        ".yml": _parse_yaml,
    }
    if path.suffix not in parsers:
        raise RecipeError(f"{path} is not one of {', '.join(parsers)}")
    if not path.is_file():
        raise RecipeError(f"there is no file {path}")
    return parse_recipe(parsers[path.suffix](path.read_text(encoding="utf-8")))


@cache
def builtin_recipe(name: str) -> Recipe:
    """Load a recipe bundled with the package."""
    return parse_recipe(_load_builtin_settings(name))


def _load_builtin_settings(name: str) -> dict:
    file = resources.files(__package__) / "recipes" / f"{name}.toml"
    if not file.is_file():
        raise RecipeError(f"there is no built-in recipe {name!r}")
    return tomllib.loads(file.read_text(encoding="utf-8"))


def _parse_yaml(text: str) -> dict:
    try:
        import yaml
    except ImportError as error:
        raise RecipeError("reading YAML recipes needs PyYAML") from error
    return yaml.safe_load(text)


def _merge_base_settings(settings: Mapping[str, Any]) -> dict:
    overrides = dict(settings)
    merged = (
        _merge_base_settings(_load_builtin_settings(overrides.pop("extends")))
        if "extends" in overrides
        else {}
    )
    for key, value in overrides.items():
        is_section = isinstance(value, dict) and isinstance(merged.get(key), dict)
        merged[key] = merged[key] | value if is_section and value else value
    return merged


def _convert_to_type(target_type: Any, value: Any, key_path: str) -> Any:
    """Convert parsed settings to the annotated type. ``key_path`` identifies the setting in errors."""
    origin = get_origin(target_type)
    type_args = get_args(target_type)
    if origin is UnionType:
        return (
            None
            if value is None and NoneType in type_args
            else _convert_to_type(type_args[0], value, key_path)
        )
    if origin is tuple and isinstance(value, (list, tuple)):
        return tuple(
            _convert_to_type(type_args[0], item, f"{key_path}[{i}]")
            for i, item in enumerate(value)
        )
    if origin is Mapping and isinstance(value, Mapping):
        return {
            key: _convert_to_type(type_args[1], item, f"{key_path}.{key}")
            for key, item in value.items()
        }
    if is_dataclass(target_type) and isinstance(value, Mapping):
        hints = get_type_hints(target_type)
        unknown_keys = sorted(set(value) - set(hints))
        if unknown_keys:
            raise RecipeError(
                f"{key_path} has unknown settings: {', '.join(unknown_keys)}"
            )
        fields = {
            key: _convert_to_type(hints[key], item, f"{key_path}.{key}")
            for key, item in value.items()
        }
        try:
            return target_type(**fields)
        except TypeError as error:
            raise RecipeError(f"{key_path} is incomplete: {error}") from error
    if target_type is Any or type(value) is target_type:
        return value
    if target_type is float and type(value) is int:
        return float(value)
    raise RecipeError(f"{key_path} cannot be {value!r}")
