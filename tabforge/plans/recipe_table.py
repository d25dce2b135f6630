"""User-defined recipes stored as table rows, with their rule sets in a separate table."""

from pyspark.sql import DataFrame, Row

from tabforge.errors import RecipeError
from tabforge.models.spec import ModelSpec
from tabforge.operators.assembly import DirectJoin, JoinStrategy, Pivot, Spine
from tabforge.operators.cleaning import CleaningRules
from tabforge.operators.evaluation import Thresholds
from tabforge.operators.features import FeatureRules
from tabforge.operators.file_validation import get_recipe_rules
from tabforge.plans.recipe import Recipe, StageOptions

# Maps model struct fields to hyperparameter names.
HYPERPARAMETERS = {
    "alpha": "alpha",
    "l1_ratio": "l1_ratio",
    "n_trees": "n_estimators",
    "max_depth": "max_depth",
    "learning_rate": "learning_rate",
}


def recipe_from_row(row: Row, rule_sets: DataFrame) -> Recipe:
    """Build a recipe from a row of the ``recipes`` table."""
    sentinels = _drop_nulls(row.sentinels)
    stage_flags = {
        name: name in row.optional_stages for name in ("profile", "explore", "drift")
    }
    encoding = dict.fromkeys(_drop_nulls(row.label_columns), "label")
    encoding |= dict.fromkeys(_drop_nulls(row.frequency_columns), "frequency")
    return Recipe(
        name=row.recipe,
        target=row.target_column,
        models=tuple(map(_model_spec_from_row, _drop_nulls(row.models))),
        train_test_split=row.train_ratio,
        random_state=row.seed,
        validation=get_recipe_rules(rule_sets, row.recipe, sentinels),
        cleaning=CleaningRules(
            sentinel_values=sentinels,
            protect_columns=_drop_nulls(row.protect_columns),
            label_columns=(row.target_column,),
            drop_column_patterns=_drop_nulls(row.drop_patterns),
            duplicates_subset=_drop_nulls(row.duplicate_columns) or None,
            impute_strategy=row.impute_strategy,
        ),
        join_strategy=_join_strategy_from_row(row) if _drop_nulls(row.joins) else None,
        features=FeatureRules(
            encoding=encoding,
            drop_columns=_drop_nulls(row.drop_columns),
            nzv_threshold=row.nzv_threshold,
            boxcox_target=row.boxcox_target,
            vif_threshold=row.vif_threshold,
            scale=row.scale_features,
        ),
        evaluation=Thresholds(row.min_test_r2, row.max_test_rmse),
        stages=StageOptions(strict_validation=row.is_strict, **stage_flags),
    )


def _drop_nulls(values: list) -> tuple:
    return tuple(value for value in values if value is not None)


def _model_spec_from_row(model: Row) -> ModelSpec:
    params = {
        name: model[key]
        for key, name in HYPERPARAMETERS.items()
        if model[key] is not None
    }
    return ModelSpec(model.model_name, model.model_type, params)


def _join_strategy_from_row(row: Row) -> JoinStrategy:
    def get_joins_by_role(role: str) -> list[Row]:
        return [join for join in _drop_nulls(row.joins) if join.role == role]

    if len(get_joins_by_role("spine")) != 1:
        raise RecipeError(f"the joins of {row.recipe} need exactly one spine")
    (spine,) = get_joins_by_role("spine")
    pivots = (
        Pivot(
            join.file_pattern,
            join.measure_column,
            join.value_column,
            join.measure_match or "",
            join.strip_suffix or "",
        )
        for join in get_joins_by_role("pivot")
    )
    return JoinStrategy(
        row.id_column,
        Spine(spine.file_pattern, spine.measure_column, spine.measure_match),
        tuple(pivots),
        tuple(DirectJoin(join.file_pattern) for join in get_joins_by_role("direct")),
    )
