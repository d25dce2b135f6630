"""Train multiple models on a shared training set, and load and score models of any type."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from tabforge.execution import map_in_parallel
from tabforge.frames import ROW_ID, SPLIT, project
from tabforge.functions.sql import array, literal_at, quote
from tabforge.models.added import AddedModel
from tabforge.models.linear import LinearModel, fit_linear
from tabforge.models.spec import ModelSpec
from tabforge.models.trees import TreeModel, TreeTrainingSet, fit_trees, load_ensemble
from tabforge.operators.moments import complete_rows, compute_moments
from tabforge.sources.storage import Folder

logger = logging.getLogger(__name__)

Model = LinearModel | TreeModel | AddedModel


def fit_models(
    specs: Sequence[ModelSpec],
    train_df: DataFrame,
    features: Sequence[str],
    target: str,
    folder: Folder | None = None,
    seed: int = 42,
) -> list[Model]:
    """Fit every spec on the rows with all-finite values, or return [] if there are no such rows.

    Models train in parallel. Linear models share one aggregation and tree models share one training
    set. If ``folder`` is given, each model is saved to :func:`model_folder` as soon as it is fitted.
    """
    valid_df = project(
        complete_rows(train_df, [*features, target]), [ROW_ID, *features, target]
    )
    has_linear = any(spec.is_linear for spec in specs)
    moments = compute_moments(valid_df, [*features, target] if has_linear else [target])
    if moments is None:
        return []
    if any(spec.is_trees for spec in specs):
        tree_training_set = TreeTrainingSet.of(
            valid_df, features, target, moments.n_rows, float(moments.mean[-1])
        )

    def fit(spec: ModelSpec) -> Model:
        if spec.is_linear:
            model = fit_linear(spec, moments)
        elif spec.is_trees:
            model = fit_trees(spec, tree_training_set, seed)
        else:
            model = AddedModel.fit(spec, valid_df, features, target)
        for param, reason in model.not_honoured.items():
            logger.warning("%s: %s is not honoured (%s)", spec.name, param, reason)
        if folder:
            model.save(model_folder(folder, spec.name))
        return model

    return map_in_parallel(train_df.sparkSession, fit, specs)


def model_folder(folder: Folder, name: str) -> Folder:
    """Return the folder where :func:`fit_models` saves the named model."""
    return folder.partition("model_name", name)


def load_model(folder: Folder) -> Model:
    """Load a saved model of any type."""
    metadata = folder.require_json("model")
    spec = ModelSpec(**metadata.pop("spec"))
    if spec.is_linear:
        return LinearModel(spec, **metadata)
    if spec.is_trees:
        return TreeModel(spec, ensemble=load_ensemble(spec, folder), **metadata)
    return AddedModel.load(spec, metadata["features"], folder)


def load_version(spark: SparkSession, version: Row) -> Model:
    """Load a model from a registry row, using its model_path or inline intercept and weights."""
    fields = version.asDict(recursive=True)
    if fields.get("model_path"):
        return load_model(Folder(spark, fields["model_path"]))
    weights = {name: weight or 0.0 for name, weight in fields["weights"].items()}
    spec = ModelSpec(fields["model_name"], "ols")
    return LinearModel(spec, list(weights), fields["intercept"], list(weights.values()))


def predict_all(models: Sequence[Model], matrix: DataFrame, target: str) -> DataFrame:
    """Score a split feature matrix in one scan, returning actual and predicted per model and row."""
    output_cols = [f"_prediction_{position}" for position in range(len(models))]
    for model, output_col in zip(models, output_cols):
        matrix = model.predict(matrix, output_col)
    explode_expr = f"posexplode(CAST({array(output_cols)} AS ARRAY<DOUBLE>)) AS (position, predicted)"
    return project(
        matrix.selectExpr(ROW_ID, SPLIT, f"{quote(target)} AS actual", explode_expr),
        [ROW_ID, SPLIT, "actual", "predicted"],
        model_name=f"string({literal_at((model.spec.name for model in models), 'position')})",
        model_position="position + 1",
    )
