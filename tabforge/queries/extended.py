"""Example of extending a recipe with a user-defined imputer and model type."""

from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.extensions import register_imputer, register_model_type
from tabforge.frames import cast_to_schema, with_columns, create_local_df
from tabforge.functions.sql import literal_at
from tabforge.models.catalog import load_model, predict_all
from tabforge.models.spec import ModelSpec
from tabforge.plans.run import Run
from tabforge.plans.runner import model_rows, recording_stops, run_recipe
from tabforge.plans.stages import feature_matrix
from tabforge.queries.domain import GENE, output_folder, read_tables
from tabforge.sources.storage import Folder, today

_SCHEMA = """model_name string, row_id bigint, split_name string, target_value double,
    prediction double, status string, is_champion boolean"""


def finite_mean(value: Column, n: Column) -> Column:
    """Return the mean of a column's finite values, weighted by the counts in ``n``."""
    is_finite = F.abs(value) < float("inf")
    return F.sum(F.when(is_finite, value * n)) / F.sum(F.when(is_finite, n))


def fit_quadratic(
    training: DataFrame, hyperparameters: Mapping[str, Any]
) -> PipelineModel:
    """Fit ridge regression on a degree-2 polynomial expansion of the features."""
    n_rows, label_stddev = training.agg(F.count("*"), F.stddev_pop("label")).first()
    # Rescale alpha: Spark ML averages the squared errors and divides the penalty by the label stddev.
    reg_param = hyperparameters.get("alpha", 1.0) * label_stddev / n_rows
    poly_expansion = PolynomialExpansion(
        degree=2, inputCol="features", outputCol="terms"
    )
    ridge = LinearRegression(
        featuresCol="terms", regParam=reg_param, standardization=False, tol=1e-12
    )
    return Pipeline(stages=[poly_expansion, ridge]).fit(training)


def run_extended_recipe(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the gene recipe with mean imputation, training both ridge and quadratic models.

    Returns the reloaded models' predictions for every row, with model status and champion flag.
    """
    register_imputer("mean", finite_mean)
    register_model_type("quadratic", fit_quadratic)
    ridge = GENE.model("ridge")
    recipe = replace(
        GENE,
        cleaning=replace(GENE.cleaning, impute_strategy="mean"),
        models=(ridge, ModelSpec("quadratic", "quadratic", ridge.hyperparameters)),
    )
    run = Run(output_folder(spark, out_dir, "extended-workspace"), recipe, today())
    with recording_stops(run):
        run_recipe(run, read_tables(spark, data_dir, ["gene_expression"]))
    if not run.manifest("evaluate"):
        return create_local_df(spark, [], _SCHEMA)

    model_results = model_rows(run)
    models = [
        load_model(Folder(spark, result["model_path"])) for result in model_results
    ]
    evaluation_exprs = {
        name: literal_at(
            (result[name] for result in model_results), "model_position - 1"
        )
        for name in ("status", "is_champion")
    }
    predictions_df = predict_all(models, feature_matrix(run), recipe.target)
    output_df = with_columns(
        predictions_df,
        target_value="actual",
        prediction="predicted",
        **evaluation_exprs
    )
    return cast_to_schema(output_df, _SCHEMA)
