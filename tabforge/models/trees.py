"""Random forests and gradient-boosted trees, trained with Spark MLlib."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.execution import materialize
from tabforge.frames import ROW_ID, with_columns
from tabforge.functions.sql import array, double, quote
from tabforge.models.spec import ModelSpec
from tabforge.sources.storage import Folder

# MLlib grows trees level by level and the cost doubles each time, so depth is always capped.
DEFAULT_DEPTH = 10
MAX_DEPTH = 30
DEFAULT_BINS = 32
FIRST_PARTITION_ROWS = 400
MAX_NUMBERS_PER_TASK = 8_000_000

_MODEL_CLASSES = {
    "random_forest": RandomForestRegressionModel,
    "gbm": GBTRegressionModel,
}


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble fitted to the target minus ``offset``.

    ``not_honoured`` explains each parameter that MLlib does not support or handles differently.
    """

    spec: ModelSpec
    features: Sequence[str]
    offset: float
    not_honoured: Mapping[str, str]
    ensemble: RandomForestRegressionModel | GBTRegressionModel

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add a prediction column."""
        vectors_df = df.withColumn("_features", feature_vector(self.features))
        scored_df = self.ensemble.transform(vectors_df)
        predictions_df = with_columns(
            scored_df, **{output: f"_output + {double(self.offset)}"}
        )
        return predictions_df.drop("_features", "_output")

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the squared-error reduction across all splits."""
        return dict(
            zip(self.features, self.ensemble.featureImportances.toArray().tolist())
        )

    def save(self, folder: Folder) -> None:
        """Save the ensemble, then the model type, hyperparameters and feature list."""
        self.ensemble.write().overwrite().save((folder / "ensemble").path)
        metadata = {
            "spec": asdict(self.spec),
            "features": list(self.features),
            "offset": self.offset,
            "not_honoured": dict(self.not_honoured),
        }
        folder.write_json("model", metadata)


@dataclass(frozen=True)
class TreeTrainingSet:
    """Feature vectors and centred labels, partitioned and sorted by row id.

    MLlib samples rows by position. A deterministic layout keeps training reproducible regardless
    of input partitioning or task retries.
    """

    vectors: DataFrame
    features: Sequence[str]
    offset: float

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        n_rows: int,
        target_mean: float,
    ) -> "TreeTrainingSet":
        """Repartition, sort and materialize the training rows. All values must be finite."""
        # Each task shuffles large histograms per tree level regardless of its row count, so the
        # partition count grows slowly until the per-task memory limit requires more.
        n_partitions = max(
            round(math.cbrt(n_rows / FIRST_PARTITION_ROWS)),
            math.ceil(n_rows * (len(features) + 1) / MAX_NUMBERS_PER_TASK),
        )
        sorted_df = df.repartition(n_partitions, ROW_ID).sortWithinPartitions(ROW_ID)
        label = F.expr(f"{quote(target)} - {double(target_mean)} AS _label")
        vectors_df = sorted_df.select(
            feature_vector(features).alias("_features"), label
        )
        return cls(materialize(vectors_df), tuple(features), target_mean)


def fit_trees(spec: ModelSpec, training_set: TreeTrainingSet, seed: int) -> TreeModel:
    """Fit a 'random_forest' or a 'gbm'. The spec's ``random_state`` overrides ``seed``."""
    params = {
        name: value for name, value in spec.hyperparameters.items() if name != "n_jobs"
    }
    depth = params.pop("max_depth", None) or -1
    notes = {}
    if not 0 < depth <= MAX_DEPTH:
        depth = MAX_DEPTH if depth > 0 else DEFAULT_DEPTH
        notes["max_depth"] = f"capped at {depth}"
    if "max_bin" not in params:
        notes["max_bin"] = (
            f"splits are chosen among {DEFAULT_BINS} quantiles of each feature"
        )
    common_params = {
        "featuresCol": "_features",
        "labelCol": "_label",
        "predictionCol": "_output",
        "maxDepth": depth,
        "maxBins": params.pop("max_bin", DEFAULT_BINS),
        "seed": params.pop("random_state", seed),
    }
    estimator = (
        _build_random_forest(params)
        if spec.type == "random_forest"
        else _build_gbt(params, notes)
    )
    ensemble = estimator.setParams(**common_params).fit(training_set.vectors)
    notes |= {name: "not supported" for name, value in params.items() if value}
    return TreeModel(spec, training_set.features, training_set.offset, notes, ensemble)


def load_ensemble(
    spec: ModelSpec, folder: Folder
) -> RandomForestRegressionModel | GBTRegressionModel:
    """Load an ensemble written by :meth:`TreeModel.save`."""
    return _MODEL_CLASSES[spec.type].load((folder / "ensemble").path)


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the features into an ML vector, using a constant zero if there are none."""
    return array_to_vector(
        F.expr(array([f"double({quote(name)})" for name in features] or ["0D"]))
    )


def _build_random_forest(params: dict) -> RandomForestRegressor:
    """Build a random forest estimator, popping the supported keys from ``params``."""
    return RandomForestRegressor(
        numTrees=params.pop("n_estimators", 100),
        featureSubsetStrategy=str(params.pop("max_features", None) or "all"),
        minInstancesPerNode=params.pop("min_samples_leaf", 1),
        bootstrap=params.pop("bootstrap", True),
        cacheNodeIds=True,
    )


def _build_gbt(params: dict, notes: dict[str, str]) -> GBTRegressor:
    """Build a GBT estimator, popping supported ``params`` and adding MLlib caveats to ``notes``."""
    feature_fraction = float(params.pop("colsample_bytree", 1.0))
    row_fraction = params.pop("subsample", 1.0)
    n_leaves = params.pop("num_leaves", None)
    notes["learning_rate"] = "the first tree has full weight; all later ones are shrunk"
    if feature_fraction < 1:
        notes["colsample_bytree"] = (
            "features are drawn for each split, not for each tree"
        )
    if n_leaves:
        notes["num_leaves"] = (
            f"met by giving every leaf at least 1/{n_leaves} of the tree's rows"
        )
    return GBTRegressor(
        maxIter=params.pop("n_estimators", 100),
        # MLlib fits each tree to the gradient of the squared error, which is twice the residual.
        stepSize=params.pop("learning_rate", 0.1) / 2,
        subsamplingRate=row_fraction,
        featureSubsetStrategy=str(feature_fraction),
        minInstancesPerNode=params.pop("min_child_samples", 20),
        minWeightFractionPerNode=(
            row_fraction * min(1 / n_leaves, 0.4) if n_leaves else 0.0
        ),
    )
