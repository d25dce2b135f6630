"""Custom model types: wraps any Spark ML model in the common save, load and predict interface."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.extensions import custom_model_types
from tabforge.functions.sql import quote
from tabforge.models.spec import ModelSpec
from tabforge.models.trees import feature_vector
from tabforge.sources.storage import Folder


@dataclass(frozen=True)
class AddedModel:
    """A fitted custom pipeline that predicts from a vector of ``features``."""

    spec: ModelSpec
    features: Sequence[str]
    pipeline: PipelineModel
    not_honoured: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, spec: ModelSpec, df: DataFrame, features: Sequence[str], target: str
    ) -> "AddedModel":
        """Fit with the function registered for the spec's type. Training values must be finite."""
        label = F.expr(f"double({quote(target)}) AS label")
        train_df = df.select(feature_vector(features).alias("features"), label)
        model = custom_model_types[spec.type](train_df, spec.hyperparameters)
        return cls(spec, tuple(features), PipelineModel([model]))

    @classmethod
    def load(
        cls, spec: ModelSpec, features: Sequence[str], folder: Folder
    ) -> "AddedModel":
        """Load a model written by :meth:`save`."""
        return cls(spec, features, PipelineModel.load((folder / "pipeline").path))

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add a prediction column. Inputs are nested to avoid collisions with pipeline columns."""
        packed_df = df.select(
            F.struct("*").alias("_row"), feature_vector(self.features)
        )
        scored_df = self.pipeline.transform(packed_df.toDF("_row", "features"))
        return scored_df.select(
            "_row.*", F.col("prediction").cast("double").alias(output)
        )

    def save(self, folder: Folder) -> None:
        """Save the pipeline, then the model type, hyperparameters and feature list."""
        self.pipeline.write().overwrite().save((folder / "pipeline").path)
        folder.write_json(
            "model", {"spec": asdict(self.spec), "features": list(self.features)}
        )
