"""Build a feature matrix from an assembled table, keeping all fitted state for later scoring.

The steps are: encode categories, drop unlabelled rows, drop unusable and near-zero-variance
predictors, impute medians, transform the target, prune collinear predictors, scale, split.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame

from tabforge.errors import RecipeError, ValidationError
from tabforge.execution import collect_summary, run_in_parallel, materialize_counted
from tabforge.frames import (
    ROW_ID,
    SPLIT,
    column_types,
    data_columns,
    with_columns,
    numeric_columns,
    project,
)
from tabforge.functions.cells import as_number, finite
from tabforge.functions.sql import double, quote
from tabforge.operators.boxcox import BoxCox, fit_boxcox
from tabforge.operators.collinearity import prune_collinear
from tabforge.operators.encoding import Encoder, fit_encoder
from tabforge.operators.moments import compute_moments
from tabforge.operators.numeric import (
    Scale,
    find_dominant_values,
    fill_missing_values,
    compute_finite_medians,
    fit_scales,
    count_numeric_values,
    standardize,
)
from tabforge.operators.splitting import Split, fit_split
from tabforge.sources.storage import Folder


@dataclass(frozen=True)
class FeatureRules:
    """Preprocessing configuration for the predictors and the target.

    ``fit_on`` is 'all' to fit on every row before splitting, or 'train' to keep test rows from
    leaking into any fitted value.
    """

    encoding: Mapping[str, str] = field(default_factory=dict)
    drop_columns: tuple[str, ...] = ()
    nzv_threshold: float = 0.95
    boxcox_target: bool = False
    vif_threshold: float | None = None
    scale: bool = True
    fit_on: str = "all"

    def __post_init__(self) -> None:
        if self.fit_on not in ("all", "train"):
            raise RecipeError(f"fit_on must be 'all' or 'train', not {self.fit_on!r}")


@dataclass(frozen=True)
class FeatureTransform:
    """Fitted preprocessing state. ``medians`` is keyed by selected predictor, in matrix order."""

    target: str
    encoder: Encoder
    medians: Mapping[str, float]
    scales: Mapping[str, Scale]
    target_median: float | None
    boxcox: BoxCox | None
    dropped: Mapping[str, str]

    @property
    def predictors(self) -> list[str]:
        """The names of the selected predictors."""
        return list(self.medians)

    def prepare(self, df: DataFrame, count_as: str | None = None) -> DataFrame:
        """Encode, impute and scale the predictors, treating missing columns as all null.

        Other columns pass through. ``count_as`` adds a per-row count of imputed predictors.
        """
        encoded_df = self.encoder.apply(df)
        dtypes = column_types(encoded_df)
        numeric_names = numeric_columns(encoded_df)
        cast_exprs = {
            name: (
                as_number(quote(name), dtypes[name]) if name in dtypes else double(None)
            )
            for name in self.predictors
            if name not in numeric_names
        }
        imputed_df = fill_missing_values(
            with_columns(encoded_df, **cast_exprs), self.medians, count_as
        )
        return standardize(imputed_df, self.scales)

    def matrix(self, df: DataFrame) -> DataFrame:
        """Return the row id, predictors and transformed target of labelled rows, in that order."""
        label_expr = finite(quote(self.target), double(self.target_median))
        label_expr = self.boxcox.transform(label_expr) if self.boxcox else label_expr
        prepared_df = self.prepare(filter_labelled_rows(df, self.target))
        return project(
            prepared_df, [ROW_ID, *self.predictors], **{self.target: label_expr}
        )

    def original_scale(self, prediction_expr: str) -> str:
        """Return SQL that converts a prediction back to the target's original scale."""
        return self.boxcox.invert(prediction_expr) if self.boxcox else prediction_expr

    def describe(self) -> dict:
        """Return the fitted values, excluding category codes, as a JSON-serializable dict."""
        return {
            "target": self.target,
            "medians": dict(self.medians),
            "scales": {name: asdict(scale) for name, scale in self.scales.items()},
            "target_median": self.target_median,
            "boxcox": self.boxcox and asdict(self.boxcox),
            "dropped": dict(self.dropped),
        }

    def save(self, folder: Folder) -> None:
        """Save the transform for :meth:`load`."""
        self.encoder.save(folder)
        folder.write_json("transform", self.describe())

    @classmethod
    def load(cls, folder: Folder) -> "FeatureTransform":
        """Load a transform written by :meth:`save`."""
        params = folder.require_json("transform")
        params["scales"] = {
            name: Scale(**scale) for name, scale in params["scales"].items()
        }
        params["boxcox"] = params["boxcox"] and BoxCox(**params["boxcox"])
        return cls(encoder=Encoder.load(folder), **params)


@dataclass(frozen=True)
class FeatureSet:
    """A feature matrix with the fitted transform and train/test split that produced it."""

    matrix: DataFrame
    transform: FeatureTransform
    split: Split


def filter_labelled_rows(df: DataFrame, target: str) -> DataFrame:
    """Return labelled rows with the target cast to double. A non-numeric target yields no rows."""
    if target not in df.columns:
        raise ValidationError(f"the target column {target!r} is absent", "no_target")
    label_expr = (
        f"double({quote(target)})" if target in numeric_columns(df) else double(None)
    )
    return with_columns(df, **{target: label_expr}).filter(
        f"nanvl({quote(target)}, NULL) IS NOT NULL"
    )


def engineer_features(
    df: DataFrame, target: str, rules: FeatureRules, train_fraction: float, seed: int
) -> FeatureSet:
    """Fit the transform and the split. ``df`` is scanned several times, so materialize it first."""
    df = df.drop(*(name for name in rules.drop_columns if name != ROW_ID))
    labelled_df = filter_labelled_rows(df, target)
    if rules.fit_on == "train":
        split = fit_split(labelled_df, train_fraction, seed)
        train_df = split.apply(labelled_df).filter(f"{SPLIT} = 'train'").drop(SPLIT)
        transform = fit_feature_transform(train_df, target, rules)
    else:
        split, transform = run_in_parallel(
            df.sparkSession,
            lambda: fit_split(labelled_df, train_fraction, seed),
            lambda: fit_feature_transform(df, target, rules),
        )
    return FeatureSet(split.apply(transform.matrix(df)), transform, split)


def fit_feature_transform(
    df: DataFrame, target: str, rules: FeatureRules
) -> FeatureTransform:
    """Fit the transform. The encoder uses all rows; the other steps use only labelled rows."""
    encoder = fit_encoder(df, rules.encoding)
    encoded_df = encoder.apply(filter_labelled_rows(df, target))
    medians, drop_reasons = _screen_columns(encoded_df, target, rules.nzv_threshold)
    imputed_df = fill_missing_values(encoded_df, medians)
    target_median = medians.pop(target, None)

    scales, boxcox, collinear_columns = run_in_parallel(
        df.sparkSession,
        lambda: fit_scales(imputed_df, list(medians)) if rules.scale else {},
        lambda: fit_boxcox(imputed_df, target) if rules.boxcox_target else None,
        lambda: _find_collinear_columns(imputed_df, list(medians), rules.vif_threshold),
    )
    for name in collinear_columns:
        drop_reasons[name] = "collinear"
        medians.pop(name)
        scales.pop(name, None)
    return FeatureTransform(
        target, encoder, medians, scales, target_median, boxcox, drop_reasons
    )


def _screen_columns(df: DataFrame, target: str, threshold: float) -> tuple[dict, dict]:
    """Return medians for the usable columns, target included, and drop reasons for the rest."""
    numeric_names = numeric_columns(df)
    counts_df, n_counts = materialize_counted(count_numeric_values(df, numeric_names))
    keep_flags_df = find_dominant_values(counts_df, threshold).select(
        "column_name", "kept"
    )
    summary_df = compute_finite_medians(counts_df, n_counts).join(
        keep_flags_df, "column_name"
    )
    stats = {row.column_name: row for row in collect_summary(summary_df, "columns")}

    medians, drop_reasons = {}, {}
    for name in data_columns(df):
        if name in stats and (stats[name].kept or name == target):
            medians[name] = stats[name].median
        elif name in stats:
            drop_reasons[name] = "nearly constant"
        elif name != target:
            drop_reasons[name] = (
                "no finite value" if name in numeric_names else "not numeric"
            )
    return medians, drop_reasons


def _find_collinear_columns(
    df: DataFrame, predictors: Sequence[str], threshold: float | None
) -> list[str]:
    if threshold is None or len(predictors) < 2:
        return []
    vif_results = prune_collinear(compute_moments(df, predictors), threshold)
    dropped_by_step = {
        feature.drop_step: feature.name for feature in vif_results if feature.drop_step
    }
    return [dropped_by_step[step] for step in sorted(dropped_by_step)]
