"""Numeric imputation by chained equations (van Buuren and Groothuis-Oudshoorn, 2011).

A naive implementation scans the data once per column per sweep. However, a regression needs only
means and covariances, and rows with the same missingness pattern are imputed by the same linear
map. A single pass therefore collects the moments of each pattern, and all sweeps run on those.
If there are too many patterns, complete rows are aggregated once, and only the incomplete rows
are materialized and scanned for each regression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabforge.execution import collect_summary, materialize
from tabforge.frames import with_columns, project, summarize
from tabforge.functions.sql import any_of, double, quote
from tabforge.models.solvers import solve_bayesian_ridge
from tabforge.operators.batches import map_batches, sum_over_rows, to_matrix
from tabforge.operators.counts import finite_values, melt
from tabforge.operators.moments import Moments, complete_rows, compute_grouped_moments

MAX_PATTERN_NUMBERS = 2_000_000


@dataclass(frozen=True)
class Regression:
    """A linear model that predicts the column at ``position``. That column's own weight is 0."""

    position: int
    intercept: float
    weights: np.ndarray


@dataclass(frozen=True)
class ChainedImputer:
    """A fitted imputer: initial column means and every sweep's regressions, in execution order."""

    columns: tuple[str, ...]
    means: np.ndarray
    regressions: tuple[Regression, ...] = ()

    def apply(self, df: DataFrame, fill: Sequence[str] | None = None) -> DataFrame:
        """Impute non-finite values in the ``fill`` columns (all fitted columns by default)."""
        targets = [name for name in self.columns if fill is None or name in fill]
        df = with_columns(df, **{name: f"double({quote(name)})" for name in targets})

        def impute_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                *_, imputed = self.replay(to_matrix(batch, self.columns))
                arrays = dict(zip(batch.schema.names, batch.columns))
                arrays.update(
                    {name: imputed[:, self.columns.index(name)] for name in targets}
                )
                yield pa.record_batch(arrays)

        return map_batches(df, impute_batches, df.schema)

    def replay(
        self, values: np.ndarray, initial_values: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield the imputed matrix initially and after each regression. It is updated in place.

        Missing values are initialized from ``initial_values`` if given, else the column means.
        """
        missing_mask = ~np.isfinite(values)
        missing_indices = [np.flatnonzero(column) for column in missing_mask.T]
        imputed = np.where(
            missing_mask,
            self.means if initial_values is None else initial_values,
            values,
        )
        yield imputed
        for step in self.regressions:
            rows = missing_indices[step.position]
            # Unlike a matrix product, this guarantees bit-identical results for duplicate rows.
            imputed[rows, step.position] = (imputed[rows] * step.weights).sum(
                axis=1
            ) + step.intercept
            yield imputed


def fit_chained_imputer(
    df: DataFrame, columns: Sequence[str], max_sweeps: int = 10, tolerance: float = 1e-3
) -> ChainedImputer:
    """Fit Bayesian ridge regressions that impute each column from the others.

    Missing values start at the column mean. Each sweep imputes the incomplete columns from fewest
    to most missing values. Fitting converges once every row changes by less than ``tolerance``
    times the largest observed magnitude. Columns with no finite values are excluded.
    """
    df = project(df, **finite_values(columns))
    summary_df = summarize(
        melt(df, {name: quote(name) for name in columns}),
        ["column_name"],
        n_missing="count_if(value IS NULL)",
        mean="avg(value)",
        magnitude="max(abs(value))",
    ).filter("mean IS NOT NULL")
    stats = {row.column_name: row for row in collect_summary(summary_df, "columns")}
    usable_columns = tuple(name for name in columns if name in stats)
    imputer = ChainedImputer(
        usable_columns, np.array([stats[name].mean for name in usable_columns])
    )
    missing_counts = [stats[name].n_missing for name in usable_columns]
    order = [
        position
        for position in np.argsort(missing_counts, kind="stable")
        if missing_counts[position]
    ]
    if len(usable_columns) < 2 or not order:
        return imputer

    abs_tolerance = tolerance * max(row.magnitude for row in stats.values())
    pattern_moments = _PatternMoments.collect(df, imputer)
    if not pattern_moments:
        return _fit_on_incomplete_rows(df, imputer, order, max_sweeps, abs_tolerance)
    steps = []
    for position in order * max_sweeps:
        steps.append(
            _fit_regression(pattern_moments.where_observed(position), position)
        )
        pattern_moments.fill(steps[-1])
    # Sweeps over pattern moments are cheap, so run them all and check convergence in one scan.
    changes = _max_change_per_sweep(
        df, replace(imputer, regressions=tuple(steps)), len(order)
    )
    n_sweeps = 1 + np.flatnonzero(changes < abs_tolerance).min(initial=max_sweeps)
    return replace(imputer, regressions=tuple(steps[: n_sweeps * len(order)]))


def _fit_on_incomplete_rows(
    df: DataFrame,
    initial_imputer: ChainedImputer,
    order: list[int],
    max_sweeps: int,
    abs_tolerance: float,
) -> ChainedImputer:
    """Fit by scanning the incomplete rows, materializing their imputed values between sweeps."""
    columns = initial_imputer.columns
    means = initial_imputer.means
    n_columns = len(initial_imputer.columns)
    shape = (n_columns + 1, n_columns + 1)

    def compute_gram_matrix(rows: np.ndarray) -> np.ndarray:
        design_matrix = np.column_stack([np.ones(len(rows)), rows - means])
        return design_matrix.T @ design_matrix

    def compute_observed_moments(
        state_df: DataFrame, sweep: ChainedImputer, position: int
    ) -> Moments:
        def compute_partial_gram(rows: np.ndarray) -> np.ndarray:
            *_, imputed = sweep.replay(
                *np.hsplit(rows[np.isfinite(rows[:, position])], 2)
            )
            return compute_gram_matrix(imputed)

        gram = complete_gram + sum_over_rows(state_df, compute_partial_gram, shape)
        offset = gram[0, 1:] / gram[0, 0]
        covariance = gram[1:, 1:] / gram[0, 0] - np.outer(offset, offset)
        return Moments(columns, int(gram[0, 0]), means + offset, covariance)

    complete_gram = sum_over_rows(
        project(complete_rows(df, columns), columns), compute_gram_matrix, shape
    )
    value_exprs = {f"value_{i}": quote(name) for i, name in enumerate(columns)}
    fill_exprs = {f"fill_{i}": double(mean) for i, mean in enumerate(means)}
    incomplete_df = df.filter(
        any_of(f"{expr} IS NULL" for expr in value_exprs.values())
    )
    state_df, steps = (
        materialize(project(incomplete_df, **value_exprs, **fill_exprs)),
        [],
    )
    for _ in range(max_sweeps):
        sweep = initial_imputer
        for position in order:
            step = _fit_regression(
                compute_observed_moments(state_df, sweep, position), position
            )
            sweep = replace(sweep, regressions=(*sweep.regressions, step))
        steps += sweep.regressions
        updated_df = materialize(_apply_sweep(state_df, sweep))
        if updated_df.filter(f"change >= {double(abs_tolerance)}").isEmpty():
            break
        state_df = updated_df.drop("change")
    return replace(initial_imputer, regressions=tuple(steps))


def _apply_sweep(state_df: DataFrame, sweep: ChainedImputer) -> DataFrame:
    """Update the imputed values with one sweep and add each row's total absolute ``change``."""
    output_columns = [*state_df.columns, "change"]

    def update_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, previous_imputed = np.hsplit(
                to_matrix(batch, output_columns[:-1]), 2
            )
            *_, imputed = sweep.replay(values, previous_imputed)
            change = np.abs(imputed - previous_imputed).sum(
                axis=1, where=np.isnan(values)
            )
            yield pa.record_batch([*values.T, *imputed.T, change], names=output_columns)

    return map_batches(
        state_df, update_batches, with_columns(state_df, change="double(NULL)").schema
    )


class _PatternMoments:
    """Moments of the data under its current imputation, grouped by missingness pattern."""

    def __init__(self, moments_by_pattern: dict[str, Moments]) -> None:
        patterns, group_moments = zip(*sorted(moments_by_pattern.items()))
        self.columns = group_moments[0].columns
        self.missing = np.array(
            [[flag == "1" for flag in pattern] for pattern in patterns]
        )
        self.n_rows = np.array([moments.n_rows for moments in group_moments])
        self.mean = np.array([moments.mean for moments in group_moments])
        self.covariance = np.array([moments.covariance for moments in group_moments])

    @classmethod
    def collect(
        cls, df: DataFrame, initial_imputer: ChainedImputer
    ) -> "_PatternMoments | None":
        """Return the moments of the mean-imputed data, or None if there are too many patterns."""
        null_flags = ", ".join(
            f"if(isnull({quote(name)}), '1', '0')" for name in initial_imputer.columns
        )
        imputed_exprs = {
            name: f"coalesce({quote(name)}, {double(mean)})"
            for name, mean in zip(initial_imputer.columns, initial_imputer.means)
        }
        imputed_df = project(df, _pattern=f"concat({null_flags})", **imputed_exprs)
        n_columns = len(initial_imputer.columns)
        max_patterns = MAX_PATTERN_NUMBERS // n_columns**2
        if (
            2**n_columns > max_patterns
            and len(imputed_df.select("_pattern").distinct().take(max_patterns + 1))
            > max_patterns
        ):
            return None
        return cls(
            compute_grouped_moments(
                imputed_df,
                initial_imputer.columns,
                "_pattern",
                max_patterns * n_columns,
            )
        )

    def where_observed(self, position: int) -> Moments:
        """Return the pooled moments of the rows where the column at ``position`` was observed."""
        observed_mask = ~self.missing[:, position]
        n_rows = self.n_rows[observed_mask].sum()
        weights = self.n_rows[observed_mask] / n_rows
        mean = weights @ self.mean[observed_mask]
        offsets = self.mean[observed_mask] - mean
        within_cov = np.tensordot(weights, self.covariance[observed_mask], axes=1)
        return Moments(
            self.columns, n_rows, mean, within_cov + (offsets.T * weights) @ offsets
        )

    def fill(self, step: Regression) -> None:
        """Apply a regression to the moments of the patterns where its target column is missing."""
        missing_mask = self.missing[:, step.position]
        linear_map = np.eye(len(self.columns))
        linear_map[step.position] = step.weights
        self.mean[missing_mask, step.position] = (
            self.mean[missing_mask] @ step.weights + step.intercept
        )
        self.covariance[missing_mask] = (
            linear_map @ self.covariance[missing_mask] @ linear_map.T
        )


def _fit_regression(moments: Moments, position: int) -> Regression:
    target = moments.columns[position]
    predictors = [name for name in moments.columns if name != target]
    weights = np.insert(
        solve_bayesian_ridge(moments.of([*predictors, target])), position, 0.0
    )
    return Regression(
        position, moments.mean[position] - moments.mean @ weights, weights
    )


def _max_change_per_sweep(
    df: DataFrame, imputer: ChainedImputer, sweep_length: int
) -> np.ndarray:
    """Return the maximum per-row sum of absolute changes for each sweep."""

    def compute_batch_changes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            states = imputer.replay(to_matrix(batch, imputer.columns))
            snapshots = [
                state.copy() for i, state in enumerate(states) if i % sweep_length == 0
            ]
            change = (
                np.abs(np.diff(snapshots, axis=0)).sum(axis=2).max(axis=1, initial=0.0)
            )
            yield pa.record_batch({"sweep": np.arange(len(change)), "change": change})

    changes_df = map_batches(df, compute_batch_changes, "sweep bigint, change double")
    max_changes = collect_summary(
        summarize(changes_df, ["sweep"], change="max(change)"), "sweeps"
    )
    return np.array([row.change for row in sorted(max_changes)])
