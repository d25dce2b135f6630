"""Single-pass computation of means and covariances.

These are sufficient statistics for linear models, PCA and collinearity checks, so each needs only
one aggregation over the data, followed by linear algebra on a columns-by-columns matrix.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tabforge.execution import MAX_SUMMARY_ROWS, collect_summary
from tabforge.frames import project, summarize
from tabforge.functions.sql import all_of, array, quote
from tabforge.operators.batches import sum_over_rows

# Correlation matrix eigenvalues below this fraction of the largest are treated as rounding error.
RANK_TOLERANCE = 1e-13
# Above this column count, NumPy matrix products are worth the cost of transferring rows to Python.
MAX_SQL_COLUMNS = 20


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariance of a set of columns."""

    columns: tuple[str, ...]
    n_rows: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations; exactly 0 for a constant column."""
        return np.sqrt(np.maximum(np.diag(self.covariance), 0.0))

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlation matrix; entries involving a constant column are 0."""
        return scale_to_unit_diagonal(self.covariance)

    def of(self, columns: Sequence[str]) -> "Moments":
        """Return the moments for a subset of the columns, in the given order."""
        indices = [self.columns.index(name) for name in columns]
        return Moments(
            tuple(columns),
            self.n_rows,
            self.mean[indices],
            self.covariance[np.ix_(indices, indices)],
        )


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows where all of ``columns`` are finite."""
    return df.filter(all_of(f"abs({quote(name)}) < double('inf')" for name in columns))


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute the moments of finite-valued columns, or return None if ``df`` is empty."""
    if len(columns) > MAX_SQL_COLUMNS:
        return _moments_by_matrix_products(df, columns)
    return compute_grouped_moments(df, columns, group="0").get(0)


def compute_grouped_moments(
    df: DataFrame, columns: Sequence[str], group: str, limit: int = MAX_SUMMARY_ROWS
) -> dict[object, Moments]:
    """Compute the moments of finite-valued columns, grouped by the SQL expression ``group``.

    Each matrix row is its own aggregation group. This keeps the generated code linear in the
    number of columns and distributes the final merge across as many reducers.
    """
    value_exprs = {f"x{i}": f"double({quote(name)})" for i, name in enumerate(columns)}
    values_df = project(df, group_key=group, **value_exprs)
    exploded_df = values_df.selectExpr(
        "*", f"posexplode({array(value_exprs)}) AS (position, value)"
    )
    matrix_rows_df = summarize(
        exploded_df,
        ["group_key", "position"],
        n_rows="count(*)",
        varies="min(value) < max(value)",
        mean="if(min(value) < max(value), avg(value), min(value))",
        covariance=array(f"covar_pop(value, {name})" for name in value_exprs),
    )
    rows_by_group = defaultdict(list)
    for row in collect_summary(matrix_rows_df, "covariance rows", limit):
        rows_by_group[row.group_key].append(row)
    return {
        key: _moments_from_rows(columns, rows) for key, rows in rows_by_group.items()
    }


def scale_to_unit_diagonal(matrix: np.ndarray) -> np.ndarray:
    """Scale a covariance or Gram matrix to a unit diagonal; zero rows stay zero."""
    norms = np.sqrt(np.maximum(np.diag(matrix), 0.0))
    scale = np.divide(1.0, norms, out=np.zeros_like(norms), where=norms > 0)
    return matrix * scale[:, None] * scale[None, :]


def eigendecompose(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a unit-diagonal matrix's non-zero eigenvalues, their vectors and its null space."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    is_nonzero = eigenvalues > RANK_TOLERANCE * eigenvalues.max(initial=0.0)
    return (
        eigenvalues[is_nonzero],
        eigenvectors[:, is_nonzero],
        eigenvectors[:, ~is_nonzero],
    )


def _moments_by_matrix_products(
    df: DataFrame, columns: Sequence[str]
) -> Moments | None:
    """Compute moments in NumPy, shifting by the first row to keep precision with large means."""
    values_df = project(df, **{name: f"double({quote(name)})" for name in columns})
    first_row = values_df.first()
    if first_row is None:
        return None
    origin = np.array(first_row)

    def compute_gram_matrix(batch: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(batch)), batch - origin])
        return augmented.T @ augmented

    gram = sum_over_rows(
        values_df, compute_gram_matrix, (len(columns) + 1, len(columns) + 1)
    )
    n_rows = int(gram[0, 0])
    offset = gram[0, 1:] / n_rows
    covariance = gram[1:, 1:] / n_rows - np.outer(offset, offset)
    return Moments(tuple(columns), n_rows, origin + offset, covariance)


def _moments_from_rows(columns: Sequence[str], rows: list) -> Moments:
    rows = sorted(rows, key=lambda row: row.position)
    # Merging partial aggregates can leave a tiny non-zero variance in a constant column.
    is_nonconstant = np.array([row.varies for row in rows])
    covariance = np.array([row.covariance for row in rows]) * np.outer(
        is_nonconstant, is_nonconstant
    )
    mean = np.array([row.mean for row in rows])
    return Moments(
        tuple(columns), rows[0].n_rows, mean, (covariance + covariance.T) / 2
    )
