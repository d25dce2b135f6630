"""Per-column transforms for numeric features: near-constant filtering, imputation and scaling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabforge.execution import collect_summary
from tabforge.frames import with_columns, summarize
from tabforge.functions.cells import finite, is_finite
from tabforge.functions.sql import double, quote, sum_of
from tabforge.operators.counts import finite_values, melt, value_counts
from tabforge.operators.ordering import quantiles


@dataclass(frozen=True)
class Scale:
    """A column's mean and population standard deviation."""

    mean: float
    deviation: float

    def z_score(self, expr: str) -> str:
        """Return SQL for the z-score: null for a non-finite value, else 0 in a constant column."""
        centered = f"({expr} - {double(self.mean)})"
        scaled = f"{centered} / {double(self.deviation)}" if self.deviation else "0D"
        return f"if({is_finite(expr)}, {scaled}, NULL)"


def count_numeric_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return value counts for numeric columns, treating NaN as null and keeping infinities."""
    return value_counts(
        df, {name: f"nanvl(double({quote(name)}), NULL)" for name in columns}, by
    )


def find_dominant_values(
    counts_df: DataFrame, threshold: float, by: Sequence[str] = ()
) -> DataFrame:
    """Find each column's mode, setting ``kept`` if its share of values is below ``threshold``."""
    non_null_filter = "FILTER (WHERE value IS NOT NULL)"
    modes_df = summarize(
        counts_df,
        [*by, "column_name"],
        n_values=f"coalesce(sum(n) {non_null_filter}, 0)",
        top_value=f"min_by(value, struct(-n, value)) {non_null_filter}",
        top_count=f"coalesce(max(n) {non_null_filter}, 0)",
    )
    shares_df = with_columns(
        modes_df, top_share="coalesce(try_divide(top_count, n_values), 0)"
    )
    return with_columns(shares_df, kept=f"top_share < {double(threshold)}")


def compute_finite_medians(
    counts_df: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Compute the exact median of each column's finite values.

    If ``counts_df`` is already materialized, pass its row count as ``max_rows``.
    """
    finite_df = counts_df.filter(is_finite("value"))
    return quantiles(finite_df, ["column_name"], {"median": 0.5}, max_rows=max_rows)


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the median of each column's finite values, omitting columns that have none."""
    medians_df = compute_finite_medians(count_numeric_values(df, columns))
    medians = dict(collect_summary(medians_df, "columns"))
    return {name: medians[name] for name in columns if name in medians}


def fill_missing_values(
    df: DataFrame, fill_values: Mapping[str, float], count_as: str | None = None
) -> DataFrame:
    """Impute null, NaN and infinite values, optionally counting them per row in ``count_as``."""
    exprs = {
        name: finite(f"double({quote(name)})", double(value))
        for name, value in fill_values.items()
    }
    if count_as:
        exprs[count_as] = sum_of(
            f"int(NOT {is_finite(quote(name))})" for name in fill_values
        )
    return with_columns(df, **exprs)


def fit_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Compute the mean and standard deviation of each column's finite values in one scan."""
    if not columns:
        return {}
    stats_df = summarize(
        melt(df, finite_values(columns)),
        ["column_name"],
        mean="coalesce(avg(value), 0)",
        deviation="if(min(value) < max(value), stddev_pop(value), 0)",
    )
    scales = {
        name: Scale(*stats) for name, *stats in collect_summary(stats_df, "columns")
    }
    return {name: scales.get(name, Scale(0.0, 0.0)) for name in columns}


def standardize(df: DataFrame, scales: Mapping[str, Scale]) -> DataFrame:
    """Replace each column in ``scales`` with its z-scores."""
    return with_columns(
        df, **{name: scale.z_score(quote(name)) for name, scale in scales.items()}
    )
