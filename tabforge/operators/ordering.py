"""Exact running totals and quantiles for groups of any size.

A window function, like Spark's exact ``percentile``, processes a whole group in one task. This
module only does that once a count confirms that every group is small. Otherwise it range-partitions
the data into slices, sums each independently, and offsets it by the totals of preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tabforge.execution import materialize, materialize_counted, choose_num_partitions
from tabforge.frames import with_columns, project, summarize
from tabforge.functions.sql import any_of, double, quote
from tabforge.operators.lookup import Lookup

ROWS_PER_SLICE = 500_000
_MIN_ROWS_PER_TASK = 15_000


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    weights: Sequence[str],
    max_rows: int | None = None,
    slice_filter: str = "TRUE",
) -> DataFrame:
    """Add running totals of ``weights``, grouped by ``keys`` and ordered by ``order``.

    Adds ``<weight>_through`` (the sum up to and including the row), ``<weight>_total`` (the group
    total) and ``previous`` (the preceding row's ``order``). The input should hold value counts,
    because equal values within a group land in the same slice.

    ``df`` is materialized here unless the caller has already done so and passes ``max_rows``, an
    upper bound on its row count. ``slice_filter`` is a SQL predicate on a slice's aggregated
    weights and totals; slices that fail it may be pruned.
    """
    if max_rows is None:
        df, max_rows = materialize_counted(df)
    n_partitions = choose_num_partitions(
        df.sparkSession, max_rows, _MIN_ROWS_PER_TASK, ROWS_PER_SLICE
    )
    if max_rows <= ROWS_PER_SLICE or _has_small_groups(df, keys):
        partitioned_df = df.repartition(n_partitions, *map(quote, keys))
        return with_columns(
            partitioned_df, **_window_sums(keys, order, weights, previous=order)
        )

    range_partitioned_df = df.repartitionByRange(
        n_partitions, *map(quote, [*keys, order])
    )
    # Range boundaries are sampled, so materialize to give both downstream plans the same slices.
    sliced_df = materialize(
        with_columns(range_partitioned_df, slice_no="spark_partition_id()")
    )
    slice_id = f"struct(slice_no, {', '.join(map(quote, keys))})"

    sum_exprs = {weight: f"sum({quote(weight)})" for weight in weights}
    totals_df = summarize(
        sliced_df, ["slice_no", *keys], last_value=f"max({quote(order)})", **sum_exprs
    )
    totals_df = with_columns(
        totals_df, **_window_sums(keys, "slice_no", weights, previous="last_value")
    )
    slice_lookup = Lookup.of(
        project(totals_df.filter(slice_filter), slice_id=slice_id, slice="struct(*)")
    )
    joined_df = slice_lookup.attach(
        with_columns(sliced_df, slice_id=slice_id), ["slice_id"], spread_by=[order]
    )

    joined_df = joined_df.filter("slice IS NOT NULL").repartition(
        2 * n_partitions, "slice_no", *map(quote, keys)
    )
    local_sums_df = with_columns(
        joined_df, **_window_sums(["slice_no", *keys], order, weights, previous=order)
    )
    global_exprs = {"previous": "coalesce(previous, slice.previous)"}
    for weight in weights:
        running_col = quote(f"{weight}_through")
        total_col = quote(f"{weight}_total")
        global_exprs[f"{weight}_through"] = (
            f"{running_col} + (slice.{running_col} - slice.{quote(weight)})"
        )
        global_exprs[f"{weight}_total"] = f"slice.{total_col}"
    return with_columns(local_sums_df, **global_exprs).drop(
        "slice", "slice_id", "slice_no"
    )


def quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    value: str = "value",
    max_rows: int | None = None,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles from value counts, one column per quantile.

    Null values are ignored, and all-null groups are omitted. For large groups, only the slices
    containing a requested rank are sorted. See :func:`add_running_totals` for ``max_rows``.
    """
    values_df = project(
        counts_df.filter(f"{quote(value)} IS NOT NULL"),
        [*keys, "n"],
        value=quote(value),
    )
    rank_filters = []
    bound_exprs = {}
    quantile_exprs = {}
    for name, probability in probabilities.items():
        rank = f"((n_total - 1) * {double(probability)})"
        lower = f"{name}_below"
        upper = f"{name}_above"
        fraction = f"({rank} - floor({rank}))"
        rank_filters.append(
            f"n_through > floor({rank}) AND n_through - n <= ceil({rank})"
        )
        bound_exprs[lower] = f"min(value) FILTER (WHERE n_through > floor({rank}))"
        bound_exprs[upper] = f"min(value) FILTER (WHERE n_through > ceil({rank}))"
        interpolated = f"nanvl({lower} * (1 - {fraction}) + {upper} * {fraction}, NULL)"
        quantile_exprs[name] = f"if({lower} = {upper}, {lower}, {interpolated})"
    ranked_df = add_running_totals(
        values_df, keys, "value", ["n"], max_rows, any_of(rank_filters)
    )
    bounds_df = summarize(ranked_df, keys, n_total="max(n_total)", **bound_exprs)
    return project(bounds_df, keys, **quantile_exprs)


def _has_small_groups(df: DataFrame, keys: Sequence[str]) -> bool:
    return (
        summarize(df, keys, size="count(*)")
        .filter(f"size > {ROWS_PER_SLICE}")
        .isEmpty()
    )


def _window_sums(
    keys: Sequence[str], order: str, weights: Sequence[str], previous: str
) -> dict[str, str]:
    window = f"PARTITION BY {', '.join(map(quote, keys))} ORDER BY {quote(order)}"
    exprs = {"previous": f"lag({quote(previous)}) OVER ({window})"}
    for weight in weights:
        sum_prefix = (
            f"sum({quote(weight)}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND"
        )
        exprs[f"{weight}_through"] = f"{sum_prefix} CURRENT ROW)"
        exprs[f"{weight}_total"] = f"{sum_prefix} UNBOUNDED FOLLOWING)"
    return exprs
