"""Exact Wasserstein-1 distances between many groups and one baseline, without replicating it.

The distance is the integral of |Q(u) - x(u)| over cumulative probabilities u from 0 to 1, where Q
and x are the baseline and group quantile functions. Each group value x spans one probability
interval, in which Q crosses it at most once. Each value therefore needs only the baseline CDF at x
and the integral of Q up to the interval's endpoints. These are computed with two sorted merges
against the baseline, first by value and then by cumulative probability.
"""

from pyspark.sql import DataFrame

from tabforge.execution import materialize
from tabforge.frames import with_columns, project, union_by_name, summarize
from tabforge.functions.sql import quote
from tabforge.operators.ordering import add_running_totals

_COLUMN = "column_name"


def compute_wasserstein_by_merge(
    baseline: DataFrame, current: DataFrame, group_column: str
) -> DataFrame:
    """Compute n_baseline, n_current, distance and baseline standard deviation from value counts.

    Returns one row per group and column in ``current``. Null values are ignored.
    """
    keys = [group_column, _COLUMN]
    intervals = project(
        add_running_totals(current.filter("value IS NOT NULL"), keys, "value", ["n"]),
        [*keys, "value"],
        start="(n_through - n) / n_total",
        end="n_through / n_total",
        n="0L",
        mass="0D",
    )
    weighted_baseline = with_columns(
        baseline.filter("value IS NOT NULL"), mass="n * value"
    )
    totals_by_value = add_running_totals(
        union_by_name([intervals, weighted_baseline]), [_COLUMN], "value", ["n", "mass"]
    )
    totals_by_value = materialize(
        with_columns(
            totals_by_value.filter("n_total > 0"), reached="n_through / n_total"
        )
    )
    baseline_cdf = totals_by_value.filter("n > 0")

    # Express Q as a sum of steps: +value at the start of each probability interval, -value at its end.
    steps = baseline_cdf.selectExpr(
        _COLUMN,
        "stack(2, (n_through - n) / n_total, value, reached, -value) AS (share, step)",
    )
    crossing_expr = "least(greatest(reached, start), end)"
    interval_term_expr = f"""value * (2 * {crossing_expr} - start - end)
        - if(reached > start AND reached < end, 2 * mass_through / n_total, 0)"""
    endpoints = totals_by_value.filter("n = 0").selectExpr(
        *map(quote, keys),
        "0D AS step",
        f"""stack(2, start, if(reached > start, 1, -1), {interval_term_expr},
            end, if(reached < end, 1, -1), 0D) AS (share, sign, own_part)""",
    )
    events = with_columns(union_by_name([steps, endpoints]), moment="step * share")
    totals_by_probability = add_running_totals(
        events, [_COLUMN], "share", ["step", "moment"]
    )
    distances = summarize(
        totals_by_probability.filter("sign IS NOT NULL"),
        keys,
        distance="greatest(sum(own_part + sign * (share * step_through - moment_through)), 0)",
    )

    stddev_expr = "sqrt(sum(n * pow(value - mass_total / n_total, 2)) / sum(n))"
    baseline_stats = summarize(
        baseline_cdf, [_COLUMN], n_baseline="sum(n)", deviation=stddev_expr
    )
    current_counts = summarize(current, keys, n_current="sum(if(value IS NULL, 0, n))")
    result = current_counts.join(baseline_stats, _COLUMN, "left").join(
        distances, keys, "left"
    )
    return result.fillna(0, ["n_baseline"])
