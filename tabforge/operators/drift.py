"""Distribution drift detection with five exact two-sample statistics and automatic test selection.

All five are computed from one table of distinct values with their baseline and current counts.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabforge.execution import (
    collect_summary,
    run_in_parallel,
    materialize,
    materialize_counted,
)
from tabforge.frames import (
    with_columns,
    create_local_df,
    numeric_columns,
    project,
    union_by_name,
    summarize,
)
from tabforge.functions.probability import chi_square_tail
from tabforge.functions.sql import literal, quote
from tabforge.operators.counts import finite_values, value_counts
from tabforge.operators.ordering import add_running_totals
from tabforge.operators.wasserstein import compute_wasserstein_by_merge

SMALL_BASELINE = 1000
MAX_DISCRETE_VALUES = 5
MIN_DEVIATION = 0.001
MAX_COMPARISONS = 10_000
MAX_REPLICATED_VALUES = 2_000_000

# Drift condition per test: 0.05 significance for the first three, a distance threshold otherwise.
DRIFT_RULES = {
    "z": "abs(statistic) > 1.959964D",
    "chi_square": f"{chi_square_tail('statistic', 'n_categories - 1')} < 0.05D",
    "ks": "statistic > 1.3581D * sqrt(1 / n_baseline + 1 / n_current)",
    "jensen_shannon": "statistic >= 0.1D",
    "wasserstein": "statistic >= 0.1D",
}

# Significance tests flag even tiny shifts in large samples, so use distance metrics for those.
_DEFAULT_TEST_SQL = f"""CASE
    WHEN n_baseline > {SMALL_BASELINE}
        THEN if(n_categories > {MAX_DISCRETE_VALUES}, 'wasserstein', 'jensen_shannon')
    WHEN n_categories > {MAX_DISCRETE_VALUES} THEN 'ks'
    ELSE if(n_categories > 2, 'chi_square', 'z') END"""


def detect_drift(
    df: DataFrame, keys: Sequence[str], test: str | None = None, weight: str = "1L"
) -> DataFrame:
    """Test each group of (``keys``, value, is_baseline) rows for drift. Null values are ignored.

    ``test`` is a key of ``DRIFT_RULES``; by default it is chosen by sample size and cardinality.
    ``weight`` is a SQL expression for each row's frequency. The result has n_baseline, n_current,
    n_categories, test_name, statistic and drifted; the last three are null if a sample is empty.
    """
    counts_df = summarize(
        df,
        [*keys, "value"],
        baseline=f"sum(if(is_baseline AND value IS NOT NULL, {weight}, 0))",
        current=f"sum(if(NOT is_baseline AND value IS NOT NULL, {weight}, 0))",
    )
    stats_df = _compute_drift_statistics(counts_df, keys)
    tests = (
        [test] if test else [name for name in DRIFT_RULES if name in stats_df.columns]
    )
    test_expr = literal(test) if test else _DEFAULT_TEST_SQL
    with_test_df = with_columns(
        stats_df, test_name=f"if(n_baseline > 0 AND n_current > 0, {test_expr}, NULL)"
    )
    with_statistic_df = with_columns(
        with_test_df, statistic=_case_by_test_name({name: name for name in tests})
    )
    drift_df = with_columns(
        with_statistic_df,
        drifted=_case_by_test_name({name: DRIFT_RULES[name] for name in tests}),
    )
    return drift_df.drop(*DRIFT_RULES)


def dataset_drift(
    baseline_df: DataFrame, current_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Test numeric columns for drift, setting dataset_drift if at least half of them drifted."""
    value_exprs = finite_values(columns)
    samples_df = union_by_name(
        with_columns(
            value_counts(df, value_exprs),
            is_baseline=literal(is_baseline),
            comparison="0",
        )
        for df, is_baseline in ((baseline_df, True), (current_df, False))
    )
    drift_df = detect_drift(samples_df, ["comparison", "column_name"], weight="n")
    return _with_dataset_drift(drift_df, "comparison").drop("comparison")


def drift_between_runs(
    df: DataFrame, columns: Sequence[str], run_column: str, counts_if: str = "TRUE"
) -> DataFrame:
    """Compute :func:`dataset_drift` between consecutive runs in a single scan of the values.

    The first run is its own baseline_run_id. Only rows matching ``counts_if`` are compared.
    """
    runs_df = df.select(quote(run_column)).distinct()
    run_ids = sorted(
        row[0] for row in collect_summary(runs_df, "runs", MAX_COMPARISONS)
    )
    comparison_rows = []
    for run_id, baseline_id in zip(run_ids, run_ids[:1] + run_ids):
        comparison_rows += [
            (baseline_id, run_id, baseline_id, True),
            (run_id, run_id, baseline_id, False),
        ]
    schema = f"""origin string, {quote(run_column)} string, baseline_run_id string,
        is_baseline boolean"""

    value_exprs = {
        name: f"if({counts_if}, {sql}, NULL)"
        for name, sql in finite_values(columns).items()
    }
    counts_df = value_counts(df, value_exprs, [run_column]).withColumnRenamed(
        run_column, "origin"
    )
    samples_df = counts_df.join(
        F.broadcast(create_local_df(df.sparkSession, comparison_rows, schema)), "origin"
    )
    drift_df = detect_drift(
        samples_df, [run_column, "baseline_run_id", "column_name"], weight="n"
    )
    return _with_dataset_drift(drift_df, run_column)


def distances_from_baseline(
    baseline_df: DataFrame, current_df: DataFrame, group_column: str
) -> DataFrame:
    """Run the Wasserstein test on each group of current value counts against a shared baseline.

    The baseline counts are replicated for each group as long as the result stays small.
    """
    spark = current_df.sparkSession

    def materialize_current() -> tuple[DataFrame, list[Row]]:
        counts_df = materialize(current_df)
        comparisons_df = counts_df.select(quote(group_column), "column_name").distinct()
        return counts_df, comparisons_df.take(MAX_COMPARISONS + 1)

    (baseline_df, n_values), (current_df, comparisons) = run_in_parallel(
        spark, partial(materialize_counted, baseline_df), materialize_current
    )
    n_replicated = n_values * len({row[0] for row in comparisons})
    if len(comparisons) > MAX_COMPARISONS or n_replicated > MAX_REPLICATED_VALUES:
        distances_df = compute_wasserstein_by_merge(
            baseline_df, current_df, group_column
        )
        scaled_df = with_columns(
            distances_df, statistic=_scaled_distance("distance", "deviation")
        )
        return with_columns(scaled_df, drifted=DRIFT_RULES["wasserstein"])

    comparisons = create_local_df(
        spark,
        comparisons,
        current_df.select(quote(group_column), "column_name").schema.toDDL(),
    )
    replicated_df = with_columns(
        baseline_df.join(F.broadcast(comparisons), "column_name"), is_baseline="TRUE"
    )
    samples_df = union_by_name(
        [replicated_df, with_columns(current_df, is_baseline="FALSE")]
    )
    return detect_drift(
        samples_df, [group_column, "column_name"], "wasserstein", weight="n"
    )


def _scaled_distance(distance: str, stddev: str) -> str:
    return f"{distance} / greatest({stddev}, {literal(MIN_DEVIATION)})"


def _compute_drift_statistics(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute every statistic the value type supports. Spark prunes those that are not selected."""
    is_numeric = "value" in numeric_columns(counts_df)
    weight_columns = ["baseline", "current"]
    if is_numeric:
        counts_df = with_columns(counts_df, mass="coalesce(baseline * value, 0)")
        weight_columns.append("mass")
    proportions_df = with_columns(
        add_running_totals(counts_df, keys, "value", weight_columns),
        p="try_divide(baseline, baseline_total)",
        q="try_divide(current, current_total)",
        gap_below="""try_divide(baseline_through - baseline, baseline_total)
            - try_divide(current_through - current, current_total)""",
    )
    divergence = (
        "if(p > 0, p * ln(2 * p / (p + q)), 0) + if(q > 0, q * ln(2 * q / (p + q)), 0)"
    )
    chi_square_term = (
        "CASE WHEN p > 0 THEN (q - p) * (q - p) / p WHEN q > 0 THEN double('inf') END"
    )
    pooled_proportion = (
        "try_divide(min_by(baseline + current, value), sum(baseline + current))"
    )
    inverse_size_sum = "(try_divide(1, sum(baseline)) + try_divide(1, sum(current)))"
    standard_error = (
        f"sqrt({pooled_proportion} * (1 - {pooled_proportion}) * {inverse_size_sum})"
    )
    agg_exprs = {
        "n_baseline": "sum(baseline)",
        "n_current": "sum(current)",
        "n_categories": "count(value)",
        "tested_value": "min(value)",
        "z": f"coalesce(try_divide(min_by(p - q, value), {standard_error}), 0)",
        "chi_square": f"sum(current) * sum({chi_square_term})",
        "jensen_shannon": f"sqrt(greatest(sum({divergence}) / 2, 0))",
    }
    if is_numeric:
        distance = "coalesce(sum(abs(gap_below) * (value - previous)), 0)"
        stddev = "sqrt(sum(p * pow(value - try_divide(mass_total, baseline_total), 2)))"
        agg_exprs["ks"] = "max(abs(gap_below))"
        agg_exprs["distance"] = (
            f"if(sum(baseline) > 0 AND sum(current) > 0, {distance}, NULL)"
        )
        agg_exprs["wasserstein"] = _scaled_distance(distance, stddev)
    return summarize(proportions_df, keys, **agg_exprs)


def _case_by_test_name(exprs_by_test: dict[str, str]) -> str:
    branches = " ".join(
        f"WHEN {literal(name)} THEN {sql}" for name, sql in exprs_by_test.items()
    )
    return f"CASE test_name {branches} END"


def _with_dataset_drift(drift_df: DataFrame, comparison_column: str) -> DataFrame:
    """Add the dataset_drift flag. Each window partition holds only one row per tested column."""
    drift_expr = (
        f"avg(int(drifted)) OVER (PARTITION BY {quote(comparison_column)}) >= 0.5D"
    )
    output_columns = [
        name for name in drift_df.columns if name not in ("tested_value", "distance")
    ]
    return project(drift_df, output_columns, dataset_drift=drift_expr)
