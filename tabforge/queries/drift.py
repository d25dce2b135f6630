"""Drift detection across releases, gene batches, feature runs and daily scoring requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabforge.execution import materialize
from tabforge.frames import (
    SOURCE,
    SPLIT,
    with_columns,
    extreme_value,
    create_local_df,
    project,
    union_by_name,
    summarize,
)
from tabforge.functions.cells import finite_number, utc_day, null_if_in
from tabforge.functions.sql import is_in, literal
from tabforge.operators.counts import finite_values, melt, value_counts
from tabforge.operators.drift import (
    detect_drift,
    distances_from_baseline,
    drift_between_runs,
)
from tabforge.operators.scoring import feature_columns, parse_requests
from tabforge.queries import domain
from tabforge.queries.domain import REQUEST_FIELDS, SENTINELS, VALUE_COLUMNS, read_table
from tabforge.sources.zones import replace_partitions

BASELINE_RELEASE = "2024/"
CURRENT_RELEASE = "2025/"

_SAMPLE_SIZE_COLUMNS = ("n_baseline", "n_current")
_RESULT_COLUMNS = ("statistic", "drifted")
_HAS_BOTH_SAMPLES = "n_baseline > 0 AND n_current > 0"


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic between releases for each quality measure."""
    scores_df = project(
        _select_releases(read_table(spark, data_dir, "care_measures")),
        ["file_name", "is_baseline"],
        measure_id=null_if_in("measure_id", SENTINELS),
        value=finite_number("score"),
    )
    group_keys = ["file_name", "measure_id"]
    drift_df = detect_drift(
        scores_df.filter("measure_id IS NOT NULL"), group_keys, "ks"
    )
    return drift_df.filter(_HAS_BOTH_SAMPLES).select(
        *group_keys, *_SAMPLE_SIZE_COLUMNS, *_RESULT_COLUMNS
    )


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square goodness-of-fit tests on hospital categories against the baseline release."""
    columns = ["state", "hospital_type", "hospital_ownership", "overall_rating"]
    drift_df = _compute_directory_drift(spark, data_dir, columns, "chi_square")
    return drift_df.select(
        "column_name", *_SAMPLE_SIZE_COLUMNS, "n_categories", *_RESULT_COLUMNS
    )


def drift_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a pooled two-proportion z-test between releases on each yes/no hospital column."""
    columns = ["emergency_services", "meets_ehr_criteria", "birthing_friendly"]
    drift_df = _compute_directory_drift(spark, data_dir, columns, "z")
    return drift_df.select(
        "column_name", *_SAMPLE_SIZE_COLUMNS, "tested_value", *_RESULT_COLUMNS
    )


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon distance between releases for each question's star ratings."""
    ratings_df = project(
        _select_releases(read_table(spark, data_dir, "survey_answers"), "survey.csv"),
        ["is_baseline"],
        question=null_if_in("question", SENTINELS),
        value=null_if_in("star_rating", SENTINELS),
    )
    drift_df = detect_drift(ratings_df.dropna(), ["question"], "jensen_shannon")
    return drift_df.filter(_HAS_BOTH_SAMPLES).select(
        "question", *_SAMPLE_SIZE_COLUMNS, *_RESULT_COLUMNS
    )


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gene batch's Wasserstein distance from the first batch, per numeric column."""
    genes_df = read_table(spark, data_dir, "gene_expression")
    first_batch = literal(extreme_value(genes_df, SOURCE, smallest=True))
    value_exprs = finite_values(domain.GENE_NUMERIC_COLUMNS)
    baseline_counts_df = value_counts(
        genes_df.filter(f"{SOURCE} = {first_batch}"), value_exprs
    )
    batch_counts_df = value_counts(
        genes_df.filter(f"{SOURCE} != {first_batch}"), value_exprs, [SOURCE]
    )
    drift_df = distances_from_baseline(baseline_counts_df, batch_counts_df, SOURCE)
    return drift_df.select(
        SOURCE, "column_name", *_SAMPLE_SIZE_COLUMNS, "distance", *_RESULT_COLUMNS
    )


def request_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature drift in valid scoring requests against the latest training data."""
    parsed_df = parse_requests(
        read_table(spark, data_dir, "score_requests"), REQUEST_FIELDS
    )
    inputs_df = project(
        parsed_df, ["request_id", "features"], request_day=utc_day("received_at")
    )
    daily_counts_df = value_counts(
        inputs_df.distinct(), feature_columns(REQUEST_FIELDS), ["request_day"]
    )
    train_df = domain.read_latest_run(spark, data_dir, "train")
    baseline_counts_df = value_counts(train_df, finite_values(REQUEST_FIELDS))
    drift_df = distances_from_baseline(
        baseline_counts_df, daily_counts_df.filter("value IS NOT NULL"), "request_day"
    )
    return drift_df.selectExpr(
        "request_day", "column_name AS feature", *_SAMPLE_SIZE_COLUMNS, *_RESULT_COLUMNS
    )


def drift_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each run's training rows with the previous run's, and write one report per run."""
    features_df = read_table(spark, data_dir, "feature_rows")
    is_train = f"{SPLIT} = 'train'"
    drift_df = drift_between_runs(features_df, VALUE_COLUMNS, "run_id", is_train)
    output_columns = [
        "run_id",
        "column_name",
        "baseline_run_id",
        *_SAMPLE_SIZE_COLUMNS,
        "test_name",
        *_RESULT_COLUMNS,
    ]
    drift_df = materialize(drift_df.select(*output_columns, "dataset_drift"))

    shapes_df = summarize(
        features_df,
        ["run_id"],
        shape=f"array(count_if({is_train}), {len(VALUE_COLUMNS)})",
    )
    reports_df = drift_df.join(shapes_df.toDF("run_id", "current_shape"), "run_id")
    reports_df = reports_df.join(
        shapes_df.toDF("baseline_run_id", "baseline_shape"), "baseline_run_id"
    )
    reports_df = with_columns(reports_df, is_baseline="run_id = baseline_run_id")
    folder = domain.output_folder(spark, out_dir, "drift-reports")
    replace_partitions(
        reports_df.repartition("run_id"), folder, "run_id", file_format="json"
    )
    return drift_df


def _select_releases(df: DataFrame, file_name: str | None = None) -> DataFrame:
    """Filter to both releases (optionally one file), adding ``file_name`` and ``is_baseline``."""
    releases = BASELINE_RELEASE, CURRENT_RELEASE
    in_baseline, in_current = (
        f"startswith({SOURCE}, {literal(name)})" for name in releases
    )
    predicate = f"{in_baseline} OR {in_current}"
    if file_name:
        predicate = is_in(SOURCE, [release + file_name for release in releases])
    file_name_expr = f"substr({SOURCE}, {len(BASELINE_RELEASE) + 1})"
    return with_columns(
        df.filter(predicate), file_name=file_name_expr, is_baseline=in_baseline
    )


def _compute_directory_drift(
    spark: SparkSession, data_dir: str, columns: Sequence[str], test_name: str
) -> DataFrame:
    hospitals_df = _select_releases(
        read_table(spark, data_dir, "hospitals"), "hospitals.csv"
    )
    unpivoted_df = melt(
        hospitals_df,
        {name: null_if_in(name, SENTINELS) for name in columns},
        ["is_baseline"],
    )
    # Add a null placeholder per column so it appears in the result even if both releases are missing.
    placeholders_df = create_local_df(spark, zip(columns), "column_name string")
    return detect_drift(
        union_by_name([unpivoted_df, placeholders_df]), ["column_name"], test_name
    )
