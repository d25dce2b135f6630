"""Profiling queries for the raw, uncleaned sources. Sentinels are treated as ordinary values."""

from pyspark.sql import DataFrame, SparkSession

from tabforge.execution import materialize
from tabforge.frames import SOURCE, TABLE, project_without_pushdown, union_tables
from tabforge.functions.cells import number, null_if_in
from tabforge.operators import association, profiling
from tabforge.operators.counts import COLUMN_KEYS, cell_counts
from tabforge.operators.profile_report import profile_sections, write_profiles
from tabforge.queries import domain
from tabforge.queries.domain import (
    GENE_NUMERIC_COLUMNS,
    RAW_TABLES,
    RELEASE_TABLES,
    read_table,
    read_tables,
)
from tabforge.sources.storage import today

DIRECTORY_CATEGORIES = (
    "state",
    "hospital_type",
    "hospital_ownership",
    "emergency_services",
    "meets_ehr_criteria",
    "birthing_friendly",
    "overall_rating",
)
_PAIR_KEYS = (SOURCE, "column_a", "column_b")


def profile_raw_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, full: bool = False
) -> DataFrame:
    """Write a profile report for every raw source, and return the overview of each."""
    sections = profile_sections(read_tables(spark, data_dir, RAW_TABLES), full)
    reports_folder = domain.output_folder(spark, out_dir, "profiles")
    write_profiles(sections, reports_folder.partition("run_id", today()))
    return sections["overview"]


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release column's inferred type and missing, distinct and singleton counts."""
    stats_df = profiling.compute_column_statistics(
        _count_release_values(spark, data_dir)
    )
    output_columns = ["kind", "n_missing", "missing_share", "n_distinct", "n_seen_once"]
    return stats_df.select(*COLUMN_KEYS, *output_columns)


def profile_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each release column's chi-square statistic against a uniform distribution."""
    stats_df = profiling.compute_column_statistics(
        _count_release_values(spark, data_dir)
    )
    return stats_df.selectExpr(
        *COLUMN_KEYS, "n_values", "n_distinct AS n_categories", "chi_square"
    )


def profile_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of every release column."""
    tables = read_tables(spark, data_dir, RELEASE_TABLES)
    return union_tables(
        {name: profiling.estimate_distinct_counts(df) for name, df in tables.items()}
    )


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release column's ten most frequent, smallest and largest values."""
    top_values_df = profiling.get_top_values(_count_release_values(spark, data_dir))
    return top_values_df.select(
        *COLUMN_KEYS, "list_name", "place", "cell_text", "n_rows"
    )


def profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text lengths and word counts for the hospital directory and survey answer columns."""
    counts_df = cell_counts(
        read_tables(spark, data_dir, ["hospitals", "survey_answers"])
    )
    return profiling.compute_text_statistics(materialize(counts_df))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics and exact percentiles of numeric columns per gene batch."""
    count_columns = ["n_missing", "n_infinite", "n_finite", "n_zeros", "n_negative"]
    summary_columns = [
        "mean",
        "deviation",
        "min_value",
        "max_value",
        *profiling.PERCENTILES,
    ]
    shape_columns = ["iqr", "mad", "skew", "excess_kurtosis"]
    stats_df = profiling.compute_numeric_statistics(
        _read_genes(spark, data_dir), GENE_NUMERIC_COLUMNS, [SOURCE]
    )
    return stats_df.select(
        SOURCE, "column_name", *count_columns, *summary_columns, *shape_columns
    )


def profile_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of every quality measure in every source."""
    measures_df = read_table(spark, data_dir, "care_measures")
    valid_measures_df = measures_df.filter(
        f"{null_if_in('measure_id', domain.SENTINELS)} IS NOT NULL"
    )
    scores_df = project_without_pushdown(
        valid_measures_df, [SOURCE, "measure_id"], score=number("score")
    )
    return profiling.estimate_percentiles(scores_df, "score", [SOURCE, "measure_id"])


def profile_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for each numeric column per gene batch."""
    return profiling.compute_histograms(
        _read_genes(spark, data_dir), GENE_NUMERIC_COLUMNS, [SOURCE]
    )


def profile_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation of every numeric column pair in each gene batch."""
    pairs_df = association.spearman(
        _read_genes(spark, data_dir), GENE_NUMERIC_COLUMNS, [SOURCE]
    )
    return pairs_df.select(*_PAIR_KEYS, "n_pairs", "spearman")


def profile_cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cramer's V for every categorical column pair in each hospital directory release."""
    hospitals_df = read_table(spark, data_dir, "hospitals")
    pairs_df = association.cramers_v(hospitals_df, DIRECTORY_CATEGORIES, [SOURCE])
    return pairs_df.select(*_PAIR_KEYS, "n_pairs", "chi_square", "cramers_v")


def profile_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 10x10 joint histogram for every numeric column pair in each gene batch."""
    histograms_df = association.interactions(
        _read_genes(spark, data_dir), GENE_NUMERIC_COLUMNS, [SOURCE]
    )
    return histograms_df.select(*_PAIR_KEYS, "bin_a", "bin_b", "n_rows")


def profile_missing_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise nullity correlations between the columns of each raw source."""
    tables = read_tables(spark, data_dir, RAW_TABLES)
    pairs_df = union_tables(
        {name: association.missing_together(df) for name, df in tables.items()}
    )
    count_columns = ["n_missing_a", "n_missing_b", "n_missing_both"]
    return pairs_df.select(TABLE, *_PAIR_KEYS, *count_columns, "null_correlation")


def profile_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest groups of exact duplicate rows in each raw source."""
    tables = read_tables(spark, data_dir, RAW_TABLES)
    duplicates_df = union_tables(
        {name: profiling.get_top_duplicates(df) for name, df in tables.items()}
    )
    return duplicates_df.select(
        TABLE, SOURCE, "place", "n_copies", "first_row_id", "last_row_id"
    )


def profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column-level data quality alerts for the hospital directory and gene batches."""
    tables = read_tables(spark, data_dir, ["hospitals", "gene_expression"])
    genes_df = tables["gene_expression"]
    shape_stats_df, correlations_df = (
        union_tables(
            {"gene_expression": profile_fn(genes_df, GENE_NUMERIC_COLUMNS, [SOURCE])}
        )
        for profile_fn in (profiling.numeric_shape, association.spearman)
    )
    return profiling.compute_alerts(
        profiling.compute_column_statistics(cell_counts(tables)),
        shape_stats_df,
        correlations_df,
    )


def _read_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gene_expression")


def _count_release_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_counts(read_tables(spark, data_dir, RELEASE_TABLES))
