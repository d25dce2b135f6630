"""Jobs that clean the hospital releases and impute missing gene measurements."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tabforge.execution import map_in_parallel
from tabforge.frames import (
    ROW_ID,
    SOURCE,
    align_to_schema,
    create_local_df,
    project,
    union_by_name,
)
from tabforge.functions.cells import is_finite
from tabforge.functions.sql import array
from tabforge.operators.cleaning import (
    CleaningRules,
    column_decisions,
    fit_cleaning,
    group_sources,
    drop_columns_by_name,
)
from tabforge.operators.counts import COLUMN_KEYS, melt
from tabforge.operators.dedup import deduplicate_by_key
from tabforge.operators.imputation import fit_chained_imputer
from tabforge.plans.steps import write_cleaned
from tabforge.queries import domain
from tabforge.queries.domain import (
    RELEASE_TABLES,
    output_folder,
    read_table,
    read_tables,
)
from tabforge.sources.storage import today

RULES = domain.CLINICAL.cleaning


def cleaning_column_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type, keep/drop decision and fill value for each raw column."""
    decisions = column_decisions(read_tables(spark, data_dir, RELEASE_TABLES), RULES)
    stats_columns = ["n_non_null", "n_numbers", "is_numeric", "null_share"]
    return decisions.select(
        *COLUMN_KEYS, *stats_columns, "decision", "fill_number", "fill_text"
    )


def clean_raw_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean each hospital source, write it to the interim zone, and report what changed."""
    folder = output_folder(spark, out_dir, "interim").partition("run_id", today())
    result = write_cleaned(read_tables(spark, data_dir, RELEASE_TABLES), RULES, folder)
    folder.write_json("manifest", result.manifest(folder))
    schema = """table_name string, source_file string, rows_before bigint, rows_after bigint,
        columns_before int, columns_after int, sparse_dropped array<string>,
        pattern_dropped array<string>, cells_filled bigint"""
    return create_local_df(spark, result.facts["sources"], schema)


def clean_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, impute and deduplicate the readmission rows. Missing labels are not imputed."""
    schema = """facility_id string, state string, measure_name string, number_of_discharges double,
        excess_readmission_ratio double, predicted_readmission_rate double,
        expected_readmission_rate double, number_of_readmissions double"""
    return _load_cleaned_rows(spark, data_dir, "readmissions", schema)


def clean_survey_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the patient survey answers, preserving the sparse value column for the pivot."""
    schema = """facility_id string, state string, question string, linear_mean_value string,
        completed_surveys double"""
    return _load_cleaned_rows(spark, data_dir, "survey_answers", schema)


def dedup_by_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first answer per source, facility and question, with the row count for that key."""
    keys = ["facility_id", "question"]
    answers = read_table(spark, data_dir, "survey_answers")
    answers = answers.select(
        ROW_ID, SOURCE, *keys, "linear_mean_value", "completed_surveys"
    )
    return deduplicate_by_key(answers, [*keys, SOURCE], count_as="n_copies")


def impute_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value imputed by chained regressions for each missing gene measurement."""
    genes = read_table(spark, data_dir, "gene_expression")
    imputer = fit_chained_imputer(genes, domain.MEASUREMENTS)
    if not imputer.columns:
        return create_local_df(
            spark, [], "row_id bigint, column_name string, imputed_value double"
        )
    flagged_df = project(
        genes,
        [ROW_ID, *imputer.columns],
        observed=array(map(is_finite, imputer.columns)),
    )
    imputed_df = imputer.apply(flagged_df.filter("array_contains(observed, FALSE)"))
    imputed_exprs = {
        name: f"if(observed[{i}], NULL, {name})"
        for i, name in enumerate(imputer.columns)
    }
    long_df = melt(imputed_df, imputed_exprs, [ROW_ID])
    return long_df.filter("value IS NOT NULL").withColumnRenamed(
        "value", "imputed_value"
    )


def clean_genes_iteratively(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each gene batch, imputing with chained regressions instead of medians."""
    rules = replace(domain.GENE.cleaning, impute_strategy="iterative")
    schema = (
        f"gene_id string, tissue string, {domain.typed(domain.GENE_NUMERIC_COLUMNS)}"
    )
    return _load_cleaned_rows(spark, data_dir, "gene_expression", schema, rules)


def _load_cleaned_rows(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns_ddl: str,
    rules: CleaningRules = RULES,
) -> DataFrame:
    schema = f"row_id bigint, source_file string, {columns_ddl}"
    tables = drop_columns_by_name(read_tables(spark, data_dir, [table_name]), rules)
    groups = group_sources(tables, fit_cleaning(tables, rules))
    cleaned_dfs = map_in_parallel(
        spark, lambda group: align_to_schema(group.clean(), schema), groups
    )
    return (
        union_by_name(cleaned_dfs)
        if cleaned_dfs
        else create_local_df(spark, [], schema)
    )
