"""Schemas, validation rules and shared readers for the hospital and gene tables."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tabforge.execution import new_work_dir
from tabforge.frames import SOURCE, SPLIT, extreme_value
from tabforge.functions.sql import is_in, literal
from tabforge.operators.file_validation import RULE_SETS_SCHEMA
from tabforge.operators.moments import complete_rows
from tabforge.operators.validation import Bounds, RuleSet, ValidationRules
from tabforge.plans.recipe import builtin_recipe
from tabforge.sources.storage import Folder

logger = logging.getLogger(__name__)

CLINICAL = builtin_recipe("clinical")
LAGGED = builtin_recipe("lagged")
GENE = builtin_recipe("gene")

SENTINELS = CLINICAL.cleaning.sentinel_values
FACILITY_JOIN = LAGGED.join_strategy
SURVEY_PIVOT = FACILITY_JOIN.role("survey")
TOPICS = tuple(SURVEY_PIVOT.columns.values())

REQUEST_FIELDS = ("state", *TOPICS)
FEATURES = (*REQUEST_FIELDS, "overall_rating", "emergency_services")
TARGET = "target_value"
VALUE_COLUMNS = (*FEATURES, TARGET)

MEASUREMENTS = (
    "gc_content",
    "transcript_length",
    "exon_count",
    "read_depth",
    "mapped_reads",
    "methylation",
    "log_fold_change",
    "copy_number",
    "spike_in",
    "conservation",
)
GENE_NUMERIC_COLUMNS = (*MEASUREMENTS, GENE.target)

RELEASE_TABLES = ("readmissions", "survey_answers", "care_measures", "hospitals")
RAW_TABLES = (*RELEASE_TABLES, "gene_expression")

# Maps each source file of the lagged recipe to its table.
LAGGED_SOURCES = {
    "2025/readmissions.csv": "readmissions",
    "2024/survey.csv": "survey_answers",
    "2024/hospitals.csv": "hospitals",
    "2024/complications.csv": "care_measures",
    "2024/infections.csv": "care_measures",
    "2024/timely_care.csv": "care_measures",
}

# Data columns of the release tables. All are strings, as read from CSV.
RELEASE_COLUMNS = {
    "readmissions": """facility_id facility_name state measure_name number_of_discharges footnote
        excess_readmission_ratio predicted_readmission_rate expected_readmission_rate
        number_of_readmissions start_date end_date""".split(),
    "survey_answers": """facility_id facility_name state question star_rating answer_percent
        linear_mean_value completed_surveys footnote start_date end_date""".split(),
    "care_measures": """facility_id state measure_id compared_to_national denominator score
        footnote start_date end_date""".split(),
    "hospitals": """facility_id facility_name address city_town state zip_code county_parish
        telephone_number hospital_type hospital_ownership emergency_services meets_ehr_criteria
        birthing_friendly overall_rating overall_rating_footnote""".split(),
}


def typed(names: Iterable[str], data_type: str = "double") -> str:
    """Build a DDL schema string for columns that share a data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


_DELIVERED_FILES_SCHEMA = """file_id bigint, drop_id bigint, recipe string, run_id string,
    file_name string, arrived_at timestamp, file_bytes binary"""
SCHEMAS = {
    **{
        name: f"row_id bigint, source_file string, {typed(columns, 'string')}"
        for name, columns in RELEASE_COLUMNS.items()
    },
    "gene_expression": f"""row_id bigint, source_file string, gene_id string, tissue string,
        {typed(GENE_NUMERIC_COLUMNS)}""",
    "landing_files": _DELIVERED_FILES_SCHEMA,
    "validation_rules": RULE_SETS_SCHEMA,
    "recipe_files": _DELIVERED_FILES_SCHEMA,
    "recipe_rules": RULE_SETS_SCHEMA,
    "recipes": """recipe_id bigint, recipe string, run_id string, is_strict boolean,
        optional_stages array<string>, target_column string, sentinels array<string>,
        protect_columns array<string>, drop_patterns array<string>, impute_strategy string,
        duplicate_columns array<string>, id_column string,
        joins array<struct<role: string, file_pattern: string, measure_column: string,
            measure_match: string, value_column: string, strip_suffix: string>>,
        frequency_columns array<string>, label_columns array<string>, drop_columns array<string>,
        nzv_threshold double, boxcox_target boolean, vif_threshold double, scale_features boolean,
        train_ratio double, seed int,
        models array<struct<model_name: string, model_type: string, alpha: double,
            l1_ratio: double, n_trees: int, max_depth: int, learning_rate: double>>,
        min_test_r2 double, max_test_rmse double""",
    "feature_rows": f"row_id bigint, run_id string, split_name string, {typed(VALUE_COLUMNS)}",
    "logged_predictions": """row_id bigint, recipe string, run_id string, model_name string,
        model_position int, split_name string, actual double, predicted double,
        boxcox_lambda double""",
    "model_versions": f"""version_id bigint, recipe string, model_name string, version_no int,
        stage string, updated_at timestamp, boxcox_lambda double, intercept double,
        weights struct<{typed(REQUEST_FIELDS)}>""",
    "stage_changes": "change_id bigint, version_id bigint, changed_at timestamp, new_stage string",
    "score_requests": "request_id bigint, received_at timestamp, model_name string, payload string",
}

_RELEASE_RULES = ValidationRules(
    ("facility_id",), min_rows=1000, sentinel_values=SENTINELS
)
_READMISSION_CONSTRAINTS = {
    "required_columns": ("facility_id", "measure_name"),
    "numeric_bounds": {"excess_readmission_ratio": Bounds(0, 5)},
}
VALIDATION_RULES = {
    "readmissions": replace(
        _RELEASE_RULES,
        **_READMISSION_CONSTRAINTS,
        per_file_schemas=(
            RuleSet(
                **_READMISSION_CONSTRAINTS,
                min_rows=100,
                file_pattern="2024/readmissions.csv",
            ),
        ),
    ),
    "survey_answers": replace(
        _RELEASE_RULES,
        required_columns=("facility_id", "question"),
        numeric_bounds={"linear_mean_value": Bounds(0, 100)},
    ),
    "care_measures": replace(
        _RELEASE_RULES, required_columns=("facility_id", "measure_id")
    ),
    "hospitals": _RELEASE_RULES,
    "gene_expression": GENE.validation,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read raw tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_sources(
    spark: SparkSession, data_dir: str, sources: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Read raw tables filtered by source file. ``sources`` maps each file to its table."""
    return {
        name: df.filter(
            is_in(SOURCE, (source for source in sources if sources[source] == name))
        )
        for name, df in read_tables(
            spark, data_dir, dict.fromkeys(sources.values())
        ).items()
    }


def clinical_sources(year: int = 2024) -> dict[str, str]:
    """Map the clinical recipe's two source files for a release year to their tables."""
    return {
        f"{year}/readmissions.csv": "readmissions",
        f"{year}/survey.csv": "survey_answers",
    }


def output_folder(spark: SparkSession, out_dir: str | None, name: str) -> Folder:
    """Return ``out_dir/name``, or a new folder on shared storage if ``out_dir`` is not set."""
    folder = (
        Folder(spark, out_dir) / name
        if out_dir
        else Folder(spark, new_work_dir(spark, name))
    )
    logger.info("writing to %s", folder.path)
    return folder


def latest_run_id(features_df: DataFrame, before: str | None = None) -> str | None:
    """Return the maximum run ID (less than ``before``, if given), or None if there is none."""
    if before is not None:
        features_df = features_df.filter(f"run_id < {literal(before)}")
    return extreme_value(features_df, "run_id")


def filter_run_rows(
    features_df: DataFrame, run_id: str | None, split: str | None = None
) -> DataFrame:
    """Filter feature rows by run ID and, optionally, by split."""
    run_df = features_df.filter(f"run_id = {literal(run_id)}")
    return run_df.filter(f"{SPLIT} = {literal(split)}") if split else run_df


def read_latest_run(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    """Read the feature rows for the maximum run ID."""
    features_df = read_table(spark, data_dir, "feature_rows")
    return filter_run_rows(features_df, latest_run_id(features_df), split)


def read_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest run's training rows where all features and the target are finite."""
    return complete_rows(read_latest_run(spark, data_dir, "train"), VALUE_COLUMNS)
