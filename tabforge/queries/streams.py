"""Queries that replay a table through a streaming job in micro-batches, restarting mid-stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabforge.frames import SOURCE, cast_to_schema, create_local_df, summarize
from tabforge.operators.scoring import load_serving_models, score_requests
from tabforge.queries import domain
from tabforge.queries.domain import REQUEST_FIELDS, output_folder, read_table
from tabforge.queries.scoring import SCORE_COLUMNS
from tabforge.streaming.ingest import IngestStream
from tabforge.streaming.pivot import PivotStream
from tabforge.streaming.replay import replay
from tabforge.streaming.scoring import ScoringStream
from tabforge.streaming.validation import ValidationStream

_ANSWER_COLUMNS = ("row_id", SOURCE, "facility_id", "question", "linear_mean_value")


def ingest_landing_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the landing files as a stream, and return the summary of each file drop."""
    job = IngestStream(output_folder(spark, out_dir, "ingest-stream"))
    replay(read_table(spark, data_dir, "landing_files"), job.start, job.folder)
    schema = """drop_id bigint, n_ingested bigint, n_ignored bigint, total_bytes bigint,
        first_arrived_at timestamp, last_arrived_at timestamp"""
    return _result_or_empty(spark, job.drops.read(), schema)


def validate_survey_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate survey answers as a stream, and return each source's counts and pass/fail status."""
    rules = domain.VALIDATION_RULES["survey_answers"]
    job = ValidationStream(output_folder(spark, out_dir, "validation-stream"), rules)
    replay(_read_answers(spark, data_dir), job.start, job.folder)
    failure_filters = {
        "n_null_facility": "column_name = 'facility_id'",
        "n_null_question": "column_name = 'question'",
        "n_not_numeric": "rule_name = 'numeric'",
        "n_out_of_bounds": "rule_name = 'bounds'",
    }
    count_exprs = {
        name: f"sum(n_failed) FILTER (WHERE {condition})"
        for name, condition in failure_filters.items()
    }
    report_df = job.report.read()
    if report_df is not None:
        report_df = summarize(
            report_df,
            [SOURCE],
            n_rows="max(n_rows)",
            **count_exprs,
            passed="min(passed)",
        )
    schema = f"source_file string, n_rows bigint, {domain.typed(count_exprs, 'bigint')}, passed boolean"
    return _result_or_empty(spark, report_df, schema)


def pivot_upsert_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert out-of-order survey answers into a wide table of topic scores."""
    folder = output_folder(spark, out_dir, "pivot-stream")
    job = PivotStream(folder, domain.FACILITY_JOIN, domain.SURVEY_PIVOT)
    replay(_read_answers(spark, data_dir), job.start, folder)
    topics_ddl = domain.typed(domain.TOPICS)
    schema = f"source_file string, facility_key bigint, {topics_ddl}, n_answers bigint"
    return _result_or_empty(spark, job.table.read(), schema)


def score_requests_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the requests as a stream, and return both scored and rejected records."""
    versions_df = read_table(spark, data_dir, "model_versions")
    models = load_serving_models(versions_df, domain.CLINICAL.name, REQUEST_FIELDS)
    score_fn = partial(score_requests, models=models, fields=REQUEST_FIELDS)
    job = ScoringStream(output_folder(spark, out_dir, "scoring-stream"), score_fn)
    replay(read_table(spark, data_dir, "score_requests"), job.start, job.folder)
    return job.results().select(*SCORE_COLUMNS)


def _read_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_answers").select(*_ANSWER_COLUMNS)


def _result_or_empty(
    spark: SparkSession, result_df: DataFrame | None, schema: str
) -> DataFrame:
    """Cast the result to ``schema``, or return an empty DataFrame if there is no result.

    A stream that receives no rows writes no output.
    """
    return (
        create_local_df(spark, [], schema)
        if result_df is None
        else cast_to_schema(result_df, schema)
    )
