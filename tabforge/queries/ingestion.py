"""Ingestion and storage queries for landing files, staged sources, zones and benchmarks."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tabforge.errors import MissingInputError
from tabforge.execution import materialize
from tabforge.frames import ROW_ID, SPLIT, with_columns, create_local_df, summarize
from tabforge.functions.cells import is_finite, number
from tabforge.functions.sql import all_of, literal
from tabforge.operators.moments import complete_rows
from tabforge.queries import domain
from tabforge.queries.domain import (
    VALUE_COLUMNS,
    output_folder,
    read_table,
    read_tables,
)
from tabforge.sources import landing, landing_records
from tabforge.sources.benchmark import BenchmarkStore
from tabforge.sources.csv_files import read_csv, write_csv
from tabforge.sources.staging import source_sizes, stage_sources
from tabforge.sources.zones import RunZone

logger = logging.getLogger(__name__)

# Map gene file header names to output column names.
GENE_FILE_TEXT_COLUMNS = {"gene_id": "gene_id", "tissue": "tissue"}
GENE_FILE_NUMERIC_COLUMNS = {
    "gc.content": "gc_content",
    "exon_count": "exon_count",
    "expression_level": "expression_level",
}


def ingest_landing_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Snapshot the CSV and Parquet landing files by run, and list their sizes and checksums."""
    files_df = read_table(spark, data_dir, "landing_files")
    return landing.ingest_files(files_df, output_folder(spark, out_dir, "ingest")).drop(
        "ingested_at"
    )


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected files in each file drop for the lagged recipe."""
    files_df = read_table(spark, data_dir, "landing_files").filter("recipe = 'lagged'")
    required_files = sorted(
        source.partition("/")[2] for source in domain.LAGGED_SOURCES
    )
    return landing.audit_drops(files_df, required_files)


def scan_csv_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return all cells of the readable landing CSV files, inferring types per file and column."""
    files_df = read_table(spark, data_dir, "landing_files")
    blocks_df = _decode_and_report_unreadable(
        landing_records.decode_csv(files_df, ["file_name"]), out_dir
    )
    return landing_records.typed_cells(blocks_df)


def union_gene_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the records of all readable gene files by column name."""
    files_df = read_table(spark, data_dir, "landing_files").filter("recipe = 'gene'")
    blocks_df = _decode_and_report_unreadable(
        landing_records.decode_files(files_df, ["file_name"]), out_dir
    )
    records_df = landing_records.named_cells(
        blocks_df, ["file_id"], GENE_FILE_TEXT_COLUMNS | GENE_FILE_NUMERIC_COLUMNS
    )
    return with_columns(
        records_df,
        **{name: number(name) for name in GENE_FILE_NUMERIC_COLUMNS.values()},
    )


def list_unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unreadable CSV and Parquet landing files, with failure reasons for their senders."""
    files_df = read_table(spark, data_dir, "landing_files")
    passthrough_columns = ["drop_id", "file_name"]
    parquet_blocks_df = landing_records.decode_parquet(
        files_df, passthrough_columns, with_records=False
    )
    blocks_df = landing_records.decode_csv(files_df, passthrough_columns).unionByName(
        parquet_blocks_df
    )
    return landing_records.unreadable_files(
        materialize(blocks_df.drop("records", "header"))
    )


def stage_lagged_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the lagged recipe's six sources, and report the staging status of every source."""
    tables = read_tables(spark, data_dir, domain.RELEASE_TABLES)
    source_counts, staged_counts = source_sizes(tables), {}
    try:
        folder = output_folder(spark, out_dir, "landing")
        staged_counts = source_sizes(
            stage_sources(tables, domain.LAGGED_SOURCES, folder, source_counts)
        )
    except MissingInputError as error:
        logger.error("nothing was staged: %s", error)

    required_sources = {
        (table, source) for source, table in domain.LAGGED_SOURCES.items()
    }

    def get_status(source: tuple[str, str]) -> str:
        if source not in required_sources:
            return "left_out"
        if source not in source_counts:
            return "missing"
        return "staged" if source in staged_counts else "blocked"

    rows = [
        (
            *source,
            get_status(source),
            source_counts.get(source, 0),
            staged_counts.get(source, 0),
        )
        for source in sorted(required_sources | set(source_counts))
    ]
    schema = "table_name string, source_file string, status string, n_rows bigint, n_staged bigint"
    return create_local_df(spark, rows, schema)


def csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the hospital directory as CSV, preserving earlier exports, and read it back."""
    hospitals_df = read_table(spark, data_dir, "hospitals")
    path = output_folder(spark, out_dir, "hospitals-csv").first_free().path
    write_csv(hospitals_df, path)
    return read_csv(spark, path, hospitals_df.schema, multi_line=True, line_end="\n")


def rerun_overwrites_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write features by run, overwrite the latest run with its complete rows, and return counts."""
    features_df = read_table(spark, data_dir, "feature_rows")
    zone = RunZone(output_folder(spark, out_dir, "feature-zone"), features_df.schema)
    zone.write_runs(features_df)
    latest_run_id = max(zone.folder.partition_values("run_id"), default=None)
    if latest_run_id is not None:
        zone.replace_run(
            latest_run_id,
            complete_rows(
                domain.filter_run_rows(features_df, latest_run_id), VALUE_COLUMNS
            ),
        )
    return summarize(
        zone.read(),
        ["run_id", SPLIT],
        n_rows="count(*)",
        n_incomplete=f"count_if(NOT {all_of(map(is_finite, VALUE_COLUMNS))})",
        min_row_id=f"min({ROW_ID})",
        max_row_id=f"max({ROW_ID})",
    )


def refresh_benchmark(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Snapshot the latest training set, roll back one run, and return the current benchmark.

    After the rollback, the latest run is resubmitted without requesting a refresh, which leaves
    the current version pointer unchanged.
    """
    training_df = read_table(spark, data_dir, "feature_rows").filter(
        f"{SPLIT} = 'train'"
    )
    latest_runs = (
        training_df.select("run_id")
        .distinct()
        .orderBy("run_id", ascending=False)
        .take(2)
    )
    refresh_calls = [(run.run_id, True) for run in latest_runs] + [
        (run.run_id, False) for run in latest_runs[:1]
    ]
    store = BenchmarkStore(output_folder(spark, out_dir, "benchmark"))
    for run_id, refresh_requested in refresh_calls:
        run_df = domain.filter_run_rows(training_df, run_id).select(
            ROW_ID, *VALUE_COLUMNS
        )
        store.refresh(run_id, run_df, refresh_requested)
    benchmark_df = store.read()
    if benchmark_df is None:
        benchmark_df = training_df.select(ROW_ID, *VALUE_COLUMNS).limit(0)
    version = literal(store.current_version())
    return benchmark_df.selectExpr(f"string({version}) AS benchmark_version", "*")


def _decode_and_report_unreadable(
    blocks_df: DataFrame, out_dir: str | None
) -> DataFrame:
    """Materialize the blocks so files are decoded once, and write a report of unreadable files."""
    blocks_df = materialize(blocks_df)
    unreadable_df = landing_records.unreadable_files(blocks_df)
    output_folder(blocks_df.sparkSession, out_dir, "unreadable-files").write_table(
        unreadable_df
    )
    return blocks_df
