"""Test the outputs that jobs write to storage, and that reruns are idempotent."""

import hashlib
import json
from pathlib import Path

import pandas as pd
import pytest

from tabforge.cli import main
from tabforge.models.catalog import load_model
from tabforge.queries import (
    cleaning,
    drift,
    evaluation,
    features,
    ingestion,
    profiling,
    streams,
    training,
)
from tabforge.queries.domain import FEATURES, read_training_set
from tabforge.sources.registry import ModelRegistry
from tabforge.sources.storage import Folder
from tests.compare import assert_same_rows, collect_sorted_rows


def read_json(file: Path) -> dict:
    return json.loads(file.read_text())


def read_json_lines(folder: Path) -> pd.DataFrame:
    return pd.concat(pd.read_json(file, lines=True) for file in folder.glob("part-*"))


@pytest.mark.parametrize(
    "job",
    [
        ingestion.ingest_landing_files,
        ingestion.refresh_benchmark,
        evaluation.merge_stage_changes,
    ],
    ids=lambda job: job.__name__,
)
def test_rerun_into_same_folder_is_idempotent(given, job):
    first_result = given.result(job)
    assert_same_rows(given.run(job), first_result)


@pytest.mark.parametrize(
    "job", [ingestion.ingest_landing_files, streams.ingest_landing_stream]
)
def test_raw_file_checksums_match_manifest(given, job):
    raw, manifest = (
        pd.read_parquet(given.stored(job) / name) for name in ("raw", "manifest")
    )
    digests = [hashlib.sha256(content).hexdigest() for content in raw.file_bytes]
    expected = sorted(
        given.frame(ingestion.ingest_landing_files, "file_id").sha256.items()
    )
    assert sorted(zip(raw.file_id, digests)) == expected
    assert sorted(zip(manifest.file_id, manifest.sha256)) == expected


def test_job_runs_from_cli(given, tmp_path):
    path_args = (
        "--tables",
        given.path,
        "--out-dir",
        tmp_path,
        "--output",
        tmp_path / "result",
    )
    assert main(["job", "training.fit_ols", *map(str, path_args)]) == 0
    saved_model = read_json(tmp_path / "models" / "model_name=ols" / "model.json")
    assert saved_model["intercept"] in set(
        pd.read_parquet(tmp_path / "result").coefficient
    )
    assert main(["job", "training.fit_nothing", *map(str, path_args)]) == 1


def test_every_source_has_a_profile(given):
    reports = list(
        given.stored(profiling.profile_raw_sources).glob("run_id=*/*/source_file=*")
    )
    assert len(reports) == given.result(profiling.profile_raw_sources).num_rows
    assert all(
        {"overview", "columns", "alerts"} <= set(read_json_lines(r).section)
        for r in reports
    )


def test_interim_manifest_matches_cleaned_sources(given):
    (run_dir,) = given.stored(cleaning.clean_raw_sources).iterdir()
    outputs = read_json(run_dir / "manifest.json")["outputs"]
    for source in given.frame(cleaning.clean_raw_sources).itertuples():
        output_df = pd.read_parquet(run_dir / outputs[source.source_file]["path"]).drop(
            columns="row_id"
        )
        assert output_df.shape == (source.rows_after, source.columns_after)


def test_feature_sets_use_wide_format_with_target_column_last(given):
    folder = given.stored(features.engineer_clinical_features)
    manifest = read_json(folder / "manifest.json")
    for output in manifest["outputs"].values():
        output_df = pd.read_parquet(folder / output["path"]).drop(columns="row_id")
        assert output_df.shape == (output["n_rows"], output["n_columns"])
        assert list(output_df) == [
            *manifest["facts"]["predictors"],
            "excess_readmission_ratio",
        ]


def test_reloaded_boosted_trees_reproduce_job_predictions(given, spark):
    folder = given.stored(training.fit_boosted_trees) / "model_name=gbm"
    model = load_model(Folder(spark, str(folder)))
    assert (tuple(model.features), model.ensemble.getNumTrees) == (FEATURES, 100)
    actual = collect_sorted_rows(
        model.predict(read_training_set(spark, str(given.path))), "row_id", "prediction"
    )
    expected = given.frame(training.fit_boosted_trees, "row_id").query(
        "split_name == 'train'"
    )
    assert actual == list(expected.prediction.items())


def test_evaluation_is_idempotent_and_registers_only_staging_versions(given, spark):
    job = evaluation.evaluate_and_register
    results = given.frame(job)
    folder = given.stored(job)
    assert_same_rows(given.run(job), given.result(job))

    columns = ["recipe", "model_name", "version_no", "stage"]
    new_versions = results[results.status == "registered"].assign(stage="Staging")
    expected = pd.concat(
        [given.table("model_versions")[columns], new_versions[columns]]
    )
    versions_df = ModelRegistry(Folder(spark, str(folder / "registry"))).versions()
    assert collect_sorted_rows(versions_df, *columns) == sorted(
        expected.itertuples(index=False, name=None)
    )

    failed = pd.read_parquet(folder / "outcomes").set_index(["recipe", "run_id"]).failed
    for (recipe, run_id), statuses in results.groupby(["recipe", "run_id"]).status:
        report = read_json_lines(
            folder / "reports" / f"recipe={recipe}" / f"run_id={run_id}"
        )
        assert sorted(report.status) == sorted(statuses)
        has_failed = "error" in set(statuses) or "registered" not in set(statuses)
        assert failed[recipe, run_id] == has_failed


def test_only_first_drift_report_is_baseline(given):
    reports = [
        read_json_lines(run_dir)
        for run_dir in sorted(given.stored(drift.drift_report).glob("run_id=*"))
    ]
    assert [report.is_baseline.all() for report in reports] == [True] + [False] * (
        len(reports) - 1
    )
    for previous, current in zip(reports, reports[1:]):
        assert current.baseline_shape.iloc[0] == previous.current_shape.iloc[0]
