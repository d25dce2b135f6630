"""Test jobs on small inputs against hand-computed results."""

import math

import pytest

from tabforge.frames import create_local_df
from tabforge.queries import evaluation, ingestion, training
from tabforge.queries.domain import FEATURES, SCHEMAS
from tests.compare import collect_sorted_rows


@pytest.fixture
def result_of(spark, folder):
    """Return a job runner taking tables as lists of dicts. Omitted fields are null; ids start at 1."""

    def run_job(job, **tables):
        for name, rows in tables.items():
            rows_with_ids = [
                {SCHEMAS[name].split()[0]: i} | row
                for i, row in enumerate(rows, start=1)
            ]
            (folder / f"{name}.parquet").write_table(
                create_local_df(spark, rows_with_ids, SCHEMAS[name])
            )
        return job(spark, folder.path)

    return run_job


def make_records(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_training_rows(columns: str, *rows: tuple) -> list[dict]:
    return make_records(
        columns, *rows, run_id="1", split_name="train", **dict.fromkeys(FEATURES, 1.0)
    )


def test_landing_audit_reports_missing_and_unexpected_files(result_of):
    sources = (
        "readmissions survey hospitals complications infections timely_care".split()
    )
    files = [(1, f"{name}.csv") for name in sources] + [
        (1, "notes.txt"),
        (1, ".hidden"),
    ]
    files += [(2, f"{name}.csv") for name in sources[1:]] + [(2, "Readmissions.csv")]
    result_df = result_of(
        ingestion.landing_audit,
        landing_files=make_records("drop_id file_name", *files, recipe="lagged"),
    )
    assert collect_sorted_rows(result_df) == [
        (1, "notes.txt", "unexpected", "warning", False),
        (2, "Readmissions.csv", "unexpected", "warning", True),
        (2, "readmissions.csv", "missing", "error", True),
    ]


def test_diagnostics_compare_with_mean_baseline_and_training_error(result_of):
    rows = [("train", 0, 1), ("train", 4, 3), ("test", 0, 2), ("test", 10, 8)]
    model = {"recipe": "r", "run_id": "1", "model_name": "m", "model_position": 1}
    result_df = result_of(
        evaluation.model_diagnostics,
        logged_predictions=make_records("split_name actual predicted", *rows, **model),
    )
    assert collect_sorted_rows(result_df) == [
        ("r", "1", "m", 1, 2, 5, 0.6, "good", 1, "red_flag")
    ]


def test_unscorable_candidate_is_reported_with_null_metrics(result_of):
    versions = [(1, "Production", 1.0), (2, "Staging", 3.0), (3, "Staging", math.inf)]
    defaults = {"recipe": "clinical", "model_name": "m", "weights": {"state": 1.0}}
    result_df = result_of(
        evaluation.challenger_check,
        model_versions=make_records(
            "version_no stage intercept", *versions, **defaults
        ),
        feature_rows=make_training_rows("target_value", *[(1.0,)] * 4),
    )
    assert collect_sorted_rows(result_df) == [
        ("m", 2, 1, 4, 3, 1, 3, 3, 1, 1, True),
        ("m", 3, 1, 4, None, 1, None, None, 1, 1, False),
    ]


def test_tuning_requires_rows_in_every_fold(result_of):
    rows = make_training_rows("target_value", (1.0,), (2.0,))
    assert result_of(training.tune_by_cross_validation, feature_rows=rows).isEmpty()
