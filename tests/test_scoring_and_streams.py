"""Tests for request parsing, scoring, and streaming with late, duplicate and redelivered rows."""

from datetime import datetime, timezone

import pytest

from tabforge.frames import create_local_df, summarize
from tabforge.operators.assembly import JoinStrategy, Pivot, Spine
from tabforge.operators.validation import ValidationRules
from tabforge.streaming import upsert
from tabforge.streaming.ingest import IngestStream
from tabforge.streaming.pivot import PivotStream
from tabforge.streaming.replay import replay
from tabforge.streaming.validation import ValidationStream
from tests.compare import collect_sorted_rows

FIELDS = ["b", "a"]
VALID_JSON = '{"a": 1, "b": 2}'


def make_timestamp(day: int) -> datetime:
    return datetime(2026, 1, day, tzinfo=timezone.utc)


@pytest.fixture
def requests(spark):
    schema = (
        "request_id bigint, received_at timestamp, model_name string, payload string"
    )
    return lambda *rows: create_local_df(
        spark, [(i, make_timestamp(i), *rest) for i, *rest in rows], schema
    )


def test_upsert_writer_removes_only_its_own_superseded_snapshots(table, folder):
    def sum_by_row_id(df):
        return summarize(df, ["row_id"], n="sum(n)")

    upsert.UpsertTable(folder, sum_by_row_id).upsert(table("n bigint", [(1,)]), 0)
    totals = upsert.UpsertTable(folder, sum_by_row_id)
    for batch_id in range(1, 30):
        totals.upsert(table("n bigint", [(1,)]), batch_id)
    retained_batch_ids = [
        name.split("-")[1] for name in folder.names() if name.startswith("batch")
    ]
    assert retained_batch_ids == ["0", "28", "29"] and collect_sorted_rows(
        totals.read()
    ) == [(1, 30)]


def test_late_row_overwrites_only_values_from_higher_row_ids(table, folder):
    pivot = Pivot("", "question", "value", columns={"A": "a", "B": "b"})
    job = PivotStream(folder, JoinStrategy("id", Spine("")), pivot)
    answers = list(zip("ssss", ["01", "1", "1.0", "1"], "AAAB", "x234"))
    df = table(
        "source_file string, id string, question string, value string", answers * 2
    )
    for batch_id, row_ids in ((0, "3, 4"), (1, "1, 2, 8"), (1, "1, 2, 8")):
        job.handle(df.filter(f"row_id IN ({row_ids})"), batch_id)
    assert collect_sorted_rows(job.table.read(), "a", "b", "b_row_id", "n_answers") == [
        (2, 4, 4, 4)
    ]


def test_large_table_defers_compaction_until_pending_threshold(
    table, folder, monkeypatch
):
    monkeypatch.setattr(upsert, "ALWAYS_REWRITE_BYTES", 0)
    monkeypatch.setattr(upsert, "MAX_PENDING_SHARE", 1.5)
    totals = upsert.UpsertTable(
        folder, lambda df: summarize(df, ["row_id"], n="sum(n)")
    )
    assert totals.read() is None
    for batch_id, n_parts in enumerate([1, 2, 3, 1]):
        totals.upsert(table("n bigint", [(1,)]), batch_id)
        assert len(folder.read_json("table")["parts"]) == n_parts
        assert collect_sorted_rows(totals.read()) == [(1, batch_id + 1)]


def test_ingest_is_idempotent_for_redelivered_batch(table, folder):
    schema = "drop_id int, run_id string, file_name string, arrived_at timestamp, file_bytes binary"
    rows = [
        (1, "r", "a.csv", make_timestamp(9), b"abc"),
        (1, "r", "b.csv", make_timestamp(1), b"d"),
        (2, "r", "notes.txt", make_timestamp(2), b""),
    ]
    files_df = table(schema, rows).withColumnRenamed("row_id", "file_id")
    job = IngestStream(folder)
    for batch_id, predicate in (
        (0, "file_id = 1"),
        (1, "file_id > 1"),
        (1, "file_id > 1"),
    ):
        job.handle(files_df.filter(predicate), batch_id)
    assert collect_sorted_rows((folder / "raw").read_table(), "file_bytes") == [
        (b"abc",),
        (b"d",),
    ]
    assert collect_sorted_rows(
        (folder / "manifest").read_table(), "file_id", "size_bytes"
    ) == [(1, 3), (2, 1)]
    assert [row[:4] for row in collect_sorted_rows(job.drops.read())] == [
        (1, 2, 0, 4),
        (2, 0, 1, 0),
    ]


def test_replay_restarts_midstream_and_updates_validation_report(table, folder):
    job = ValidationStream(folder, ValidationRules(min_rows=40))
    reports_at_start = []

    def start_query(stream_df):
        report_df = job.report.read()
        reports_at_start.append(report_df and report_df.first())
        return job.start(stream_df)

    replay(table("source_file string", [("s",)] * 40), start_query, folder)
    assert (
        reports_at_start[0] is None
        and 0 < reports_at_start[1].n_rows < 40
        and not reports_at_start[1].passed
    )
    assert collect_sorted_rows(job.report.read(), "n_rows", "passed") == [(40, True)]
    replay(table("source_file string", [("s",)] * 40), start_query, folder)
    assert collect_sorted_rows(job.report.read(), "n_rows", "passed") == [(40, True)]
