"""Tests for CSV sources, landing files, zones, staging and benchmarks."""

import io
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabforge.errors import MissingInputError, TabforgeError
from tabforge.sources.landing_folder import read_landing_folder
from tabforge.sources.zones import RunZone
from tests.compare import collect_sorted_rows


@pytest.fixture
def files(table):
    def create_files_df(*file_rows):
        df = table("file_name string, file_bytes binary", file_rows)
        return df.withColumnRenamed("row_id", "file_id")

    return create_files_df


def to_parquet_bytes(**columns) -> bytes:
    sink = io.BytesIO()
    pq.write_table(pa.table(columns), sink)
    return sink.getvalue()


def test_row_ids_follow_file_order_regardless_of_partitioning(spark, folder, tmp_path):
    (tmp_path / "b [1].csv").write_text(
        "n,word\n" + "".join(f"{i},NA\n" for i in range(3, 400))
    )
    (tmp_path / "a.PARQUET").write_bytes(to_parquet_bytes(n=[1, 2]))
    (tmp_path / "notes.txt").write_text("ignored")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        tables = read_landing_folder(folder, multi_line=False)
        actual = [
            row
            for df in tables.values()
            for row in collect_sorted_rows(df, "row_id", "n")
        ]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(row_id, int(n)) for row_id, n in actual] == [(i, i) for i in range(1, 400)]
    with pytest.raises(MissingInputError):
        read_landing_folder(folder / "absent")


def test_zone_preserves_run_ids_as_strings_and_prevents_path_traversal(table, folder):
    run_ids = ["", "../up", "007", "2026-01-04", "a=b%20{c}*: d"]
    df = table("run_id string", zip(run_ids))
    zone = RunZone(folder / "zone", df.schema)
    zone.write_runs(df)
    assert zone.folder.partition_values("run_id") == run_ids
    for n_cleared, run_id in enumerate(run_ids):
        assert collect_sorted_rows(zone.read()) == collect_sorted_rows(df)[n_cleared:]
        zone.replace_run(run_id, df.limit(0))
    assert zone.read().isEmpty() and folder.names() == ["zone"]


def test_write_table_does_not_overwrite_unrelated_files(spark, folder, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(TabforgeError, match="notes.txt"):
        folder.write_table(spark.range(1))
    assert folder.names() == ["notes.txt"]
