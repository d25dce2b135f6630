"""Test datasets: directories of tables accessed through Spark jobs, DuckDB and pandas."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tabforge.queries.domain import RAW_TABLES, SCHEMAS, VALUE_COLUMNS

# Synthetic string values that are easy to mishandle.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "nan",
    "Not Available",
    "not available",
    "12D",
    " 7 ",
    "1e2",
    "-0",
    "-inf",
    'a "quoted", back\\slash',
    "two\r\nlines\rand\nmore",
    "it's ${HOME}",
    "Ünï 😀 ﬁ",
]
EDGE_CASE_NUMBERS = [float("nan"), float("inf"), float("-inf"), 0.0, -0.0]

# Small jobs are dominated by Spark scheduling overhead, so run several concurrently.
_THREAD_POOL = ThreadPoolExecutor(5)


class Dataset:
    """A directory of input tables, with a cached result for each job."""

    def __init__(self, spark, path: Path, output_dir: Path):
        self.spark = spark
        self.path = path
        self._outputs = output_dir
        self._jobs = {}
        self._duckdb = duckdb.connect()
        for name in SCHEMAS:
            self._duckdb.execute(f"CREATE VIEW {name} AS FROM '{path / name}.parquet'")

    def start(self, *jobs) -> None:
        """Submit jobs to run in the background, skipping any already submitted."""
        for job in jobs:
            if job not in self._jobs:
                self._jobs[job] = _THREAD_POOL.submit(self.run, job)

    def result(self, job) -> pa.Table:
        self.start(job)
        return self._jobs[job].result()

    def frame(self, job, index=None) -> pd.DataFrame:
        """Return a job's result as a pandas DataFrame. ``index`` must be a unique key."""
        pdf = self.result(job).to_pandas()
        return (
            pdf.set_index(index, verify_integrity=True).sort_index() if index else pdf
        )

    def sql(self, statement: str) -> pa.Table:
        return pa.table(self._duckdb.sql(statement))

    def table(self, name: str) -> pd.DataFrame:
        """Read an input table, sorted by its first column."""
        table = pq.read_table(f"{self.path / name}.parquet").to_pandas()
        return table.sort_values(table.columns[0], ignore_index=True)

    def complete_rows(self, split: str = "train", run_index: int = -1) -> pd.DataFrame:
        """Return a split's all-finite feature rows for one run (the latest by default)."""
        rows = self.table("feature_rows").set_index("row_id")
        rows = rows[
            (rows.run_id == sorted(set(rows.run_id))[run_index])
            & (rows.split_name == split)
        ]
        values = rows[list(VALUE_COLUMNS)]
        return values[np.isfinite(values).all(axis=1)]

    def stored(self, job) -> Path:
        """Wait for a job to finish and return the directory it wrote."""
        self.result(job)
        (folder,) = (self._outputs / job.__name__).iterdir()
        return folder

    def run(self, job) -> pa.Table:
        """Run a job synchronously without caching. Reruns use the same output directory."""
        writes_output = "out_dir" in inspect.signature(job).parameters
        options = (
            {"out_dir": str(self._outputs / job.__name__)} if writes_output else {}
        )
        return job(self.spark, str(self.path), **options).toArrow()


def write_dirty_copy(source: Path, target: Path, seed: int = 7) -> None:
    """Copy the tables in random row order, injecting nulls, edge-case values and duplicates."""
    rng = np.random.default_rng(seed)
    # One bad value invalidates a whole example or model, so these tables use lower rates.
    dirty_rates = {"feature_rows": 0.01, "logged_predictions": 0.004}
    # Rows that share an id must remain exact duplicates.
    dirty_rates |= {"score_requests": 0, "stage_changes": 0}
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        _inject_dirty_values(
            rows, _value_fields(name, table), dirty_rates.get(name, 0.06), rng
        )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )


def write_null_copy(source: Path, target: Path, n_rows: int) -> None:
    """Copy the first ``n_rows`` of each source file or table, with all value columns null."""
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        rows_by_source = {}
        for row in table.to_pylist():
            rows_by_source.setdefault(row.get("source_file"), []).append(row)
        nulls = dict.fromkeys(field.name for field in _value_fields(name, table))
        rows = [
            row | nulls for rows in rows_by_source.values() for row in rows[:n_rows]
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )


def _value_fields(name: str, table: pa.Table) -> list[pa.Field]:
    """Return the unconstrained value fields, which come last in every schema."""
    offsets = {
        "feature_rows": 3,
        "logged_predictions": 6,
        "score_requests": 2,
        "stage_changes": 3,
    }
    return list(table.schema)[
        2 if name in RAW_TABLES else offsets.get(name, table.num_columns) :
    ]


def _inject_dirty_values(
    rows: list[dict], fields: list[pa.Field], rate: float, rng
) -> None:
    for field in fields:
        edge_cases = (
            EDGE_CASE_STRINGS if field.type == pa.string() else EDGE_CASE_NUMBERS
        )
        for row_index in np.flatnonzero(rng.random(len(rows)) < rate):
            value = edge_cases[rng.integers(len(edge_cases))]
            rows[row_index][field.name] = None if rng.random() < 0.5 else value
    for row_index in np.flatnonzero(rng.random(len(rows)) < rate):
        rows[row_index].update(
            {field.name: rows[row_index - 1][field.name] for field in fields}
        )
