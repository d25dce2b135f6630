"""Tests that high-cardinality aggregations limit the rows per task, even with a hot key."""

import pytest

from tabforge.operators.cleaning import CleaningRules, fit_cleaning, group_sources
from tabforge.operators.dedup import drop_duplicates, deduplicate_by_key
from tabforge.operators.keys import compute_key_coverage
from tests.compare import collect_sorted_rows
from tests.metrics import get_max_task_shuffle_read_rows, run_and_capture_stages

ROWS_PER_TASK = 200


@pytest.fixture
def answers(table):
    """Return 1,500 rows with unique IDs, then 900 with one hot ID and 600 with a null ID."""
    unique_key_rows = [("s", str(i), "q", "first") for i in range(1, 1501)]
    hot_key_rows = [
        ("s", "0", f"q{i % 3}", "first" if i < 3 else "later") for i in range(900)
    ]
    null_key_rows = [("s", None, "q", None)] * 600
    schema = "source_file string, id string, question string, note string"
    return table(schema, unique_key_rows + hot_key_rows + null_key_rows)


@pytest.fixture
def in_bounded_tasks(spark, monkeypatch):
    """Return a function that collects a DataFrame and checks the per-task shuffle read limit."""
    monkeypatch.setattr("tabforge.operators.spreading.ROWS_PER_TASK", ROWS_PER_TASK)

    def collect(df):
        rows, stages = run_and_capture_stages(spark, lambda: collect_sorted_rows(df))
        assert 0 < get_max_task_shuffle_read_rows(spark, stages) <= ROWS_PER_TASK
        return rows

    return collect


def test_key_coverage_limits_rows_per_task(in_bounded_tasks, answers, table):
    spine_df = table("id string", [("0",), ("007",), ("9999",)])
    coverage_df = compute_key_coverage(
        spine_df, {"t": answers}, "id", {"t": "question"}
    )
    assert in_bounded_tasks(coverage_df) == [("t", "s", 3000, 600, 1501, 897, 2, 1)]


def test_deduplicate_by_key_limits_rows_per_task(in_bounded_tasks, answers):
    deduplicated_rows = in_bounded_tasks(
        deduplicate_by_key(answers, ["id"], count_as="n")
    )
    assert deduplicated_rows[:1500] == [
        (i, "s", str(i), "q", "first", 1) for i in range(1, 1501)
    ]
    assert deduplicated_rows[1500:] == [
        (1501, "s", "0", "q0", "first", 900),
        (2401, "s", None, "q", None, 600),
    ]


def test_cleaning_limits_rows_per_task(in_bounded_tasks, answers):
    tables = {"t": answers}
    (group,) = group_sources(
        tables, fit_cleaning(tables, CleaningRules(protect_columns=("id",)))
    )
    retained_row_ids = [row[0] for row in in_bounded_tasks(group.clean())]
    assert retained_row_ids == [*range(1, 1507), 2401]


def test_drop_duplicates_colocates_rows_by_id_except_hot_keys(in_bounded_tasks, table):
    keyed_rows = [(str(i), f"q{j}") for i in range(500) for j in range(3)]
    null_key_rows = [(None, f"q{j}") for j in range(900)]
    df = table(
        "id string, question string",
        keyed_rows + null_key_rows + keyed_rows[3:60] + keyed_rows[:1] * 600,
    )
    deduplicated_df = drop_duplicates(df, together="id")
    assert in_bounded_tasks(deduplicated_df) == [
        (i, *row) for i, row in enumerate(keyed_rows + null_key_rows, start=1)
    ]
    id_partition_pairs = set(
        deduplicated_df.selectExpr("id", "spark_partition_id()").collect()
    )
    assert sum(pair.id not in (None, "0") for pair in id_partition_pairs) == 499
