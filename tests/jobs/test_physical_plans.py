"""Test the physical plan properties that determine how jobs scale."""

import re

import pytest

from tabforge.queries import cleaning, features, profiling


@pytest.fixture
def plan_of(spark, given, capsys):
    """Return a function that explains a job, with auto-broadcast off to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def explain(job) -> str:
        job(session, str(given.path)).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job, n_shuffles",
    [
        (features.train_test_split, 0),
        (features.encode_frequency, 0),
        (features.fill_non_finite, 0),
        (cleaning.dedup_by_subset, 1),
    ],
)
def test_rows_are_shuffled_at_most_once_per_source(plan_of, job, n_shuffles):
    plan = plan_of(job)
    assert len(re.findall(r"\bExchange ", plan)) == n_shuffles
    assert not re.search("Window|Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    "job", [profiling.profile_top_values, profiling.profile_duplicate_rows]
)
def test_top_k_uses_partial_window_group_limit(plan_of, job):
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan_of(job))
