"""Tests for shuffle behavior and edge cases in rank correlations."""

import pytest
from tabforge.operators import lookup
from tests.compare import collect_sorted_rows


@pytest.fixture(params=[0, lookup.BROADCAST_BYTES], ids=["shuffled", "broadcast"])
def any_route(request, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", request.param)


def test_precomputed_key_counts_salt_hot_key_without_shuffling_key_hash(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 100)
    df = spark.range(1000).selectExpr("id", "if(id < 800, 0, id) AS key")
    value_lookup = lookup.Lookup(
        spark.range(900).selectExpr("id AS key", "-id AS value"), is_small=False
    )
    key_counts_df = df.groupBy("key").count().toDF("key", "n")
    joined_df = value_lookup.attach(df, ["key"], ["id"], key_counts_df)
    expected = [(i, 0 if i < 800 else -i if i < 900 else None) for i in range(1000)]
    assert collect_sorted_rows(joined_df, "id", "value") == expected
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan and "_key_hash" not in plan
