"""Tests for checkpoint directory resolution and DataFrame materialization."""

from types import SimpleNamespace

import pytest

from tabforge.errors import TabforgeError
from tabforge.execution import materialize_counted, get_shared_dir


def make_stub_session(master: str, conf: dict):
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_uses_configured_cluster_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        get_shared_dir(session)
        == session.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )


def test_only_local_session_falls_back_to_temp_dir():
    session = make_stub_session("local[2]", {})
    assert (
        get_shared_dir(session)
        == get_shared_dir(session)
        == session.sparkContext.getCheckpointDir()
    )
    with pytest.raises(TabforgeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn", {}))


def test_materialized_df_is_unaffected_by_source_overwrite(spark, folder):
    materialized_df, n_rows = materialize_counted(folder.write_table(spark.range(50)))
    folder.write_table(spark.range(0))
    assert materialized_df.count() == n_rows == 50
