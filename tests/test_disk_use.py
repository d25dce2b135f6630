"""Tests for shuffle file cleanup after steps complete."""

import time
from contextlib import ExitStack
from pathlib import Path

from tabforge.execution import SHUFFLE_CLEANUP_SETTING, shuffles_freed


def list_shuffle_files(spark) -> set[Path]:
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for local_dir in disk_manager.localDirsString()
        for file in Path(local_dir).rglob("shuffle_*.data")
    }


def test_cleanup_setting_is_restored_when_last_overlapping_context_exits(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with ExitStack() as outer_stack:
        outer_stack.enter_context(shuffles_freed(spark))
        with shuffles_freed(spark):
            outer_stack.close()
            assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
