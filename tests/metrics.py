"""Helpers for capturing Spark stage and shuffle metrics in tests."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def run_and_capture_stages(
    spark: SparkSession, action: Callable
) -> tuple[object, list]:
    """Call ``action()`` and return its result along with the Spark stages it ran."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        result = action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    return result, [
        jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


def count_shuffle_write_rows(stages: list) -> int:
    """Return the total number of shuffle records written by the stages."""
    return sum(stage.shuffleWriteRecords() for stage in stages)


def get_max_task_shuffle_read_rows(spark: SparkSession, stages: list) -> int:
    """Return the maximum number of shuffle records read by a single task in the stages."""
    store = spark.sparkContext._jsc.sc().statusStore()
    task_lists = (
        store.taskList(stage.stageId(), stage.attemptId(), 10_000) for stage in stages
    )
    task_metrics = (
        tasks.apply(i).taskMetrics()
        for tasks in task_lists
        for i in range(tasks.size())
    )
    return max(
        metrics.get().shuffleReadMetrics().recordsRead() for metrics in task_metrics
    )
