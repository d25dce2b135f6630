"""Spark execution helpers: shared storage, checkpoints, bounded collects and concurrency."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tabforge.errors import SummaryTooLargeError, TabforgeError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_SUMMARY_ROWS = 100_000
MAX_CONCURRENT_JOBS = 8

_checkpoint_setup_lock = threading.Lock()
_shuffle_cleanup_lock = threading.Lock()
_saved_cleanup_settings: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp dir."""
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
        if not shared_dir:
            if sc.master.split("[")[0] != "local":
                raise TabforgeError(
                    f"set {CHECKPOINT_SETTING} to a folder on shared storage"
                )
            shared_dir = tempfile.mkdtemp(prefix="tabforge-")
        if not checkpoint_dir:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory for a job's output."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to a reliable checkpoint, which survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_counted(frame: DataFrame, per_row: str = "1") -> tuple[DataFrame, int]:
    """Run :func:`materialize` and compute the row count, or sum of ``per_row``, in the same job."""
    return store_and_count(frame, materialize, per_row)


def store_and_count(
    frame: DataFrame, store: Callable[[DataFrame], DataFrame], per_row: str = "1"
) -> tuple[DataFrame, int]:
    """Return the result of ``store(frame)`` and the sum of ``per_row`` over the stored rows."""
    observation = Observation()
    stored_df = store(
        frame.observe(observation, F.expr(f"coalesce(sum({per_row}), 0) AS total"))
    )
    return stored_df, observation.get["total"]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block, e.g. for an iterative fit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in the block as soon as that query finishes.

    Otherwise they accumulate until garbage collection triggers cleanup. Blocks may overlap across
    threads; the last one to exit restores the session's original setting.
    """
    with _shuffle_cleanup_lock:
        saved_settings = _saved_cleanup_settings.setdefault(spark, [])
        saved_settings.append(spark.conf.get(SHUFFLE_CLEANUP_SETTING, "false"))
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, saved_settings.pop())


def collect_summary(
    frame: DataFrame, description: str, limit: int = MAX_SUMMARY_ROWS
) -> list[Row]:
    """Collect a small result, such as per-column statistics; raise if it exceeds ``limit`` rows."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise SummaryTooLargeError(f"more than {limit:,} {description}")
    return rows


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def map_in_parallel(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Apply ``job`` to each item concurrently using :func:`run_in_parallel`."""
    return run_in_parallel(spark, *(lambda item=item: job(item) for item in items))


def choose_num_partitions(
    spark: SparkSession, n_rows: int, fewest: int, most: int
) -> int:
    """Return a partition count that targets at most ``most`` rows per partition.

    Partitions are added to use idle cores, down to roughly ``fewest`` rows each.
    """
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / fewest)
    )
    return max(1, target_parallelism, math.ceil(n_rows / most))
