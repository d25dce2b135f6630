"""Repartitioning for high-cardinality aggregations, which have nearly as many groups as rows.

Spark runs a partial aggregation in the task that reads the rows. If few keys repeat, that task ends
up holding its entire input split, which is tens of millions of rows for well-compressed Parquet.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.execution import choose_num_partitions
from tabforge.frames import with_columns, project, summarize
from tabforge.functions.sql import is_in, quote

ROWS_PER_TASK = 500_000
SAMPLES_PER_TASK = 100
# A key is hot if it accounts for at least a quarter of a task's rows.
HOT_KEY_SAMPLE_THRESHOLD = SAMPLES_PER_TASK // 4
PARTITION_KEY = "_task_place"


def repartition_by_key(
    df: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    max_rows: int | None = None,
) -> DataFrame:
    """Repartition ``df`` so that grouping by ``keys`` needs no further shuffle.

    Targets about ``ROWS_PER_TASK`` rows per partition, estimating the row count and hot keys from
    a sample. Only hot keys are pre-aggregated before the shuffle, using ``combine``, which must
    preserve the columns. A small DataFrame is returned unchanged, and sampling is skipped if
    ``max_rows``, an upper bound on the row count, already shows that it is small.
    """
    hashable_keys = _get_repartition_keys(df, keys, max_rows)
    if not hashable_keys:
        return df
    key_hash = _hash_expr(hashable_keys)
    n_rows, hot_hashes = _estimate_size_and_hot_keys(df, key_hash)
    if n_rows <= ROWS_PER_TASK:
        return df
    if hot_hashes:
        is_hot = F.expr(key_hash).isin(hot_hashes)
        df = df.filter(~is_hot).unionByName(combine(df.filter(is_hot)))
    n_partitions = choose_num_partitions(
        df.sparkSession, n_rows, ROWS_PER_TASK // 8, ROWS_PER_TASK
    )
    return df.repartition(n_partitions, *hashable_keys)


def with_partition_key(
    df: DataFrame, keys: Sequence[str], colocate_by: str, max_rows: int | None = None
) -> DataFrame | None:
    """Add a ``PARTITION_KEY`` column, or return None if the rows will not be repartitioned.

    Rows with the same value of ``colocate_by``, one of ``keys``, share a partition key. Hot values
    would cause skew, so their rows are partitioned by all hashable keys instead.
    """
    hashable_keys = _get_repartition_keys(df, keys, max_rows)
    if quote(colocate_by) not in hashable_keys:
        return None
    key_hash = _hash_expr([quote(colocate_by)])
    _, hot_hashes = _estimate_size_and_hot_keys(df, key_hash)
    return with_columns(
        df,
        **{
            PARTITION_KEY: f"if({is_in(key_hash, hot_hashes)}, {_hash_expr(hashable_keys)}, {key_hash})"
        },
    )


def _get_repartition_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int | None
) -> list[str]:
    """Return the quoted hashable keys, or an empty list if ``df`` is streaming or known small."""
    if df.isStreaming or max_rows is not None and max_rows <= ROWS_PER_TASK:
        return []
    dtypes = dict(df.dtypes)
    return [quote(name) for name in keys if "map<" not in dtypes[name]]


def _hash_expr(exprs: Sequence[str]) -> str:
    return f"xxhash64({', '.join(exprs)})"


def _estimate_size_and_hot_keys(df: DataFrame, key_hash: str) -> tuple[int, list[int]]:
    """Sample ``df`` and return its estimated row count and the hashes of its hot keys."""
    fraction = SAMPLES_PER_TASK / ROWS_PER_TASK
    key_counts_df = summarize(
        project(df.sample(fraction, 0), key=key_hash), ["key"], n="count(*)"
    )
    n_sampled, hot_hashes = summarize(
        key_counts_df,
        n="coalesce(sum(n), 0)",
        hot=f"collect_list(key) FILTER (WHERE n >= {HOT_KEY_SAMPLE_THRESHOLD})",
    ).first()
    return round(n_sampled / fraction), hot_hashes
