"""Deduplicate rows, keeping the first occurrence (the row with the lowest row id).

Aggregations are used instead of window functions, so each task reduces a hot key to one row before
the shuffle, and the result does not depend on physical row order or partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabforge.frames import ROW_ID, with_columns, project, summarize
from tabforge.functions.sql import quote
from tabforge.operators.spreading import (
    PARTITION_KEY,
    repartition_by_key,
    with_partition_key,
)


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    count_as: str | None = None,
    max_rows: int | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Return the first row for each key, treating null keys as equal.

    ``count_as`` names an optional output column holding each key's row count. Spark sorts each
    task's rows by the keys, which is fastest with the highest-cardinality key first.

    ``max_rows`` is passed to :func:`repartition_by_key`, which limits the rows per task. Rows are
    partitioned by all keys, or by the subset given in ``spread_by``.
    """
    value_cols = [name for name in df.columns if name != ROW_ID and name not in keys]
    input_df = with_columns(df, **{count_as: "1L"}) if count_as else df
    count_agg = {count_as: f"coalesce(sum({quote(count_as)}), 0)"} if count_as else {}
    agg_exprs = {ROW_ID: f"min({ROW_ID})", **count_agg}
    if value_cols:
        agg_exprs["_first"] = (
            f"min_by(struct({', '.join(map(quote, value_cols))}), {ROW_ID})"
        )

    def keep_first(rows_df: DataFrame) -> DataFrame:
        agg_df = summarize(rows_df, keys, **agg_exprs)
        flat_df = with_columns(
            agg_df, **{name: f"_first.{quote(name)}" for name in value_cols}
        )
        return project(flat_df, input_df.columns)

    return keep_first(
        repartition_by_key(input_df, spread_by or keys, keep_first, max_rows)
    )


def drop_duplicates(
    df: DataFrame,
    subset: Sequence[str] | None = None,
    group_cols: Sequence[str] = (),
    max_rows: int | None = None,
    together: str | None = None,
) -> DataFrame:
    """Deduplicate on ``subset`` (default: all columns except the row id), keeping the first row.

    Columns in ``subset`` that ``df`` lacks are ignored. Rows that differ in ``group_cols`` are
    never duplicates. If ``together`` is a deduplication key and ``df`` is large, rows with the same
    value in that column are colocated in one partition.
    """
    columns = [name for name in df.columns if name not in (ROW_ID, *group_cols)]
    subset_cols = [name for name in subset or () if name in columns]
    keys = [*(subset_cols or columns), *group_cols]
    keyed_df = (
        with_partition_key(df, keys, together, max_rows) if together in keys else None
    )
    if keyed_df is None:
        return deduplicate_by_key(df, keys, max_rows=max_rows)
    return deduplicate_by_key(
        keyed_df, [*keys, PARTITION_KEY], max_rows=max_rows, spread_by=[PARTITION_KEY]
    ).drop(PARTITION_KEY)
