"""Run NumPy in Spark tasks: convert Arrow batches to matrices and aggregate partial sums."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tabforge.errors import SummaryTooLargeError
from tabforge.frames import summarize

# Up to this many values across all tasks are summed on the driver without an extra shuffle.
MAX_UNMERGED_NUMBERS = 2_000_000


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` using temporary column names, since it fails on names with a dot."""
    names = df.columns
    temp_df = df.toDF(*(f"column_{index}" for index in range(len(names))))
    return temp_df.mapInArrow(
        lambda batches: func(b.rename_columns(names) for b in batches), schema
    )


def to_matrix(batch: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert the given columns to a rows-by-columns matrix of doubles. Nulls become NaN."""
    matrix = np.empty((batch.num_rows, len(columns)))
    for index, name in enumerate(columns):
        matrix[:, index] = batch.column(name).to_numpy(zero_copy_only=False)
    return matrix


def collect_matrix(df: DataFrame, description: str, limit: int) -> np.ndarray:
    """Collect a numeric DataFrame as a matrix, raising an error if it exceeds ``limit`` rows."""
    arrow_table = df.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit:
        raise SummaryTooLargeError(f"more than {limit:,} {description}")
    return to_matrix(arrow_table, df.columns)


def iter_row_blocks(matrix: np.ndarray, block_size: int) -> Iterator[np.ndarray]:
    """Iterate over a matrix in blocks of rows so that intermediate arrays fit in the CPU cache."""
    return (
        matrix[start : start + block_size]
        for start in range(0, len(matrix), block_size)
    )


def sum_over_rows(
    df: DataFrame,
    partial_sum: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
    n_partitions: int | None = None,
) -> np.ndarray:
    """Sum the fixed-shape array ``partial_sum(matrix)`` over all batches of a DataFrame.

    Each task emits one array. Unless ``n_partitions`` shows that their total size is small, Spark
    sums them element-wise first, so the collected result does not grow with the data.
    """
    columns, size = df.columns, int(np.prod(shape))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += partial_sum(to_matrix(batch, columns))
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": total.ravel()[nonzero_indices]}
        )

    partials_df = map_batches(df, sum_partition, "cell bigint, amount double")
    if n_partitions is None or n_partitions * size > MAX_UNMERGED_NUMBERS:
        partials_df = summarize(partials_df, ["cell"], amount="sum(amount)")
    sums = partials_df.toArrow()
    return np.bincount(
        sums["cell"].to_numpy(), sums["amount"].to_numpy(), size
    ).reshape(shape)
