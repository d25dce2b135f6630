"""Shared helpers for corpus operators: text UDFs, document keys, folds and sampling."""

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tabforge.execution import collect_summary, choose_num_partitions
from tabforge.frames import create_local_df
from tabforge.llm.arrays import lengths_to_offsets
from tabforge.operators.lookup import Lookup

SLICE_BYTES = 1 << 20
TEXT_BYTES = "64 + coalesce(octet_length(text), 0)"

# Identifies documents even with null or duplicate ids. Only exact duplicates share a key.
DOCUMENT_KEY = "concat_ws(':', doc_id, hex(xxhash64(text)))"


def text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(start index, slice)`` pairs of about ``slice_bytes`` each.

    Texts are never split, and nulls are replaced with empty strings.
    """
    texts = texts.fill_null("")
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1,
        )
        yield start, texts[start:stop]
        start = stop


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to each slice from :func:`text_slices`."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in text_slices(batch, slice_bytes):
                yield func(texts).cast(arrow_type)

    return F.arrow_udf(apply_to_slices, spark_type)


def expand_struct(struct_col: Column) -> Column:
    """Expand an expensive struct into columns so that downstream filters cannot re-evaluate it."""
    return F.inline(F.array(struct_col))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and broadcast it if small, to avoid shuffling texts in a join."""
    lookup = Lookup.of(df)
    return F.broadcast(lookup.table) if lookup.is_small else lookup.table


def coalesce_for_write(df: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce to the partition count needed for ``max_rows`` narrow rows, to avoid small files."""
    return df.coalesce(
        choose_num_partitions(df.sparkSession, max_rows, 100_000, 2_000_000)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def in_fold(n_folds: int, fold: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return F.expr(f"crc32(string(doc_id)) % {n_folds} <=> {fold}")


def bounded_sample(
    df: DataFrame, label: str, budget: int, cost: str = TEXT_BYTES
) -> DataFrame:
    """Return a deterministic sample with a total ``cost`` of at most ``budget`` per non-null label.

    Rows are hashed into buckets of geometrically increasing size, and each bucket that fits the
    remaining budget is selected. A label that is within budget therefore keeps all its rows.
    """
    bucket = unique_column_name(df, "lot")
    hash_sql = f"shiftrightunsigned(xxhash64(doc_id, {cost}), 24) + 1"
    bucketed = df.where(F.col(label).isNotNull()).withColumn(
        bucket, F.expr(f"int(8 * log2({hash_sql}))")
    )
    totals = collect_summary(
        bucketed.groupBy(label, bucket).agg(F.sum(F.expr(cost))), "sampling lots"
    )
    used_budget, selected = Counter(), []
    for label_value, bucket_id, bucket_cost in sorted(totals):
        if used_budget[label_value] + bucket_cost <= budget:
            used_budget[label_value] += bucket_cost
            selected.append((label_value, bucket_id))
    schema = f"{label} {df.schema[label].dataType.simpleString()}, {bucket} int"
    selected_df = F.broadcast(create_local_df(df.sparkSession, selected, schema))
    return bucketed.join(selected_df, [label, bucket], "semi").drop(bucket)
