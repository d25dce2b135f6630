"""Replay a stored table through a streaming job, for backfills and restart testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabforge.frames import with_columns
from tabforge.sources.storage import Folder


def read_file_stream(folder: Folder, schema: StructType) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a folder or its subfolders."""
    reader = folder.spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(folder.path)


def replay(
    df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    folder: Folder,
    n_batches: int = 3,
    restart_after: int = 2,
) -> None:
    """Split rows pseudo-randomly into batches and stream them, restarting the query partway.

    Replaying into the same folder again streams only the unfinished batches.
    """
    staging = folder / "outbox"
    source = folder / "inbox"
    if not source.exists():
        batch_expr = f"pmod(xxhash64(monotonically_increasing_id()), {n_batches})"
        staging.write_table(with_columns(df, delivery=batch_expr), "delivery")
        source.create()
    pending_batches = staging.partition_values("delivery")
    for batches in (pending_batches[:restart_after], pending_batches[restart_after:]):
        query = start_query(read_file_stream(source, df.schema))
        try:
            for batch in batches:
                staging.partition("delivery", batch).move_to(
                    source / f"delivery-{batch}"
                )
                query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
