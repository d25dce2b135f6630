"""Exactly-once upserts of micro-batches into a Parquet table."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabforge.frames import union_by_name
from tabforge.sources.storage import Folder, TempFolders

ALWAYS_REWRITE_BYTES = 128 * 1024 * 1024
MAX_PENDING_SHARE = 0.25
MAX_PENDING_BATCHES = 64


def start_foreach_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, int], None], folder: Folder
) -> StreamingQuery:
    """Run ``handler`` on each micro-batch, resuming from the checkpoint in ``folder`` if any."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", (folder / "progress").path
    )
    return writer.foreachBatch(handler).start()


@dataclass(frozen=True)
class UpsertTable:
    """A table reduced to one row per key by ``merge``, which must accept its own output as input.

    Small tables are rewritten on every batch. Large tables use merge-on-read: batches are stored
    as separate parts until compaction, so write cost scales with batch size, not table size.
    Each batch is written to a new folder and then committed by updating a pointer.

    Superseded parts are retained for one more batch to protect in-flight readers, then deleted
    by the instance that wrote them. Only a restart leaves orphaned parts.
    """

    folder: Folder
    merge: Callable[[DataFrame], DataFrame]
    _own: TempFolders = field(
        default_factory=TempFolders, init=False, repr=False, compare=False
    )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table. Replaying a committed batch is a no-op."""
        state = self.folder.read_json("table")
        if state and batch_id <= state["parts"][-1]["batch_id"]:
            return
        previous_parts = parts = state["parts"] if state else []
        if parts and _needs_compaction([part["bytes"] for part in parts]):
            df, parts = union_by_name([df, self._stored(state)]), []
        name = self._own.make(self.folder, f"batch-{batch_id}")
        target = self.folder / name
        schema = target.write_table(self.merge(df)).schema
        parts = [
            *parts,
            {"batch_id": batch_id, "name": name, "bytes": target.size_bytes()},
        ]
        self.folder.write_json("table", {"parts": parts, "schema": schema.jsonValue()})
        self._own.keep_only({part["name"] for part in [*previous_parts, *parts]})

    def read(self) -> DataFrame | None:
        """Read the table as of the last committed batch, or return None before the first commit."""
        state = self.folder.read_json("table")
        if state is None:
            return None
        df = self._stored(state)
        return df if len(state["parts"]) == 1 else self.merge(df)

    def _stored(self, state: dict) -> DataFrame:
        paths = [(self.folder / part["name"]).path for part in state["parts"]]
        return self.folder.spark.read.schema(
            StructType.fromJson(state["schema"])
        ).parquet(*paths)


def _needs_compaction(part_sizes: list[int]) -> bool:
    base_size, *pending_sizes = part_sizes
    return (
        base_size <= ALWAYS_REWRITE_BYTES
        or sum(pending_sizes) >= MAX_PENDING_SHARE * base_size
        or len(pending_sizes) >= MAX_PENDING_BATCHES
    )
