"""Streaming ingestion of landing files."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabforge.execution import run_in_parallel
from tabforge.frames import with_columns, project, summarize
from tabforge.functions.sql import literal
from tabforge.sources.landing import FILE_FORMAT, ingestible, manifest_entries
from tabforge.sources.storage import Folder
from tabforge.sources.zones import RUN_ID, replace_partitions
from tabforge.streaming.upsert import UpsertTable, start_foreach_batch


@dataclass(frozen=True)
class IngestStream:
    """Appends files to ``raw`` and ``manifest`` by run, and maintains a summary per drop.

    No watermark is used, so late-arriving files always count toward their drop.
    """

    folder: Folder

    @cached_property
    def drops(self) -> UpsertTable:
        """Per-drop ingested and ignored file counts, bytes ingested, and first and last arrival."""
        return UpsertTable(self.folder / "drops", _merge_drops)

    def start(self, files: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of landing files."""
        return start_foreach_batch(files, self.handle, self.folder)

    def handle(self, files: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently. A replayed batch overwrites its own partitions."""

        def write_batch(table_name: str, df: DataFrame) -> None:
            df = with_columns(df, batch=literal(batch_id))
            replace_partitions(df, self.folder / table_name, RUN_ID, "batch")

        is_ingestible = f"{FILE_FORMAT} IS NOT NULL"
        file_stats = project(
            files,
            ["drop_id"],
            n_ingested=f"bigint({is_ingestible})",
            n_ignored=f"bigint(NOT {is_ingestible})",
            total_bytes=f"if({is_ingestible}, length(file_bytes), 0L)",
            first_arrived_at=f"if({is_ingestible}, arrived_at, NULL)",
            last_arrived_at=f"if({is_ingestible}, arrived_at, NULL)",
        )
        run_in_parallel(
            self.folder.spark,
            lambda: write_batch("raw", ingestible(files)),
            lambda: write_batch("manifest", manifest_entries(ingestible(files))),
            lambda: self.drops.upsert(file_stats, batch_id),
        )


def _merge_drops(tallies: DataFrame) -> DataFrame:
    return summarize(
        tallies,
        ["drop_id"],
        n_ingested="sum(n_ingested)",
        n_ignored="sum(n_ignored)",
        total_bytes="sum(total_bytes)",
        first_arrived_at="min(first_arrived_at)",
        last_arrived_at="max(last_arrived_at)",
    )
