"""Streaming scoring of prediction requests."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabforge.execution import collect_summary, run_in_parallel
from tabforge.frames import cast_to_schema, with_columns, create_local_df, project
from tabforge.functions.sql import literal
from tabforge.sources.storage import Folder
from tabforge.sources.zones import replace_partitions
from tabforge.streaming.upsert import start_foreach_batch

_SCHEMA = """request_id bigint, received_at timestamp, model_name string,
    status string, version_no int, stage string, prediction double, prediction_transformed double,
    reason string, payload string, outcome string, batch bigint"""
_SEEN_REQUESTS_SCHEMA = "request_id bigint, batch bigint"


@dataclass(frozen=True)
class ScoringStream:
    """Appends each request once to ``results``, under outcome=scored or outcome=rejected.

    ``score`` is the batch scoring function, with its models loaded before the stream starts.

    Requests are deduplicated against stored ids, because a watermark would drop late requests and
    streaming state would be unbounded without one. Duplicates share the same received_at, so ids
    are partitioned by received_at period and each batch reads only the periods it contains.
    """

    folder: Folder
    score: Callable[[DataFrame], DataFrame]
    period_seconds: int = 24 * 60 * 60

    def start(self, requests: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of requests."""
        return start_foreach_batch(requests, self.handle, self.folder)

    def handle(self, requests: DataFrame, batch_id: int) -> None:
        """Score a micro-batch. A replayed batch overwrites its own partitions."""
        period_expr = (
            f"coalesce(unix_seconds(received_at) DIV {self.period_seconds}, 0)"
        )
        ids = project(
            requests, ["request_id"], period=period_expr, batch=literal(batch_id)
        )
        seen_ids = (
            self._seen_ids(ids).filter(f"batch < {batch_id}").select("request_id")
        )
        new_results = self.score(requests).join(seen_ids, "request_id", "left_anti")
        output_df = cast_to_schema(
            with_columns(new_results, batch=literal(batch_id)), _SCHEMA
        )
        ids_by_period = ids.hint("rebalance", "period")
        run_in_parallel(
            self.folder.spark,
            lambda: replace_partitions(
                output_df, self.folder / "results", "outcome", "batch"
            ),
            lambda: replace_partitions(
                ids_by_period, self.folder / "seen", "period", "batch"
            ),
        )

    def results(self) -> DataFrame:
        """Return all scored and rejected requests written so far."""
        results_folder = self.folder / "results"
        results_folder.create()
        return results_folder.read_table(StructType.fromDDL(_SCHEMA))

    def _seen_ids(self, ids: DataFrame) -> DataFrame:
        """Read the stored request ids for the periods present in a batch."""
        periods = collect_summary(ids.select("period").distinct(), "periods in a batch")
        folders = (
            (self.folder / "seen").partition("period", row.period) for row in periods
        )
        paths = [folder.path for folder in folders if folder.exists()]
        if not paths:
            return create_local_df(ids.sparkSession, [], _SEEN_REQUESTS_SCHEMA)
        reader = ids.sparkSession.read.schema(_SEEN_REQUESTS_SCHEMA)
        return reader.option("basePath", (self.folder / "seen").path).parquet(*paths)
