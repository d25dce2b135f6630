"""Streaming validation using the same rules as batch validation."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabforge.frames import SOURCE, summarize
from tabforge.operators.validation import (
    ValidationRules,
    count_failures,
    evaluate_failure_counts,
)
from tabforge.sources.storage import Folder
from tabforge.streaming.upsert import UpsertTable, start_foreach_batch


@dataclass(frozen=True)
class ValidationStream:
    """Maintains a stored report of failure counts and pass/fail status for each source."""

    folder: Folder
    rules: ValidationRules

    @cached_property
    def report(self) -> UpsertTable:
        """One row per source, rule and column, with n_rows, n_failed and passed."""
        return UpsertTable(self.folder / "report", self._merge)

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of raw rows."""
        return start_foreach_batch(stream_df, self.handle, self.folder)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Validate a micro-batch and upsert its failure counts into the report."""
        self.report.upsert(count_failures(batch_df, self.rules), batch_id)

    def _merge(self, counts: DataFrame) -> DataFrame:
        keys = [SOURCE, "rule_name", "column_name"]
        totals = summarize(counts, keys, n_rows="sum(n_rows)", n_failed="sum(n_failed)")
        return evaluate_failure_counts(totals, self.rules)
