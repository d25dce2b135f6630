"""Incrementally maintain a pivoted table from long-format rows that may arrive out of order."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabforge.errors import RecipeError
from tabforge.frames import ROW_ID, SOURCE, project, summarize
from tabforge.functions.sql import literal, quote
from tabforge.operators.assembly import (
    JoinStrategy,
    Pivot,
    measure_cells,
    with_join_key,
)
from tabforge.sources.storage import Folder
from tabforge.streaming.upsert import UpsertTable, start_foreach_batch


@dataclass(frozen=True)
class PivotStream:
    """Upserts long-format rows into one wide row per source and join key.

    Each value is stored with its source row id in ``<column>_row_id``. It is replaced only by a
    value with a lower row id, so the result is independent of arrival order.
    """

    folder: Folder
    strategy: JoinStrategy
    pivot: Pivot

    def __post_init__(self) -> None:
        if not self.pivot.columns:
            raise RecipeError("a streamed pivot needs its columns declared")

    @cached_property
    def table(self) -> UpsertTable:
        """The wide table. n_answers counts the valid input rows aggregated into each row."""
        return UpsertTable(self.folder / "wide", self._merge)

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of long-format rows."""
        return start_foreach_batch(stream_df, self.handle, self.folder)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, mapping each long-format row to a wide row with a single value."""
        columns = {"n_answers": "1L"}
        for measure, name in self.pivot.columns.items():
            columns[name] = f"if(measure = {literal(measure)}, value, NULL)"
            columns[f"{name}_row_id"] = (
                f"if(measure = {literal(measure)}, {ROW_ID}, NULL)"
            )
        cells = measure_cells(
            with_join_key(batch_df, self.strategy), self.pivot, self._keys
        )
        self.table.upsert(project(cells, self._keys, **columns), batch_id)

    @property
    def _keys(self) -> list[str]:
        return [SOURCE, self.strategy.key_column]

    def _merge(self, df: DataFrame) -> DataFrame:
        agg_exprs = {"n_answers": "sum(n_answers)"}
        for name in self.pivot.columns.values():
            row_id_col = f"{name}_row_id"
            agg_exprs[name] = f"min_by({quote(name)}, {quote(row_id_col)})"
            agg_exprs[row_id_col] = f"min({quote(row_id_col)})"
        return summarize(df, self._keys, **agg_exprs)
