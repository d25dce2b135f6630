"""Frequency and ordinal encoding of categorical columns.

Fitted codes are kept in a (column_name, category, code) table rather than a driver-side
dictionary, so there is no limit on column cardinality.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tabforge.frames import ROW_ID, with_columns, project, union_by_name
from tabforge.functions.sql import literal, quote
from tabforge.operators.counts import value_counts
from tabforge.operators.lookup import Lookup
from tabforge.operators.ordering import add_running_totals
from tabforge.sources.storage import Folder

FREQUENCY = "frequency"
NULL_CATEGORY = "nan"


@dataclass(frozen=True)
class Encoder:
    """Fitted category codes and the encoding strategy for each column.

    'frequency' maps a category to its row count, and null or unseen categories to 0. Any other
    strategy maps it to its 0-based index in sorted order, treating null as the category "nan";
    unseen categories map to null. With ``by``, codes are fitted separately for each group.
    """

    strategies: Mapping[str, str]
    by: tuple[str, ...]
    codes: Lookup | None

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace categories with their codes. Missing columns are treated as all null."""
        columns = list(dict.fromkeys([*df.columns, *self.strategies]))
        for name, strategy in self.strategies.items():
            column_expr = quote(name) if name in df.columns else "NULL"
            lookup = self.codes.narrowed(partial(self._codes_of, name))
            df = with_columns(df, _category=_category_expr(column_expr, strategy))
            df = lookup.attach(df, [*self.by, "_category"], spread_by=[ROW_ID])
            code_expr = "coalesce(_code, 0)" if strategy == FREQUENCY else "_code"
            df = with_columns(df, **{name: code_expr}).drop("_category", "_code")
        return project(df, columns)

    def save(self, folder: Folder) -> None:
        """Save the encoder for :meth:`load`."""
        if self.codes:
            (folder / "codes").write_table(self.codes.table)
        folder.write_json(
            "encoder", {"strategies": dict(self.strategies), "by": self.by}
        )

    @classmethod
    def load(cls, folder: Folder) -> "Encoder":
        """Load an encoder written by :meth:`save`."""
        metadata = folder.require_json("encoder")
        codes = (
            Lookup.of_stored((folder / "codes").read_table())
            if metadata["strategies"]
            else None
        )
        return cls(metadata["strategies"], tuple(metadata["by"]), codes)

    def _codes_of(self, name: str, codes_df: DataFrame) -> DataFrame:
        column_codes_df = codes_df.filter(f"column_name = {literal(name)}")
        return project(column_codes_df, self.by, _category="category", _code="code")


def fit_encoder(
    df: DataFrame, strategies: Mapping[str, str], by: Sequence[str] = ()
) -> Encoder:
    """Fit category codes for the given columns, skipping any that are missing from ``df``."""
    strategies = {
        name: strategy for name, strategy in strategies.items() if name in df.columns
    }
    frequency_exprs, ordinal_exprs = {}, {}
    for name, strategy in strategies.items():
        (frequency_exprs if strategy == FREQUENCY else ordinal_exprs)[name] = (
            _category_expr(quote(name), strategy)
        )

    keys, code_dfs = [*by, "column_name"], []
    if frequency_exprs:
        counts_df = value_counts(df, frequency_exprs, by).filter("value IS NOT NULL")
        code_dfs.append(project(counts_df, keys, category="value", code="n"))
    if ordinal_exprs:
        distinct_df = with_columns(value_counts(df, ordinal_exprs, by), n="1L")
        ranked_df = add_running_totals(distinct_df, keys, "value", ["n"])
        code_dfs.append(
            project(ranked_df, keys, category="value", code="n_through - 1")
        )
    return Encoder(
        strategies, tuple(by), Lookup.of(union_by_name(code_dfs)) if code_dfs else None
    )


def _category_expr(column_expr: str, strategy: str) -> str:
    string_expr = f"string({column_expr})"
    return (
        string_expr
        if strategy == FREQUENCY
        else f"coalesce({string_expr}, {literal(NULL_CATEGORY)})"
    )
