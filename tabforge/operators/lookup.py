"""Skew-tolerant left joins against a lookup table with one row per key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType

from tabforge.execution import materialize, materialize_counted
from tabforge.frames import column_types, with_columns, project, summarize
from tabforge.functions.sql import quote, sum_of

BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_SALT = 1_000_000
MAX_SALTED_KEYS = 1_000_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table that uses a broadcast join if small and a shuffle join otherwise."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Create a lookup by materializing ``df`` and estimating its size."""
        materialized_df, size_bytes = materialize_counted(df, _row_size_expr(df))
        return cls(materialized_df, size_bytes <= BROADCAST_BYTES)

    @classmethod
    def of_stored(cls, df: DataFrame) -> "Lookup":
        """Create a lookup without materializing ``df``, which should be cheap to re-read."""
        size_bytes = (
            summarize(df, size=f"coalesce(sum({_row_size_expr(df)}), 0)").first().size
        )
        return cls(df, size_bytes <= BROADCAST_BYTES)

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Apply a filter or projection, keeping the join strategy since the table cannot grow."""
        return Lookup(transform(self.table), self.is_small)

    def attach(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        spread_by: Sequence[str],
        key_counts: DataFrame | None = None,
    ) -> DataFrame:
        """Left-join the lookup onto ``df``, salting hot keys by the ``spread_by`` columns.

        The ``spread_by`` columns should vary within a join key. If no key is null, pass
        ``key_counts`` (each key with its row count ``n``) to avoid counting rows by key hash and
        shuffling that hash. Spark then sorts by the keys themselves, which is fastest with the
        highest-cardinality key first.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), list(join_keys), "left")
        if key_counts is not None:
            return _salted_join(df, self.table, join_keys, spread_by, key_counts)
        key_hash = f"xxhash64({', '.join(map(quote, join_keys))})"
        df, lookup_df = (
            with_columns(side_df, _key_hash=key_hash) for side_df in (df, self.table)
        )
        counts_df = summarize(df, ["_key_hash"], n="count(*)")
        return _salted_join(
            df, lookup_df, ["_key_hash", *join_keys], spread_by, counts_df
        ).drop("_key_hash")


def _row_size_expr(df: DataFrame) -> str:
    """Return a SQL expression estimating a row's size in a hash table, in bytes."""
    size_exprs = (
        _cell_size_expr(quote(name), dtype) for name, dtype in column_types(df).items()
    )
    return f"32L + {sum_of(size_exprs)}"


def _cell_size_expr(cell: str, kind: DataType) -> str:
    if isinstance(kind, NumericType):
        return "8"
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return f"24 + 8L * coalesce(array_size({cell}), 0)"
    return f"16L + coalesce(octet_length(string({cell})), 0)"


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    counts_df: DataFrame,
) -> DataFrame:
    """Left-join with hot keys salted across tasks, replicating only those keys' lookup rows.

    ``counts_df`` holds the row count ``n``, grouped by some or all of the join keys.
    """
    count_keys = [name for name in counts_df.columns if name != "n"]
    salt_counts_df = project(counts_df, count_keys, _salts=f"ceil(n / {ROWS_PER_SALT})")
    hot_keys_df = materialize(
        salt_counts_df.filter("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        return with_columns(
            side_df.join(F.broadcast(hot_keys_df), count_keys, "left"), _salt=salt_expr
        ).drop("_salts")

    row_hash = f"xxhash64({', '.join(map(quote, spread_by))})"
    salted_df = add_salt(df, f"pmod({row_hash}, coalesce(_salts, 1))")
    replicated_df = add_salt(
        lookup_df, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )
    return salted_df.join(
        replicated_df.hint("merge"), [*join_keys, "_salt"], "left"
    ).drop("_salt")
