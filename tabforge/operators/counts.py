"""Unpivot and value count helpers shared by profiling, cleaning and drift detection.

Counts are partially aggregated within each task, so even a heavily skewed value is shuffled only
once per task. Downstream steps operate on distinct values rather than rows.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from tabforge.frames import (
    SOURCE,
    TABLE,
    Tables,
    data_columns,
    project,
    union_by_name,
    union_tables,
    summarize,
)
from tabforge.functions.cells import as_number, finite, number
from tabforge.functions.sql import array, literal_at, quote

COLUMN_KEYS = (TABLE, SOURCE, "column_name")

# SQL ``stack`` avoids copying values into an array, but only supports codegen up to this size.
_MAX_COMPILED_STACK = 50


def finite_values(columns: Iterable[str]) -> dict[str, str]:
    """Map each numeric column to SQL that casts it to double and nulls out non-finite values."""
    return {name: finite(f"double({quote(name)})") for name in columns}


def melt(
    df: DataFrame, exprs: Mapping[str, str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row of ``id_cols``, column_name and value per input row and expression."""
    long_df = explode_cells(df, exprs, id_cols)
    return project(
        long_df, id_cols, column_name=literal_at(exprs, "position"), value="value"
    )


def value_counts(
    df: DataFrame, exprs: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each distinct value, including null, as rows of ``by``, column_name, value and n."""
    long_df = explode_cells(df, exprs, by)
    counts_df = summarize(long_df, [*by, "position", "value"], n="count(*)")
    return project(
        counts_df, by, column_name=literal_at(exprs, "position"), value="value", n="n"
    )


def cell_counts(
    tables: Tables, to_text_expr: Callable[[str], str] | None = None
) -> DataFrame:
    """Compute value counts for every data column of every source, regardless of type.

    Each row has ``COLUMN_KEYS``, n, is_text, text (null for numeric columns) and number (the stored
    or parsed numeric value). Both text and number are null for missing values. ``to_text_expr``
    maps a text column's name to the SQL expression to count instead of its raw value.
    """
    to_text_expr = to_text_expr or (lambda name: f"string({quote(name)})")
    return union_tables(
        {name: _table_counts(df, to_text_expr) for name, df in tables.items()}
    )


def column_pairs(df: DataFrame, array_expr: str, id_cols: Sequence[str]) -> DataFrame:
    """Explode an array into one (i, a, j, b) row per pair of elements a, b at positions i < j."""
    id_cols = [quote(name) for name in id_cols]
    array_df = df.selectExpr(*id_cols, f"{array_expr} AS cells")
    exploded_df = array_df.selectExpr("*", "posexplode_outer(cells) AS (i, a)")
    explode_tail_expr = (
        "posexplode(slice(cells, i + 2, size(cells) - i - 1)) AS (step, b)"
    )
    pairs_df = exploded_df.selectExpr(*id_cols, "i", "a", explode_tail_expr)
    return pairs_df.selectExpr(*id_cols, "i", "a", "i + 1 + step AS j", "b")


def explode_cells(
    df: DataFrame, exprs: Mapping[str, str], id_cols: Sequence[str]
) -> DataFrame:
    """Explode to one row of ``id_cols``, position and value per input row and expression."""
    if len(exprs) <= _MAX_COMPILED_STACK:
        stack_args = ", ".join(
            f"{position}, {sql}" for position, sql in enumerate(exprs.values())
        )
        generator_expr = f"stack({len(exprs)}, {stack_args})"
    else:
        generator_expr = f"posexplode({array(exprs.values())})"
    return df.selectExpr(*map(quote, id_cols), f"{generator_expr} AS (position, value)")


def _table_counts(df: DataFrame, to_text_expr: Callable[[str], str]) -> DataFrame:
    text_exprs, numeric_exprs = {}, {}
    for name, dtype in data_columns(df).items():
        if isinstance(dtype, NumericType):
            numeric_exprs[name] = as_number(quote(name), dtype)
        else:
            text_exprs[name] = to_text_expr(name)
    column_groups = (
        (text_exprs, {"is_text": "TRUE", "text": "value", "number": number("value")}),
        (
            numeric_exprs,
            {"is_text": "FALSE", "text": "string(NULL)", "number": "value"},
        ),
    )
    return union_by_name(
        project(
            value_counts(df, exprs, [SOURCE]),
            [SOURCE, "column_name", "n"],
            **output_exprs,
        )
        for exprs, output_exprs in column_groups
        if exprs
    )
