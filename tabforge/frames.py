"""Metadata column names and helpers for building DataFrames from SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, NumericType, StructType

from tabforge.functions.sql import literal, quote

ROW_ID = "row_id"
SOURCE = "source_file"
TABLE = "table_name"
SPLIT = "split_name"

# Raw tables by name. Each has a unique ROW_ID in file order, a SOURCE and its data columns.
Tables = Mapping[str, DataFrame]


def column_types(df: DataFrame) -> dict[str, DataType]:
    """Map each column name to its data type, in schema order."""
    return {field.name: field.dataType for field in df.schema}


def data_columns(df: DataFrame) -> dict[str, DataType]:
    """Map each column name to its data type, excluding the row id and source columns."""
    dtypes = column_types(df)
    return {
        name: dtype for name, dtype in dtypes.items() if name not in (ROW_ID, SOURCE)
    }


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric data columns."""
    return [
        name
        for name, dtype in data_columns(df).items()
        if isinstance(dtype, NumericType)
    ]


def project(df: DataFrame, keep: Iterable[str] = (), /, **columns: str) -> DataFrame:
    """Select the columns in ``keep``, followed by named SQL expressions."""
    return df.selectExpr(*map(quote, keep), *_alias_expressions(columns))


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    if not columns:
        return df
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def project_without_pushdown(
    df: DataFrame, keep: Iterable[str], /, **columns: str
) -> DataFrame:
    """Like :func:`project`, but block predicate pushdown through expensive expressions.

    Spark pushes a filter through a projection by inlining the expressions into the predicate,
    which evaluates them twice. Wrapping them in a generator prevents this.
    """
    stack_expr = (
        f"stack(1, {', '.join(columns.values())}) AS ({', '.join(map(quote, columns))})"
    )
    return df.selectExpr(*map(quote, keep), stack_expr)


def extreme_value(df: DataFrame, column: str, smallest: bool = False) -> object:
    """Return a column's maximum or minimum without a shuffle, or None if there are no rows."""
    sorted_df = df.select(quote(column)).orderBy(quote(column), ascending=smallest)
    return next((row[0] for row in sorted_df.take(1)), None)


def summarize(
    df: DataFrame, keys: Iterable[str] = (), /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute named SQL aggregates."""
    return df.groupBy(*map(quote, keys)).agg(
        *map(F.expr, _alias_expressions(aggregates))
    )


def cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of a DDL schema in order and cast them to the declared types."""
    fields = StructType.fromDDL(schema)
    casts = {
        f.name: f"CAST({quote(f.name)} AS {f.dataType.simpleString()})" for f in fields
    }
    return project(df, **casts)


def align_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of a DDL schema, using nulls for missing or type-mismatched columns."""
    dtypes = column_types(df)
    columns = {
        field.name: (
            quote(field.name)
            if dtypes.get(field.name) == field.dataType
            else f"CAST(NULL AS {field.dataType.simpleString()})"
        )
        for field in StructType.fromDDL(schema)
    }
    return project(df, **columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is nothing to stack")
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_by_name(dfs[:mid]).unionByName(
        union_by_name(dfs[mid:]), allowMissingColumns=True
    )


def union_tables(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table results, with the table name as the first column."""
    return union_by_name(
        df.selectExpr(f"{literal(name)} AS {TABLE}", "*")
        for name, df in results.items()
    )


def filter_by_source(df: DataFrame, source: str) -> DataFrame:
    """Filter to the rows from ``source`` and drop the source column."""
    return df.where(f"{SOURCE} = {literal(source)}").drop(SOURCE)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    """Create a small DataFrame of fitted state via Arrow, which needs no Spark job or worker."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _alias_expressions(columns: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS {quote(name)}" for name, expr in columns.items()]
