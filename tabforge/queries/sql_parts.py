"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from collections.abc import Iterable

from tabforge.queries.domain import (
    GENE_NUMERIC_COLUMNS,
    RELEASE_COLUMNS,
    SENTINELS,
    VALUE_COLUMNS,
)

TEXT_COLUMNS = RELEASE_COLUMNS | {"gene_expression": ["gene_id", "tissue"]}


def string_literals(values: Iterable[str]) -> str:
    """Format the values as comma-separated SQL string literals."""
    return ", ".join("'" + value.replace("'", "''") + "'" for value in values)


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def number(text_expr: str) -> str:
    """Return SQL that parses a string as a double, yielding NULL if it is not numeric."""
    pattern = r"(?i)[\s\v]*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)[\s\v]*"
    stripped_expr = rf"regexp_replace({text_expr}, '[\s\v]', '', 'g')"
    return f"(CASE WHEN regexp_full_match({text_expr}, '{pattern}') THEN TRY_CAST({stripped_expr} AS DOUBLE) END)"


def real(text_expr: str) -> str:
    """Return SQL that replaces sentinel strings with NULL."""
    return f"(CASE WHEN {text_expr} NOT IN ({string_literals(SENTINELS)}) THEN {text_expr} END)"


def finite_or_null(value: str) -> str:
    """Return SQL that replaces non-finite doubles with NULL."""
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def not_nan(value: str) -> str:
    """Return SQL that maps NaN to NULL. DuckDB's ``isnan`` can miss NaN in Parquet columns."""
    return f"(CASE WHEN isfinite({value}) OR isinf({value}) THEN {value} + 0.0 END)"


def unpivot_sql(table: str, columns: Iterable[str], id_columns_sql: str) -> str:
    """Return SQL that unpivots ``columns`` into rows of the ID columns, column_name and value."""
    select_template = (
        f"SELECT {id_columns_sql}, '{{0}}' AS column_name, {{0}} AS value FROM {table}"
    )
    return f"({format_each(select_template, columns, ' UNION ALL ')})"


def unpivot_text_sql(tables: Iterable[str]) -> str:
    """Return SQL that unpivots all text columns of the given raw tables."""
    subqueries = (
        unpivot_sql(
            name, TEXT_COLUMNS[name], f"'{name}' AS table_name, source_file, row_id"
        )
        for name in tables
    )
    return f"({' UNION ALL '.join(subqueries)})"


_DECIMAL_ID = "TRY_CAST(trim(facility_id) AS DECIMAL(38, 18))"
FACILITY_KEY = f"""(CASE WHEN {number('facility_id')} IS NOT NULL AND {_DECIMAL_ID} % 1 = 0
    THEN TRY_CAST({_DECIMAL_ID} AS BIGINT) END)"""

GENE_CELLS = unpivot_sql("gene_expression", GENE_NUMERIC_COLUMNS, "source_file, row_id")
RELEASE_CELLS = unpivot_text_sql(RELEASE_COLUMNS)
RAW_CELLS = f"""({unpivot_text_sql(TEXT_COLUMNS)} UNION ALL
    SELECT 'gene_expression', source_file, row_id, column_name,
        CAST({not_nan('value')} AS VARCHAR)
    FROM {GENE_CELLS})"""

IS_COMPLETE = f"coalesce({format_each('isfinite({0})', VALUE_COLUMNS, ' AND ')}, false)"
LATEST_TRAINING_ROWS = """(SELECT * FROM feature_rows
    WHERE split_name = 'train' AND run_id = (SELECT max(run_id) FROM feature_rows))"""
IS_INGESTIBLE = r"regexp_full_match(lower(file_name), '[^/]*\.(csv|parquet)')"
