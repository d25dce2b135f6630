"""DuckDB reference SQL for the individual feature transforms."""

from tabforge.queries.domain import GENE_NUMERIC_COLUMNS, MEASUREMENTS
from tabforge.queries.sql_parts import GENE_CELLS, format_each, finite_or_null, not_nan

_FREQUENCY_ENCODING = """if({0} IS NULL, 0,
    count(*) FILTER (source_file = '2024/hospitals.csv') OVER (PARTITION BY {0})) AS {0}_count"""
CATEGORY_COUNTS = f"""
SELECT row_id, {format_each(_FREQUENCY_ENCODING, ['state', 'hospital_type', 'hospital_ownership'])} FROM hospitals
"""

_LABEL_ENCODING = "dense_rank() OVER (PARTITION BY source_file ORDER BY coalesce({0}, 'nan')) - 1 AS {0}_code"
CATEGORY_CODES = f"""
SELECT row_id, source_file,
    {format_each(_LABEL_ENCODING, ['emergency_services', 'meets_ehr_criteria', 'birthing_friendly'])}
FROM hospitals
"""

DOMINANT_VALUES = f"""
WITH counts AS (
    SELECT source_file, column_name, x, count(x) AS n
    FROM (SELECT *, {not_nan('value')} AS x FROM {GENE_CELLS})
    WHERE column_name != 'expression_level' GROUP BY ALL)
SELECT source_file, column_name, sum(n)::BIGINT AS n_values,
    first(x ORDER BY n DESC, x) AS top_value, max(n) AS top_count,
    top_count / greatest(n_values, 1) AS top_share, top_share < 0.95 AS kept
FROM counts GROUP BY source_file, column_name
"""

_FINITE_VALUE = finite_or_null("{0}")
_IMPUTED_VALUE = f"coalesce({_FINITE_VALUE}, median({_FINITE_VALUE}) OVER ())"
_WAS_IMPUTED = f"({_FINITE_VALUE} IS NULL AND {_IMPUTED_VALUE} IS NOT NULL)::INT"
MEDIAN_IMPUTED = f"""
SELECT row_id, {format_each(_IMPUTED_VALUE + ' AS {0}', GENE_NUMERIC_COLUMNS)},
    {format_each(_WAS_IMPUTED, GENE_NUMERIC_COLUMNS, ' + ')} AS n_filled
FROM gene_expression
"""

_Z_SCORE = f"""if(min({_FINITE_VALUE}) OVER () = max({_FINITE_VALUE}) OVER (), {_FINITE_VALUE} * 0,
    ({_FINITE_VALUE} - avg({_FINITE_VALUE}) OVER ()) / stddev_pop({_FINITE_VALUE}) OVER ()) AS {{0}}"""
Z_SCORES = f"SELECT row_id, {format_each(_Z_SCORE, MEASUREMENTS)}, expression_level FROM gene_expression"
