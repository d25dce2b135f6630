"""DuckDB SQL that computes the expected results of the validation jobs."""

from tabforge.queries.domain import VALUE_COLUMNS
from tabforge.queries.sql_parts import RAW_CELLS, finite_or_null, not_nan, number, real

_CHECKED_CELLS = f"""
cells AS (SELECT *, {real('value')} AS cell, {number('value')} AS x FROM {RAW_CELLS}),
bounds(column_name, high) AS (VALUES
    ('excess_readmission_ratio', 5), ('linear_mean_value', 100), ('expression_level', NULL)),
checked AS (
    SELECT *, 'required' AS rule_name, cell IS NULL AS fails FROM cells
    WHERE column_name IN
        ('facility_id', 'measure_name', 'question', 'measure_id', 'gene_id', 'expression_level')
    UNION ALL
    SELECT cells.*, 'numeric', cell IS NOT NULL AND x IS NULL
    FROM cells JOIN bounds USING (column_name)
    UNION ALL
    SELECT cells.*, 'bounds', x < 0 OR x > high FROM cells JOIN bounds USING (column_name))
"""

SOURCE_VALIDATION_RESULTS = f"""
WITH {_CHECKED_CELLS},
sources AS (
    SELECT table_name, source_file,
        count(DISTINCT row_id) < CASE WHEN table_name = 'gene_expression' THEN 1
            WHEN source_file = '2024/readmissions.csv' THEN 100 ELSE 1000 END AS is_short
    FROM cells GROUP BY table_name, source_file),
report AS (
    SELECT table_name, source_file, rule_name, column_name, count(*) FILTER (fails) AS n_failed
    FROM checked JOIN sources USING (table_name, source_file) WHERE NOT is_short GROUP BY ALL
    UNION ALL
    SELECT table_name, source_file, 'min_rows', '*', is_short::BIGINT FROM sources)
SELECT *, n_failed = 0 AS passed FROM report
"""

FAILING_CELLS = f"""
WITH {_CHECKED_CELLS}
SELECT table_name, source_file, row_id, column_name, rule_name,
    if(column_name = 'expression_level', NULL, value) AS raw_text,
    if(rule_name = 'bounds', x, NULL) AS bad_number
FROM checked WHERE fails
"""

FEATURE_CHECKLIST = f"""
WITH examples AS (
    SELECT run_id, split_name, split_name = 'train' AS is_train, {finite_or_null('target_value')} AS label,
        [{', '.join(map(not_nan, VALUE_COLUMNS))}] AS cells
    FROM feature_rows)
SELECT run_id, count(*) FILTER (is_train) AS n_train,
    count(*) FILTER (split_name = 'test') AS n_test, n_train / count(*) AS train_share,
    sum(if(is_train, len([x FOR x IN cells IF x IS NULL]), 0))::BIGINT AS n_null_cells,
    sum(if(is_train, len([x FOR x IN cells IF isinf(x)]), 0))::BIGINT AS n_infinite_cells,
    n_train - count(DISTINCT cells) FILTER (is_train) AS n_duplicate_rows,
    min(label) FILTER (is_train) AS target_min, avg(label) FILTER (is_train) AS target_mean,
    max(label) FILTER (is_train) AS target_max, n_train >= 100 AS passed
FROM examples GROUP BY run_id
"""
