"""DuckDB reference queries for the cleaning jobs."""

from collections.abc import Iterable

from tabforge.queries.sql_parts import RELEASE_CELLS, format_each, number, real

_COLUMN_KEYS = "table_name, source_file, column_name"

# Chain of CTEs ending in "cleaned", which holds the retained rows and columns in long format.
CLEANING_STEPS = f"""
parsed AS (
    SELECT {_COLUMN_KEYS}, row_id, {real('value')} AS cell, {number('value')} AS x FROM {RELEASE_CELLS}),
modes AS (
    SELECT {_COLUMN_KEYS}, first(cell ORDER BY n DESC, cell) AS commonest
    FROM (SELECT {_COLUMN_KEYS}, cell, count(*) AS n FROM parsed WHERE cell IS NOT NULL GROUP BY ALL)
    GROUP BY ALL),
decisions AS (
    SELECT {_COLUMN_KEYS}, count(*) AS n_rows, count(cell) AS n_non_null, count(x) AS n_numbers,
        column_name IN ('facility_id', 'score', 'linear_mean_value') AS is_protected,
        is_protected OR column_name = 'excess_readmission_ratio' AS keeps_gaps,
        NOT is_protected AND 2 * n_numbers > n_non_null AS is_numeric,
        n_rows - if(is_numeric, n_numbers, n_non_null) AS n_gaps, n_gaps / n_rows AS null_share,
        CASE WHEN null_share > 0.5 AND NOT keeps_gaps THEN 'sparse'
            WHEN regexp_matches(column_name, 'footnote|start_date|end_date|facility_name|address|'
                || 'city_town|zip_code|county_parish|telephone_number') THEN 'pattern'
            ELSE 'kept' END AS decision,
        decision = 'kept' AND NOT keeps_gaps AS is_filled,
        if(is_filled AND is_numeric, median(x), NULL) AS fill_number,
        if(is_filled AND NOT is_numeric, any_value(commonest), NULL) AS fill_text
    FROM parsed LEFT JOIN modes USING ({_COLUMN_KEYS}) GROUP BY {_COLUMN_KEYS}),
filled AS (
    SELECT {_COLUMN_KEYS}, row_id, if(is_numeric, coalesce(x, fill_number), NULL) AS cell_number,
        if(is_numeric, NULL, coalesce(cell, fill_text)) AS cell_text
    FROM parsed JOIN decisions USING ({_COLUMN_KEYS}) WHERE decision = 'kept'),
survivors AS (
    SELECT table_name, source_file, min(row_id) AS row_id
    FROM (
        SELECT table_name, source_file, row_id, list(cell_number ORDER BY column_name) AS numbers,
            list(cell_text ORDER BY column_name) AS texts
        FROM filled GROUP BY ALL)
    GROUP BY table_name, source_file, numbers, texts),
cleaned AS (SELECT * FROM filled SEMI JOIN survivors USING (table_name, row_id))
"""


def cleaned_rows_sql(
    table_name: str, text_columns: Iterable[str], numeric_columns: Iterable[str] = ()
) -> str:
    """Build a query that pivots a table's selected columns from ``CLEANING_STEPS`` to wide format."""
    pivot_template = "max(%s) FILTER (column_name = '{0}') AS {0}"
    columns = filter(
        None,
        [
            format_each(pivot_template % "cell_text", text_columns),
            format_each(pivot_template % "cell_number", numeric_columns),
        ],
    )
    return f"""SELECT row_id, source_file, {', '.join(columns)}
        FROM cleaned WHERE table_name = '{table_name}' GROUP BY row_id, source_file"""


COLUMN_DECISIONS = f"""
WITH {CLEANING_STEPS}
SELECT {_COLUMN_KEYS}, n_non_null, n_numbers, is_numeric, null_share, decision, fill_number, fill_text
FROM decisions
"""

CLEANING_REPORT = f"""
WITH {CLEANING_STEPS},
sizes AS (SELECT table_name, source_file, count(*) AS n_left FROM survivors GROUP BY ALL)
SELECT table_name, source_file, max(n_rows) AS rows_before, max(n_left) AS rows_after,
    count(*)::INT AS columns_before, count(*) FILTER (decision = 'kept')::INT AS columns_after,
    coalesce(list_sort(list(column_name) FILTER (decision = 'sparse')), []) AS sparse_dropped,
    coalesce(list_sort(list(column_name) FILTER (decision = 'pattern')), []) AS pattern_dropped,
    sum(if(is_filled, n_gaps, 0))::BIGINT AS cells_filled
FROM decisions JOIN sizes USING (table_name, source_file) GROUP BY ALL
"""

CLEANED_READMISSIONS = f"WITH {CLEANING_STEPS}" + cleaned_rows_sql(
    "readmissions",
    ["facility_id", "state", "measure_name"],
    [
        "number_of_discharges",
        "excess_readmission_ratio",
        "predicted_readmission_rate",
        "expected_readmission_rate",
        "number_of_readmissions",
    ],
)

CLEANED_ANSWERS = f"WITH {CLEANING_STEPS}" + cleaned_rows_sql(
    "survey_answers",
    ["facility_id", "state", "question", "linear_mean_value"],
    ["completed_surveys"],
)

FIRST_ANSWERS = """
SELECT row_id, source_file, facility_id, question, linear_mean_value, completed_surveys,
    count(*) OVER same AS n_copies
FROM survey_answers
WINDOW same AS (PARTITION BY source_file, facility_id, question)
QUALIFY row_id = min(row_id) OVER same
"""
