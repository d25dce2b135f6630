"""DuckDB reference queries for the assembly jobs."""

from tabforge.queries.cleaning_sql import CLEANING_STEPS, cleaned_rows_sql
from tabforge.queries.domain import RELEASE_TABLES, SURVEY_PIVOT, TOPICS
from tabforge.queries.sql_parts import (
    FACILITY_KEY,
    format_each,
    number,
    real,
    string_literals,
)

TOPIC_COLUMNS = format_each(
    "arg_min(score, row_id) FILTER (measure = '{0}') AS {0}", TOPICS
)


def topic_scores_sql(answers_table: str) -> str:
    """Build a subquery of valid answers with facility_key, measure (topic column name) and score."""
    topic_expr = "replace(question, ' - linear mean score', '')"
    return f"""(
        SELECT row_id, source_file, {FACILITY_KEY} AS facility_key,
            replace(lower({topic_expr}), ' ', '_') AS measure, {number('linear_mean_value')} AS score
        FROM {answers_table}
        WHERE contains(question, 'linear mean score') AND {topic_expr} IN ({string_literals(SURVEY_PIVOT.columns)})
            AND facility_key IS NOT NULL AND score IS NOT NULL)"""


def _measure_scores_sql(measures_table: str) -> str:
    return f"""(
        SELECT row_id, source_file, {FACILITY_KEY} AS facility_key, {real('measure_id')} AS measure,
            {number('score')} AS score
        FROM {measures_table}
        WHERE facility_key IS NOT NULL AND measure IS NOT NULL AND {number('score')} IS NOT NULL
            AND (NOT contains(source_file, 'infections') OR contains(measure_id, '_SIR')))"""


def _spine_sql(readmissions_table: str, year: int) -> str:
    return f"""(
        SELECT *, {FACILITY_KEY} AS facility_key,
            count(*) OVER (PARTITION BY facility_key) AS n_spine_rows
        FROM {readmissions_table}
        WHERE source_file = '{year}/readmissions.csv' AND measure_name = 'READM-30-PN-HRRP'
        QUALIFY row_id = min(row_id) OVER (PARTITION BY facility_key))"""


def _directory_sql(hospitals_table: str) -> str:
    return f"""(
        SELECT *, {FACILITY_KEY} AS facility_key, count(*) OVER (PARTITION BY facility_key) AS n
        FROM {hospitals_table} WHERE source_file = '2024/hospitals.csv'
        QUALIFY row_id = min(row_id) OVER (PARTITION BY facility_key))"""


JOIN_KEY_PROFILE = f"""
SELECT facility_id, {FACILITY_KEY} AS facility_key,
    CASE WHEN facility_key IS NOT NULL THEN 'ok'
        WHEN {number('facility_id')} IS NOT NULL THEN 'not_whole'
        ELSE 'not_number' END AS key_status,
    count(*) AS n_rows
FROM ({format_each('SELECT facility_id FROM {0}', RELEASE_TABLES, ' UNION ALL ')})
WHERE facility_id IS NOT NULL GROUP BY facility_id
"""

WIDE_TOPIC_SCORES = f"""
SELECT source_file, facility_key, {TOPIC_COLUMNS} FROM {topic_scores_sql('survey_answers')} GROUP BY ALL
"""

WIDE_CARE_MEASURES = f"""
WITH firsts AS (
    SELECT source_file, facility_key, measure, arg_min(score, row_id) AS score
    FROM {_measure_scores_sql('care_measures')} GROUP BY ALL)
SELECT source_file, facility_key, list(measure ORDER BY measure) AS measure_ids,
    list(score ORDER BY measure) AS scores
FROM (SELECT DISTINCT source_file, facility_key FROM firsts)
JOIN (SELECT DISTINCT source_file, measure FROM firsts) USING (source_file)
LEFT JOIN firsts USING (source_file, facility_key, measure)
GROUP BY ALL
"""

SPINE_WITH_DIRECTORY = f"""
WITH spine AS {_spine_sql('readmissions', 2025)}, directory AS {_directory_sql('hospitals')}
SELECT spine.row_id, spine.facility_key, spine.facility_name, spine.state, hospital_type,
    hospital_ownership, emergency_services, overall_rating, n_spine_rows,
    coalesce(n, 0) AS n_side_rows
FROM spine LEFT JOIN directory USING (facility_key)
"""

KEY_COVERAGE = f"""
WITH spine AS (
    SELECT facility_key AS spine_key FROM {_spine_sql('readmissions', 2025)}
    WHERE facility_key IS NOT NULL),
sides AS (
    SELECT *, {FACILITY_KEY} AS facility_key FROM (
        SELECT 'survey_answers' AS table_name, source_file, facility_id, question AS measure
        FROM survey_answers
        UNION ALL SELECT 'care_measures', source_file, facility_id, measure_id FROM care_measures
        UNION ALL SELECT 'hospitals', source_file, facility_id, NULL FROM hospitals))
SELECT table_name, source_file, count(*) AS n_rows,
    count(*) - count(facility_key) AS n_keyless_rows, count(DISTINCT facility_key) AS n_keys,
    count(facility_key) - count(DISTINCT (facility_key, measure)) FILTER (facility_key IS NOT NULL)
        AS n_duplicate_rows,
    count(DISTINCT spine_key) AS n_matched, (SELECT count(*) FROM spine) - n_matched AS n_unmatched
FROM sides LEFT JOIN spine ON facility_key = spine_key GROUP BY table_name, source_file
"""

_SPINE_NUMERIC_COLUMNS = ["number_of_discharges", "excess_readmission_ratio"]
_CLEANED_TABLES = f"""{CLEANING_STEPS},
clean_spine AS (
    {cleaned_rows_sql('readmissions', ['facility_id', 'state', 'measure_name'], _SPINE_NUMERIC_COLUMNS)}),
clean_answers AS (
    {cleaned_rows_sql('survey_answers', ['facility_id', 'question', 'linear_mean_value'])}),
clean_measures AS ({cleaned_rows_sql('care_measures', ['facility_id', 'measure_id', 'score'])}),
clean_directory AS ({cleaned_rows_sql('hospitals', ['facility_id'])})
"""

CLINICAL_ROWS = f"""
WITH {_CLEANED_TABLES},
topics AS (
    SELECT facility_key, {TOPIC_COLUMNS} FROM {topic_scores_sql('clean_answers')}
    WHERE source_file = '2024/survey.csv' GROUP BY ALL)
SELECT row_id, spine.facility_key, state, {', '.join([*_SPINE_NUMERIC_COLUMNS, *TOPICS])}
FROM {_spine_sql('clean_spine', 2024)} spine LEFT JOIN topics USING (facility_key)
"""

LAGGED_CELLS = f"""
WITH {_CLEANED_TABLES},
spine AS (SELECT row_id, facility_key FROM {_spine_sql('clean_spine', 2025)}),
own AS (
    SELECT row_id, facility_key, column_name, cell_number, cell_text
    FROM spine JOIN cleaned USING (row_id)
    WHERE table_name = 'readmissions' AND column_name IN ('state', {string_literals(_SPINE_NUMERIC_COLUMNS)})),
offered AS (
    SELECT source_file, facility_key, measure AS column_name, arg_min(score, row_id) AS cell_number,
        NULL AS cell_text
    FROM (FROM {topic_scores_sql('clean_answers')} UNION ALL FROM {_measure_scores_sql('clean_measures')})
    WHERE source_file IN
        ('2024/complications.csv', '2024/infections.csv', '2024/survey.csv', '2024/timely_care.csv')
    GROUP BY ALL
    UNION ALL
    SELECT cleaned.source_file, facility_key, column_name, cell_number, cell_text
    FROM {_directory_sql('clean_directory')} JOIN cleaned USING (row_id)
    WHERE table_name = 'hospitals' AND column_name != 'facility_id'),
owners AS (
    SELECT column_name, min(source_file) AS source_file
    FROM offered ANTI JOIN own USING (column_name) GROUP BY ALL),
slots AS (SELECT *, unnest((SELECT list(owners) FROM owners), recursive := true) FROM spine)
SELECT * FROM own
UNION ALL
SELECT row_id, slots.facility_key, column_name, cell_number, cell_text
FROM slots LEFT JOIN offered USING (source_file, facility_key, column_name)
"""
