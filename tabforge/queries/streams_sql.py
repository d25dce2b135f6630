"""DuckDB SQL that computes the expected final results of the streaming jobs from the full tables."""

from tabforge.queries.assembly_sql import TOPIC_COLUMNS, topic_scores_sql
from tabforge.queries.sql_parts import IS_INGESTIBLE, number, real

DROP_SUMMARIES = f"""
SELECT drop_id, count(*) FILTER (taken) AS n_ingested, count(*) FILTER (NOT taken) AS n_ignored,
    sum(if(taken, octet_length(file_bytes), 0))::BIGINT AS total_bytes,
    min(arrived_at AT TIME ZONE 'UTC') FILTER (taken) AS first_arrived_at,
    max(arrived_at AT TIME ZONE 'UTC') FILTER (taken) AS last_arrived_at
FROM (SELECT *, {IS_INGESTIBLE} AS taken FROM landing_files) GROUP BY drop_id
"""

ANSWER_VALIDATION_RESULTS = f"""
SELECT source_file, count(*) AS n_rows, n_rows - count({real('facility_id')}) AS n_null_facility,
    n_rows - count({real('question')}) AS n_null_question,
    count({real('linear_mean_value')}) - count(score) AS n_not_numeric,
    count(*) FILTER (score < 0 OR score > 100) AS n_out_of_bounds,
    n_rows >= 1000 AND n_null_facility + n_null_question + n_not_numeric + n_out_of_bounds = 0
        AS passed
FROM (SELECT *, {number('linear_mean_value')} AS score FROM survey_answers) GROUP BY source_file
"""

TOPIC_SCORES_WITH_COUNTS = f"""
SELECT source_file, facility_key, {TOPIC_COLUMNS}, count(*) AS n_answers
FROM {topic_scores_sql('survey_answers')} GROUP BY ALL
"""
