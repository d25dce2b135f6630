"""DuckDB reference queries for the drift jobs."""

from tabforge.queries.domain import REQUEST_FIELDS
from tabforge.queries.scoring_sql import REQUEST_CHECKS
from tabforge.queries.sql_parts import (
    GENE_CELLS,
    LATEST_TRAINING_ROWS,
    finite_or_null,
    unpivot_sql,
    number,
    real,
    string_literals,
)

KS_DISTANCES = f"""
WITH scores AS (
    SELECT source_file[6:] AS file_name, measure_id, {number('score')} AS x,
        source_file LIKE '2024/%' AS is_old
    FROM care_measures
    WHERE source_file[:5] IN ('2024/', '2025/') AND {real('measure_id')} IS NOT NULL
        AND isfinite(x)),
gaps AS (
    SELECT *, count(*) FILTER (is_old) OVER up_to / count(*) FILTER (is_old) OVER measure
        - count(*) FILTER (NOT is_old) OVER up_to / count(*) FILTER (NOT is_old) OVER measure AS gap
    FROM scores
    WINDOW measure AS (PARTITION BY file_name, measure_id), up_to AS (measure ORDER BY x))
SELECT file_name, measure_id, count(*) FILTER (is_old) AS n_baseline,
    count(*) FILTER (NOT is_old) AS n_current, max(abs(gap)) AS statistic,
    statistic > 1.3581 * sqrt(1 / n_baseline + 1 / n_current) AS drifted
FROM gaps GROUP BY file_name, measure_id HAVING n_baseline > 0 AND n_current > 0
"""

_FLAGS = ["emergency_services", "meets_ehr_criteria", "birthing_friendly"]
PROPORTION_TESTS = f"""
WITH cells AS (
    SELECT column_name, source_file = '2024/hospitals.csv' AS is_old, {real('value')} AS x,
        min(x) OVER (PARTITION BY column_name) AS smallest, (x = smallest)::INT AS hit
    FROM {unpivot_sql('hospitals', _FLAGS, 'source_file')}
    WHERE source_file IN ('2024/hospitals.csv', '2025/hospitals.csv'))
SELECT column_name, count(x) FILTER (is_old) AS n_baseline,
    count(x) FILTER (NOT is_old) AS n_current, min(x) AS tested_value,
    CASE WHEN n_baseline = 0 OR n_current = 0 THEN NULL WHEN avg(hit) = 1 THEN 0
        ELSE (avg(hit) FILTER (is_old) - avg(hit) FILTER (NOT is_old))
            / sqrt(avg(hit) * (1 - avg(hit)) * (1 / n_baseline + 1 / n_current)) END AS statistic,
    abs(statistic) > 1.959964 AS drifted
FROM (SELECT unnest([{string_literals(_FLAGS)}]) AS column_name) LEFT JOIN cells USING (column_name)
GROUP BY column_name
"""

RATING_DISTANCES = f"""
WITH counts AS (
    SELECT question, count(*) FILTER (source_file = '2024/survey.csv') AS n_old,
        count(*) FILTER (source_file = '2025/survey.csv') AS n_new
    FROM survey_answers WHERE {real('question')} IS NOT NULL AND {real('star_rating')} IS NOT NULL
    GROUP BY question, star_rating),
shares AS (
    SELECT *, n_old / nullif(sum(n_old) OVER (PARTITION BY question), 0) AS p,
        n_new / nullif(sum(n_new) OVER (PARTITION BY question), 0) AS q, (p + q) / 2 AS m
    FROM counts)
SELECT question, sum(n_old)::BIGINT AS n_baseline, sum(n_new)::BIGINT AS n_current,
    sqrt(greatest(0, sum(if(p > 0, p * ln(p / m), 0) + if(q > 0, q * ln(q / m), 0)) / 2))
        AS statistic,
    statistic >= 0.1 AS drifted
FROM shares GROUP BY question HAVING n_baseline > 0 AND n_current > 0
"""

# CTEs that compute "distances" from "baseline" (column_name, x) and "compared" (part, column_name, x).
_WASSERSTEIN_STEPS = """
sides AS (
    SELECT part, column_name, x, false AS is_old FROM compared
    UNION ALL
    SELECT part, column_name, x, true
    FROM baseline JOIN (SELECT DISTINCT part, column_name FROM compared) USING (column_name)),
strips AS (
    SELECT *, lead(x) OVER up_to - x AS width,
        count(x) FILTER (is_old) OVER up_to / nullif(count(x) FILTER (is_old) OVER whole, 0)
        - count(x) FILTER (NOT is_old) OVER up_to
            / nullif(count(x) FILTER (NOT is_old) OVER whole, 0) AS gap
    FROM sides WINDOW whole AS (PARTITION BY part, column_name), up_to AS (whole ORDER BY x)),
distances AS (
    SELECT part, column_name, count(x) FILTER (is_old) AS n_baseline,
        count(x) FILTER (NOT is_old) AS n_current, sum(abs(gap) * coalesce(width, 0)) AS distance,
        distance / greatest(0.001, stddev_pop(x) FILTER (is_old)) AS statistic,
        statistic >= 0.1 AS drifted
    FROM strips GROUP BY part, column_name)
"""

BATCH_DISTANCES = f"""
WITH cells AS (SELECT source_file AS part, column_name, {finite_or_null('value')} AS x FROM {GENE_CELLS}),
baseline AS (SELECT column_name, x FROM cells WHERE part = (SELECT min(part) FROM cells)),
compared AS (SELECT * FROM cells WHERE part > (SELECT min(part) FROM cells)),
{_WASSERSTEIN_STEPS}
SELECT part AS source_file, * EXCLUDE (part) FROM distances
"""

DAILY_REQUEST_DISTANCES = f"""
WITH {REQUEST_CHECKS},
baseline AS (
    SELECT column_name, {finite_or_null('value')} AS x
    FROM {unpivot_sql(LATEST_TRAINING_ROWS, REQUEST_FIELDS, 'row_id')}),
compared AS (
    SELECT (received_at AT TIME ZONE 'UTC')::DATE AS part, column_name, value AS x
    FROM {unpivot_sql('checked', REQUEST_FIELDS, 'received_at, status')} WHERE status = 'valid'),
{_WASSERSTEIN_STEPS}
SELECT part AS request_day, column_name AS feature, n_baseline, n_current, statistic, drifted
FROM distances
"""
