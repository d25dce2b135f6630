"""DuckDB reference query for the feature ranking job."""

from tabforge.queries.domain import FEATURES
from tabforge.queries.sql_parts import IS_COMPLETE, LATEST_TRAINING_ROWS, unpivot_sql

FEATURE_RANKS = f"""
WITH training AS (SELECT * FROM {LATEST_TRAINING_ROWS} WHERE {IS_COMPLETE}),
scores AS (
    SELECT column_name AS feature, var_samp(value) AS sample_variance,
        CASE WHEN min(value) < max(value) AND min(target_value) < max(target_value)
            THEN corr(value, target_value) END AS target_correlation
    FROM {unpivot_sql('training', FEATURES, 'target_value')} GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY sample_variance, feature)::INT AS variance_rank,
    row_number() OVER (ORDER BY target_correlation DESC, feature)::INT AS correlation_rank
FROM scores
"""
