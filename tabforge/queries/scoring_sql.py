"""DuckDB reference SQL for the scoring jobs."""

from tabforge.queries.domain import REQUEST_FIELDS
from tabforge.queries.sql_parts import format_each, finite_or_null, number

_FIELD_VALUE = (
    finite_or_null(number("json_extract_string(document, '$.{0}')")) + " AS {0}"
)
_NAME_IF_INVALID = "if({0} IS NULL, '{0}', NULL)"

# Validation CTEs. The last, "checked", holds each distinct request with its fields and status.
REQUEST_CHECKS = f"""
documents AS (
    SELECT DISTINCT request_id, received_at, model_name,
        CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END
            AS document
    FROM score_requests),
fields AS (SELECT *, {format_each(_FIELD_VALUE, REQUEST_FIELDS)} FROM documents),
checked AS (
    SELECT *,
        [name FOR name IN [{format_each(_NAME_IF_INVALID, sorted(REQUEST_FIELDS))}] IF name IS NOT NULL]
            AS bad,
        CASE WHEN document IS NULL THEN 'malformed' WHEN len(bad) > 0 THEN 'bad_fields'
            ELSE 'valid' END AS status
    FROM fields)
"""

CHECKED_REQUESTS = f"""
WITH {REQUEST_CHECKS}
SELECT request_id, status, if(status = 'malformed', NULL, bad) AS bad_fields,
    if(status = 'valid', [{', '.join(REQUEST_FIELDS)}], NULL) AS features
FROM checked
"""

_INVERSE_TRANSFORM = finite_or_null(
    """(CASE WHEN NOT isfinite(v) THEN NULL WHEN boxcox_lambda IS NULL THEN v
    WHEN boxcox_lambda = 0 THEN exp(v)
    WHEN isfinite(boxcox_lambda) AND v * boxcox_lambda + 1 > 0
        THEN pow(v * boxcox_lambda + 1, 1 / boxcox_lambda) END)"""
)

SCORED_REQUESTS = f"""
WITH {REQUEST_CHECKS},
serving AS (
    SELECT * FROM model_versions WHERE recipe = 'clinical' AND stage IN ('Production', 'Staging')
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY stage, version_no DESC) = 1),
outputs AS (
    SELECT *, intercept + {format_each('coalesce(weights.{0}, 0) * {0}', REQUEST_FIELDS, ' + ')} AS v,
        {_INVERSE_TRANSFORM} AS prediction, prediction IS NOT NULL AS is_scored
    FROM checked LEFT JOIN serving USING (model_name))
SELECT request_id, model_name,
    CASE WHEN status != 'valid' THEN 'invalid' WHEN version_no IS NULL THEN 'no_model'
        WHEN is_scored THEN 'scored' ELSE 'failed' END AS status,
    if(is_scored, version_no, NULL) AS version_no, if(is_scored, stage, NULL) AS stage, prediction,
    if(is_scored AND boxcox_lambda IS NOT NULL, v, NULL) AS prediction_transformed
FROM outputs
"""

INVERTED_PREDICTIONS = f"""
SELECT row_id,
    CASE WHEN {finite_or_null('v')} IS NULL THEN 'no_value' WHEN prediction IS NULL THEN 'out_of_domain'
        WHEN boxcox_lambda IS NULL THEN 'untransformed' ELSE 'inverted' END AS status,
    prediction
FROM (SELECT *, predicted AS v, {_INVERSE_TRANSFORM} AS prediction FROM logged_predictions)
"""
