"""DuckDB reference queries for the evaluation jobs."""

_MODEL_KEYS = "recipe, run_id, model_name"

_METRICS = f"""
sizes AS (
    SELECT {_MODEL_KEYS}, split_name, min(model_position) AS model_position, count(*) AS n_rows,
        count(*) - count(*) FILTER (isfinite(actual) AND isfinite(predicted)) AS n_bad
    FROM logged_predictions GROUP BY ALL),
sound AS (
    SELECT {_MODEL_KEYS}, split_name, avg(e * e) AS mse, sqrt(mse) AS rmse,
        if(min(actual) = max(actual), 0, var_pop(actual)) AS variance,
        if(variance = 0, (mse = 0)::INT, 1 - mse / variance) AS r2, avg(abs(e)) AS mae,
        avg(abs(e) / greatest(abs(actual), pow(2, -52))) AS mape, max(abs(e)) AS max_error,
        sum(actual) AS target_sum, avg(actual) AS target_mean
    FROM (SELECT *, actual - predicted AS e FROM logged_predictions)
    SEMI JOIN (FROM sizes WHERE n_bad = 0) USING ({_MODEL_KEYS}, split_name)
    GROUP BY {_MODEL_KEYS}, split_name),
metrics AS (SELECT * FROM sizes LEFT JOIN sound USING ({_MODEL_KEYS}, split_name)),
scores AS (
    SELECT {_MODEL_KEYS}, min(model_position) AS model_position,
        max(rmse) FILTER (split_name = 'train') AS train_rmse,
        max(rmse) FILTER (split_name = 'test') AS test_rmse,
        max(r2) FILTER (split_name = 'test') AS test_r2,
        max(sqrt(variance)) FILTER (split_name = 'test') AS baseline_rmse
    FROM metrics GROUP BY ALL)
"""

ERROR_METRICS = (
    f"WITH {_METRICS} SELECT * EXCLUDE (model_position, variance) FROM metrics"
)

MODEL_DIAGNOSTICS = f"""
WITH {_METRICS}
SELECT {_MODEL_KEYS}, train_rmse, test_rmse, baseline_rmse,
    (baseline_rmse - test_rmse) / nullif(baseline_rmse, 0) AS improvement,
    CASE WHEN improvement > 0.4 THEN 'good' WHEN improvement >= 0.1 THEN 'fair'
        WHEN improvement < 0.1 THEN 'weak' END AS improvement_verdict,
    (test_rmse - train_rmse) / nullif(train_rmse, 0) AS overfit_gap,
    CASE WHEN overfit_gap < 0.15 THEN 'good' WHEN overfit_gap <= 0.3 THEN 'fair'
        WHEN overfit_gap > 0.3 THEN 'red_flag' END AS overfit_verdict
FROM scores
"""

QUALITY_GATE_RESULTS = f"""
WITH {_METRICS},
judged AS (
    SELECT *, CASE WHEN test_rmse IS NULL THEN 'metrics'
        WHEN recipe IN ('clinical', 'gene') AND test_r2 < 0 THEN 'r2'
        WHEN recipe = 'clinical' AND test_rmse > 0.1 THEN 'rmse' END AS reason
    FROM scores),
known AS (SELECT recipe, model_name, max(version_no) AS highest FROM model_versions GROUP BY ALL)
SELECT {_MODEL_KEYS}, test_rmse, test_r2,
    CASE WHEN reason IS NULL THEN 'registered' WHEN reason = 'metrics' THEN 'error'
        ELSE 'rejected' END AS status,
    reason,
    CASE WHEN reason IS NULL THEN coalesce(highest, 0) + row_number() OVER (
        PARTITION BY recipe, model_name, reason ORDER BY run_id) END::INT AS version_no,
    reason IS NULL AND row_number() OVER (
        PARTITION BY recipe, run_id, reason
        ORDER BY round(test_rmse, 9), model_position, model_name) = 1 AS is_champion
FROM judged LEFT JOIN known USING (recipe, model_name)
"""

MERGED_REGISTRY = """
WITH winners AS (
    SELECT version_id, new_stage, changed_at
    FROM stage_changes JOIN model_versions USING (version_id)
    WHERE new_stage IN ('None', 'Staging', 'Production', 'Archived') AND changed_at > updated_at
    QUALIFY row_number() OVER (
        PARTITION BY version_id ORDER BY changed_at DESC, change_id DESC) = 1),
merged AS (
    SELECT version_id, recipe, model_name, version_no, coalesce(new_stage, stage) AS stage,
        coalesce(changed_at, updated_at) AT TIME ZONE 'UTC' AS updated_at
    FROM model_versions LEFT JOIN winners USING (version_id))
SELECT *, version_no IS NOT DISTINCT FROM coalesce(
        max(version_no) FILTER (stage = 'Production') OVER same_name,
        max(version_no) FILTER (stage = 'Staging') OVER same_name) AS is_serving
FROM merged WINDOW same_name AS (PARTITION BY recipe, model_name)
"""
