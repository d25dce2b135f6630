"""Model registry transforms: version creation, stage transitions and serving version selection."""

from pyspark.sql import DataFrame

from tabforge.frames import with_columns, project, summarize
from tabforge.functions.sql import is_in

STAGES = ("None", "Staging", "Production", "Archived")
MODEL_NAME_KEYS = ("recipe", "model_name")


def build_new_versions(versions_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Build Staging versions for candidates that are not yet registered.

    Candidates are identified by recipe, model_name, run_id and model_path. Version numbers
    continue from each model's highest existing version, in run_id order.
    """
    key_expr = f"struct({', '.join(MODEL_NAME_KEYS)}, run_id, model_path)"
    registered_df = project(versions_df, _identity=key_expr)
    unregistered_df = with_columns(candidates_df, _identity=key_expr).join(
        registered_df, "_identity", "left_anti"
    )
    max_versions_df = summarize(
        versions_df, MODEL_NAME_KEYS, _highest="max(version_no)"
    )
    window = f"PARTITION BY {', '.join(MODEL_NAME_KEYS)} ORDER BY run_id"
    numbered_df = with_columns(
        unregistered_df.join(max_versions_df, list(MODEL_NAME_KEYS), "left"),
        version_no=f"coalesce(_highest, 0) + row_number() OVER ({window})",
    )
    return with_columns(
        numbered_df.drop("_identity", "_highest"),
        version_id=f"shiftrightunsigned(xxhash64({', '.join(MODEL_NAME_KEYS)}, version_no), 1)",
        stage="'Staging'",
        updated_at="current_timestamp()",
    )


def apply_stage_changes(versions_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply each version's latest valid stage change if it is newer than ``updated_at``.

    Ties are broken by the highest change_id. The operation is idempotent.
    """
    latest_changes_df = summarize(
        changes_df.filter(is_in("new_stage", STAGES)),
        ["version_id"],
        _change="max(struct(changed_at, change_id, new_stage))",
    )
    is_newer = "_change.changed_at > updated_at"
    updated_df = with_columns(
        versions_df.join(latest_changes_df, "version_id", "left"),
        stage=f"if({is_newer}, _change.new_stage, stage)",
        updated_at=f"if({is_newer}, _change.changed_at, updated_at)",
    )
    return project(updated_df, versions_df.columns)


def mark_serving(versions_df: DataFrame) -> DataFrame:
    """Set ``is_serving`` on each model's highest Production version, falling back to Staging."""
    stage_priority = (
        "CASE stage WHEN 'Production' THEN 0 WHEN 'Staging' THEN 1 ELSE 2 END"
    )
    window = f"PARTITION BY {', '.join(MODEL_NAME_KEYS)} ORDER BY {stage_priority}, version_no DESC"
    return with_columns(
        versions_df,
        is_serving=f"{stage_priority} < 2 AND row_number() OVER ({window}) = 1",
    )


def get_serving_versions(versions_df: DataFrame) -> DataFrame:
    """Return the serving version of each model that has one."""
    return mark_serving(versions_df).filter("is_serving").drop("is_serving")
