"""Model registry backed by a table of model versions. Assumes a single writer at a time."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from tabforge.errors import MissingInputError, RecipeError
from tabforge.frames import with_columns, create_local_df, union_by_name
from tabforge.functions.sql import literal
from tabforge.operators.versions import (
    STAGES,
    apply_stage_changes,
    build_new_versions,
    get_serving_versions,
)
from tabforge.sources.storage import Folder

_SCHEMA = """version_id bigint, recipe string, model_name string, version_no int, stage string,
    updated_at timestamp, run_id string, model_path string, test_rmse double, test_r2 double"""


@dataclass(frozen=True)
class ModelRegistry:
    """Registry with atomic commits: each change writes a new revision, then updates a pointer."""

    folder: Folder

    def versions(self) -> DataFrame:
        """Return all model versions in the current revision."""
        pointer = self.folder.read_json("current")
        if pointer is None:
            return create_local_df(self.folder.spark, [], _SCHEMA)
        revision_folder = self.folder.partition("revision", pointer["revision"])
        return revision_folder.read_table(StructType.fromJson(pointer["schema"]))

    def import_versions(self, versions: DataFrame) -> DataFrame:
        """Import versions from another registry, skipping any version_id that already exists."""
        existing = self.versions()
        return self._commit(
            union_by_name(
                [existing, versions.join(existing, "version_id", "left_anti")]
            )
        )

    def register(self, candidates: DataFrame) -> DataFrame:
        """Register candidates as Staging versions. Registration is idempotent."""
        existing = self.versions()
        return self._commit(
            union_by_name([existing, build_new_versions(existing, candidates)])
        )

    def merge_stage_changes(self, changes: DataFrame) -> DataFrame:
        """Apply a log of stage transitions, which may be out of order, duplicated or stale."""
        return self._commit(apply_stage_changes(self.versions(), changes))

    def set_stage(
        self, recipe: str, model_name: str, version_no: int, stage: str
    ) -> DataFrame:
        """Promote or demote one version. Promotion to Production is never automatic."""
        if stage not in STAGES:
            raise RecipeError(
                f"unknown stage {stage!r}; use one of {', '.join(STAGES)}"
            )
        predicate = f"{_model_predicate(recipe, model_name)} AND version_no = {literal(version_no)}"
        existing = self.versions()
        if existing.filter(predicate).isEmpty():
            raise MissingInputError(
                f"{recipe} has no version {version_no} of {model_name}"
            )
        updated = with_columns(
            existing,
            stage=f"if({predicate}, {literal(stage)}, stage)",
            updated_at=f"if({predicate}, current_timestamp(), updated_at)",
        )
        return self._commit(updated)

    def serving(self, recipe: str, model_name: str) -> Row:
        """Return the model's highest Production version, falling back to its highest in Staging."""
        version = get_serving_versions(
            self.versions().filter(_model_predicate(recipe, model_name))
        ).first()
        if version is None:
            raise MissingInputError(
                f"{recipe} has no Production or Staging {model_name}"
            )
        return version

    def _commit(self, versions: DataFrame) -> DataFrame:
        revision = (self.folder.read_json("current") or {"revision": 0})["revision"] + 1
        stored = self.folder.partition("revision", revision).write_table(
            versions.hint("rebalance")
        )
        pointer = {"revision": revision, "schema": stored.schema.jsonValue()}
        self.folder.write_json("current", pointer)
        return stored


def _model_predicate(recipe: str, model_name: str) -> str:
    return f"recipe = {literal(recipe)} AND model_name = {literal(model_name)}"
