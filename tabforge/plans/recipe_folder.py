"""Recipes stored as a folder of YAML files, one per concern, with settings not grouped by section."""

from collections.abc import Iterable, Mapping
from dataclasses import fields

from tabforge.operators.cleaning import CleaningRules
from tabforge.operators.features import FeatureRules


def merge_into_sections(documents: Iterable[Mapping | None], default_name: str) -> dict:
    """Merge the documents into recipe sections, with later documents taking precedence.

    Settings unrelated to any stage, such as schedules and folders, are ignored.
    """
    merged = {
        key: value for document in documents for key, value in (document or {}).items()
    }

    def get_setting(key_path: str, default: object = None):
        value = merged
        for key in key_path.split("."):
            value = value.get(key) if isinstance(value, Mapping) else None
        return default if value is None else value

    def select_settings(names: Iterable[str]) -> dict:
        return {name: merged[name] for name in names if merged.get(name) is not None}

    join_settings = dict(get_setting("join_strategy", {}))
    return select_settings(
        ["models", "train_test_split", "random_state", "validation", "evaluation"]
    ) | {
        "name": get_setting("pipeline_type", default_name),
        "target": get_setting("target.name"),
        "sentinel_values": get_setting("validation.sentinel_values", []),
        "cleaning": select_settings(field.name for field in fields(CleaningRules)),
        "features": select_settings(field.name for field in fields(FeatureRules)),
        "join_strategy": join_settings if join_settings.pop("enabled", False) else None,
        "stages": {
            "profile": get_setting("tasks.enabled.profile", True),
            "full_profile": not get_setting("profiling.minimal", True),
            "explore": get_setting("tasks.enabled.unsupervised_explore", True)
            and get_setting("unsupervised.enabled", True),
            "components": get_setting("unsupervised.pca.enabled", True),
            "segments": get_setting("unsupervised.clustering.algorithm", "kmeans")
            == "kmeans",
            "max_k": get_setting("unsupervised.clustering.max_k", 10),
            "benchmark": get_setting("benchmark.enabled", False),
            "drift": get_setting("tasks.enabled.drift_report", True),
        },
    }
