"""Steps that run operators and write their outputs, shared by recipe stages and standalone jobs."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tabforge.execution import (
    collect_summary,
    map_in_parallel,
    materialize,
    choose_num_partitions,
)
from tabforge.frames import (
    ROW_ID,
    SOURCE,
    SPLIT,
    TABLE,
    Tables,
    with_columns,
    create_local_df,
    project,
)
from tabforge.functions.sql import is_in, literal
from tabforge.models.catalog import fit_models, load_version, model_folder, predict_all
from tabforge.models.spec import ModelSpec
from tabforge.operators.assembly import Assembly, assemble, union_sources
from tabforge.operators.cleaning import (
    CleaningRules,
    SourceGroup,
    SourcePlan,
    fit_cleaning,
    group_sources,
    drop_columns_by_name,
)
from tabforge.operators.evaluation import (
    MODEL_KEYS,
    Thresholds,
    compare_model_pairs,
    apply_quality_gate,
    compute_model_metrics,
)
from tabforge.operators.features import FeatureSet, engineer_features
from tabforge.operators.moments import complete_rows
from tabforge.operators.versions import get_serving_versions
from tabforge.plans.recipe import Recipe
from tabforge.plans.run import Output, StageResult
from tabforge.sources.registry import ModelRegistry
from tabforge.sources.storage import Folder, now
from tabforge.sources.zones import replace_partitions

logger = logging.getLogger(__name__)

ROW_LOSS_THRESHOLD = 0.2


def write_cleaned(
    tables: Tables, rules: CleaningRules, folder: Folder, id_column: str | None = None
) -> StageResult:
    """Clean each source, write it with its own schema, and report what changed.

    For large sources, rows with the same id are co-located so that assembly can aggregate them in
    the task that reads them.
    """

    def write_group(group: SourceGroup) -> list[Output]:
        table_folder = folder.partition(TABLE, group.plans[0].table_name)
        cleaned = group.clean(id_column)
        sources = [plan.source_file for plan in group.plans]
        if len(sources) == 1:
            # Write directly to the partition folder to avoid the sort in a partitioned write.
            source_folder = table_folder.partition(SOURCE, sources[0])
            return [Output.write(sources[0], cleaned.drop(SOURCE), source_folder)]
        count_exprs = (
            F.count_if(F.col(SOURCE) == s).alias(f"n_{i}")
            for i, s in enumerate(sources)
        )
        observation = Observation()
        replace_partitions(
            cleaned.observe(observation, *count_exprs), table_folder, SOURCE
        )
        return [
            Output(
                source,
                table_folder.partition(SOURCE, source),
                cleaned.drop(SOURCE).schema,
                n_rows,
            )
            for source, n_rows in zip(sources, observation.get.values())
        ]

    groups = group_sources(tables, fit_cleaning(tables, rules))
    plans = [plan for group in groups for plan in group.plans]
    outputs = [
        output
        for group_outputs in map_in_parallel(folder.spark, write_group, groups)
        for output in group_outputs
    ]
    return StageResult(
        outputs, {"sources": list(map(_cleaning_report, plans, outputs))}
    )


def combine_sources(sources: Mapping[str, DataFrame], recipe: Recipe) -> Assembly:
    """Join or union cleaned sources according to the recipe, then remove its ``drop_columns``."""
    if recipe.join_strategy:
        assembly = assemble(sources, recipe.join_strategy)
    else:
        assembly = union_sources(sources[name] for name in sorted(sources))
    table = assembly.table.drop(*recipe.features.drop_columns)
    return Assembly(table, assembly.discarded, assembly.renamed)


def assemble_raw(tables: Tables, recipe: Recipe) -> Assembly:
    """Clean and combine raw tables as a pipeline run would, without writing intermediate results."""
    rules = recipe.cleaning
    pruned_tables = drop_columns_by_name(tables, rules)
    # The join keeps only the first row per key, so full-row deduplication beforehand is redundant.
    skip_dedup = recipe.join_strategy is not None and not rules.duplicates_subset
    sources = {
        plan.source_file: (
            plan.fill(pruned_tables) if skip_dedup else plan.clean(pruned_tables)
        )
        for plan in fit_cleaning(pruned_tables, rules)
    }
    return combine_sources(sources, recipe)


def fit_recipe_features(assembled: DataFrame, recipe: Recipe) -> FeatureSet:
    """Fit a recipe's features on its stored, assembled table, excluding the join key."""
    if recipe.join_strategy:
        assembled = assembled.drop(recipe.join_strategy.key_column)
    return engineer_features(
        assembled,
        recipe.target,
        recipe.features,
        recipe.train_test_split,
        recipe.random_state,
    )


def write_features(
    features: FeatureSet, folder: Folder
) -> tuple[DataFrame, StageResult]:
    """Write the train/test sets and fitted transform. Return the stored matrix and stage result."""
    matrix_folder = folder / "matrix"
    matrix = matrix_folder.write_table(features.matrix, SPLIT)
    features.transform.save(folder / "transform")
    schema = matrix.drop(SPLIT).schema
    split_sizes = {"train": features.split.n_train, "test": features.split.n_test}
    outputs = [
        Output(name, matrix_folder.partition(SPLIT, name), schema, n)
        for name, n in split_sizes.items()
    ]
    for output in outputs:
        output.folder.create()
    metadata = {
        "predictors": features.transform.predictors,
        "split": asdict(features.split),
        "transform": features.transform.describe(),
    }
    return matrix, StageResult(outputs, metadata)


def train_and_predict(
    specs: Sequence[ModelSpec],
    matrix: DataFrame,
    features: Sequence[str],
    target: str,
    folder: Folder,
    seed: int = 42,
) -> DataFrame:
    """Fit models on the training split, save them, and write train and test predictions."""
    train_df = matrix.filter(f"{SPLIT} = 'train'")
    models = fit_models(specs, train_df, features, target, folder, seed)
    scoring_df = complete_rows(
        matrix.filter(is_in(SPLIT, ["train", "test"])), [*features, target]
    )
    if not all(model.spec.is_linear for model in models):
        # Scoring tree ensembles costs far more than a shuffle, so repartition to balance the tasks.
        n_partitions = choose_num_partitions(
            folder.spark, scoring_df.count(), fewest=10_000, most=2_000_000
        )
        scoring_df = scoring_df.repartition(n_partitions, ROW_ID)
    return (folder / "predictions").write_table(predict_all(models, scoring_df, target))


def register_passing_models(
    gate_results: DataFrame, registry: ModelRegistry
) -> DataFrame:
    """Register the models that passed the quality gate and add their version_no to the results.

    ``gate_results`` must have a model_path column, which may be null for externally stored models.
    """
    gate_results = materialize(gate_results)
    passing_models = gate_results.filter("status = 'registered'")
    versions = registry.register(
        passing_models.select(*MODEL_KEYS, "model_path", "test_rmse", "test_r2")
    )
    join_key = f"struct({', '.join(MODEL_KEYS)}, model_path)"
    version_numbers = project(versions, ["version_no"], identity=join_key)
    return (
        with_columns(gate_results, identity=join_key)
        .join(version_numbers, "identity", "left")
        .drop("identity")
    )


@dataclass(frozen=True)
class TrainedRun:
    """The models trained in one run, saved under ``folder``, and their predictions."""

    recipe: str
    run_id: str
    specs: Sequence[ModelSpec]
    target: str
    folder: Folder
    predictions: DataFrame


def evaluate_run(
    run: TrainedRun,
    thresholds: Thresholds,
    registry: ModelRegistry,
    benchmark: DataFrame | None = None,
) -> dict:
    """Register models that pass the quality gate, compare them with Production, and return a report.

    The comparison is advisory: a regression does not block registration, and not_compared gives
    the reason for a skipped comparison. The run is marked as failed if any model has no usable
    metrics or no model passes.
    """
    model_records = [
        (run.recipe, run.run_id, spec.name, i, model_folder(run.folder, spec.name).path)
        for i, spec in enumerate(run.specs, start=1)
    ]
    schema = """recipe string, run_id string, model_name string, model_position int,
        model_path string"""
    predictions = with_columns(
        run.predictions, recipe=literal(run.recipe), run_id=literal(run.run_id)
    )
    metrics = create_local_df(run.folder.spark, model_records, schema).join(
        compute_model_metrics(predictions).drop("model_position"),
        list(MODEL_KEYS),
        "left",
    )
    gate_results = register_passing_models(
        apply_quality_gate(metrics, {run.recipe: thresholds}), registry
    )
    rows = sorted(
        collect_summary(gate_results, "models"), key=lambda row: row.model_position
    )
    passing_models = [row for row in rows if row.status == "registered"]
    comparisons, skip_reasons = _compare_with_production(
        passing_models, run, registry, benchmark
    )
    comparison_fields = [
        {
            "production": comparisons.get(row.model_name),
            "not_compared": skip_reasons.get(row.model_name),
        }
        for row in rows
    ]
    return {
        "recipe": run.recipe,
        "run_id": run.run_id,
        "evaluated_at": now(),
        "thresholds": asdict(thresholds),
        "champion": next((row.model_name for row in rows if row.is_champion), None),
        "failed": not passing_models or any(row.status == "error" for row in rows),
        "models": [
            row.asDict() | comparison
            for row, comparison in zip(rows, comparison_fields)
        ],
    }


def _compare_with_production(
    candidates: list,
    run: TrainedRun,
    registry: ModelRegistry,
    benchmark: DataFrame | None,
) -> tuple[dict[str, dict], dict[str, str]]:
    """Compare candidates with Production, returning results and skip reasons keyed by model name.

    Exceptions are caught broadly so that a corrupt model or benchmark cannot block the report.
    """
    if benchmark is None:
        return {}, {row.model_name: "there is no benchmark" for row in candidates}
    production_df = registry.versions().filter(
        f"recipe = {literal(run.recipe)} AND stage = 'Production'"
    )
    serving_versions = {
        row.model_name: row
        for row in collect_summary(get_serving_versions(production_df), "models")
    }
    pairs, comparisons, skip_reasons = {}, {}, {}
    for candidate in candidates:
        name = candidate.model_name
        if name not in serving_versions:
            skip_reasons[name] = "there is no Production version"
            continue
        try:
            pair = tuple(
                load_version(benchmark.sparkSession, v)
                for v in (candidate, serving_versions[name])
            )
            required_columns = {run.target, *pair[0].features, *pair[1].features}
        except Exception as error:
            skip_reasons[name] = f"a model cannot be loaded: {error!r}"
            continue
        if missing_columns := required_columns - set(benchmark.columns):
            skip_reasons[name] = (
                f"the benchmark lacks {', '.join(sorted(missing_columns))}"
            )
        else:
            pairs[name] = pair

    required_features = {
        name for pair in pairs.values() for model in pair for name in model.features
    }
    try:
        scoring_df = complete_rows(benchmark, sorted({run.target, *required_features}))
        for name, comparison in zip(
            pairs, compare_model_pairs(scoring_df, run.target, list(pairs.values()))
        ):
            if comparison and None not in comparison:
                comparisons[name] = comparison._asdict()
            else:
                skip_reasons[name] = (
                    "a prediction is not finite"
                    if comparison
                    else "the benchmark is empty"
                )
    except Exception as error:
        skip_reasons |= dict.fromkeys(
            pairs, f"the benchmark cannot be scored: {error!r}"
        )
    for name in skip_reasons.keys() & serving_versions.keys():
        logger.warning(
            "%s is not compared with Production: %s", name, skip_reasons[name]
        )
    return comparisons, skip_reasons


def _cleaning_report(plan: SourcePlan, output: Output) -> dict:
    exceeds_loss_threshold = (
        plan.n_rows - output.n_rows
    ) / plan.n_rows > ROW_LOSS_THRESHOLD
    if exceeds_loss_threshold:
        logger.warning(
            "%s kept only %d of %d rows", plan.source_file, output.n_rows, plan.n_rows
        )
    return {
        "table_name": plan.table_name,
        "source_file": plan.source_file,
        "rows_before": plan.n_rows,
        "rows_after": output.n_rows,
        "columns_before": len(plan.columns),
        "columns_after": len(plan.names("kept")),
        "sparse_dropped": sorted(plan.names("sparse")),
        "pattern_dropped": sorted(plan.names("pattern")),
        "cells_filled": sum(column.n_filled for column in plan.columns),
        "fills": {
            column.name: column.fill
            for column in plan.columns
            if column.fill is not None
        },
        "heavy_row_loss": exceeds_loss_threshold,
    }
