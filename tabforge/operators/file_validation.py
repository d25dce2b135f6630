"""Batch validation of landing files against rule sets stored in a table.

A rule set has rule_id, recipe, file_pattern (null marks the recipe's fallback), min_rows,
required_columns, and numeric_bounds as a list of (column_name, min_value, max_value).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from tabforge.errors import ValidationError
from tabforge.execution import collect_summary
from tabforge.frames import (
    project_without_pushdown,
    with_columns,
    create_local_df,
    project,
    summarize,
)
from tabforge.functions.cells import number, null_if_in
from tabforge.functions.sql import any_of, literal, sum_of
from tabforge.operators.lookup import Lookup
from tabforge.operators.validation import Bounds, RuleSet, ValidationRules
from tabforge.sources.landing_records import cell_at, decode_csv, record_rows

RULE_SETS_SCHEMA = """rule_id bigint, recipe string, file_pattern string, min_rows bigint,
    required_columns array<string>,
    numeric_bounds array<struct<column_name: string, min_value: double, max_value: double>>"""


def assign_rule_sets(files_df: DataFrame, rule_sets_df: DataFrame) -> DataFrame:
    """Add each file's ``rule``: its recipe's first matching set, else the fallback, else null."""
    rule_expr = """struct(isnull(file_pattern) AS is_fallback, rule_id, file_pattern, min_rows,
        array_compact(required_columns) AS required_columns, numeric_bounds)"""
    recipe_rules_df = summarize(
        rule_sets_df, ["recipe"], rules=f"sort_array(collect_list({rule_expr}))"
    )
    joined_df = Lookup.of(recipe_rules_df).attach(
        files_df, ["recipe"], spread_by=["file_id"]
    )
    match_predicate = "r -> r.is_fallback OR contains(file_name, r.file_pattern)"
    return with_columns(
        joined_df, rule=f"get(filter(rules, {match_predicate}), 0)"
    ).drop("rules")


def validate_csv_files(
    files_df: DataFrame, rule_sets_df: DataFrame, sentinels: Sequence[str]
) -> DataFrame:
    """Run :func:`evaluate_file_rules` on CSV files, using the rules of each file's recipe."""
    blocks_df = decode_csv(
        assign_rule_sets(files_df, rule_sets_df), carry=["file_name", "rule"]
    )
    return evaluate_file_rules(blocks_df, sentinels)


def validate_decoded_files(blocks_df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Run :func:`evaluate_file_rules` on the decoded files of one recipe.

    rule_id is the 1-based index of the matching rule set.
    """
    rows = [
        (
            rule_id,
            "",
            rule_set.file_pattern,
            rule_set.min_rows,
            rule_set.required_columns,
            _bounds_to_rows(rule_set),
        )
        for rule_id, rule_set in enumerate(rules.rule_sets, start=1)
    ]
    rule_sets_df = create_local_df(blocks_df.sparkSession, rows, RULE_SETS_SCHEMA)
    return evaluate_file_rules(
        assign_rule_sets(with_columns(blocks_df, recipe="''"), rule_sets_df),
        rules.sentinel_values,
    )


def raise_on_invalid_files(results_df: DataFrame) -> None:
    """Raise a single ValidationError listing every file that did not pass."""
    invalid_files = sorted(
        collect_summary(results_df.filter("status != 'passed'"), "bad files")
    )
    lines = [
        f"{row.file_name} (file {row.file_id}): {row.problem or row.status}"
        for row in invalid_files
    ]
    if lines:
        raise ValidationError(
            "validation failed for\n  " + "\n  ".join(lines), "validation"
        )


def evaluate_file_rules(blocks_df: DataFrame, sentinels: Sequence[str]) -> DataFrame:
    """Validate decoded files against their assigned rule sets, returning one row per file.

    status is 'unreadable', 'too_few_rows', 'failed' or 'passed'. The four failure counts are null
    for the first two statuses. Numeric bounds alone do not make a column required.
    """
    bounds_expr = "filter(rule.numeric_bounds, b -> b.column_name = name)"
    constraints_expr = f"""transform(header, (name, i) -> named_struct(
        'place', i,
        'is_required', array_contains(rule.required_columns, name),
        'is_bounded', array_size({bounds_expr}) > 0,
        'low', array_max({bounds_expr}.min_value),
        'high', array_min({bounds_expr}.max_value)))"""
    annotated_df = with_columns(
        blocks_df,
        rule_id="rule.rule_id",
        n_rows="n_records",
        is_checked="problem IS NULL AND n_records >= coalesce(rule.min_rows, 0)",
        n_absent="coalesce(array_size(array_except(rule.required_columns, header)), 0L)",
        demands=f"filter({constraints_expr}, demand -> demand.is_required OR demand.is_bounded)",
    )
    output_columns = ["file_id", "file_name", "rule_id", "problem", "n_rows"]
    keys = [*output_columns, "is_checked", "n_absent"]
    records_df = record_rows(annotated_df, [*keys, "demands"])
    cells_df = with_columns(
        records_df, demand="explode_outer(if(cells IS NULL, NULL, demands))"
    )
    cells_df = with_columns(
        with_columns(cells_df, cell=cell_at("demand.place")),
        cell=null_if_in("cell", sentinels),
    )
    value_expr = f"if(demand.is_bounded, {number('cell')}, NULL)"
    cells_df = project_without_pushdown(
        cells_df, [*keys, "place", "demand"], is_null="cell IS NULL", value=value_expr
    )
    violations = {
        "n_null": "demand.is_required AND is_null",
        "n_not_numeric": "demand.is_bounded AND NOT is_null AND value IS NULL",
        "n_out_of_bounds": "value < demand.low OR value > demand.high",
    }
    # Only invalid cells need aggregating. Keep each block's first record so valid files appear too.
    cells_df = cells_df.filter(any_of(["coalesce(place, 0) = 0", *violations.values()]))
    count_exprs = {
        name: f"count_if({condition})" for name, condition in violations.items()
    }
    failure_columns = ["n_absent", *count_exprs]
    return project(
        summarize(cells_df, keys, **count_exprs),
        output_columns,
        status=f"""CASE WHEN problem IS NOT NULL THEN 'unreadable'
            WHEN NOT is_checked THEN 'too_few_rows'
            WHEN {sum_of(failure_columns)} > 0 THEN 'failed' ELSE 'passed' END""",
        **{name: f"if(is_checked, {name}, NULL)" for name in failure_columns},
    )


def get_recipe_rules(
    rule_sets_df: DataFrame, recipe: str, sentinels: Sequence[str]
) -> ValidationRules:
    """Collect a recipe's rule sets from the table into the ValidationRules used by a run."""
    recipe_rules_df = rule_sets_df.filter(f"recipe = {literal(recipe)}")
    rows = sorted(
        collect_summary(recipe_rules_df, "rule sets"), key=lambda row: row.rule_id
    )
    fallbacks = (_rule_set_from_row(row) for row in rows if row.file_pattern is None)
    fallback = next(fallbacks, RuleSet(min_rows=0))
    per_file_rules = tuple(
        _rule_set_from_row(row) for row in rows if row.file_pattern is not None
    )
    return ValidationRules(
        **vars(fallback),
        sentinel_values=tuple(sentinels),
        per_file_schemas=per_file_rules,
    )


def _bounds_to_rows(rule_set: RuleSet) -> list[tuple]:
    return [
        (name, bounds.min, bounds.max)
        for name, bounds in rule_set.numeric_bounds.items()
    ]


def _rule_set_from_row(row: Row) -> RuleSet:
    valid_bounds = (
        bound for bound in row.numeric_bounds if bound and bound.column_name
    )
    return RuleSet(
        required_columns=tuple(filter(None, row.required_columns)),
        numeric_bounds={
            b.column_name: Bounds(b.min_value, b.max_value) for b in valid_bounds
        },
        min_rows=row.min_rows,
        file_pattern=row.file_pattern or "",
    )
