"""Validation of raw sources and feature matrices. Checks report failures and never modify data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from tabforge.errors import ValidationError
from tabforge.execution import collect_summary
from tabforge.frames import (
    ROW_ID,
    SOURCE,
    SPLIT,
    column_types,
    with_columns,
    project,
    summarize,
)
from tabforge.functions.cells import as_number, fingerprint, finite, null_if_missing
from tabforge.functions.sql import any_of, array, double, literal, quote, sum_of

MIN_TRAINING_ROWS = 100


@dataclass(frozen=True)
class Bounds:
    """Inclusive bounds for a numeric column; None leaves that side unbounded."""

    min: float | None = None
    max: float | None = None


@dataclass(frozen=True)
class RuleSet:
    """Validation rules for sources whose name contains ``file_pattern``."""

    required_columns: tuple[str, ...] = ()
    numeric_bounds: Mapping[str, Bounds] = field(default_factory=dict)
    min_rows: int = 1
    file_pattern: str = ""


@dataclass(frozen=True)
class ValidationRules(RuleSet):
    """Default rules plus per-file rule sets; the first matching set replaces the defaults."""

    sentinel_values: tuple[str, ...] = ()
    per_file_schemas: tuple[RuleSet, ...] = ()

    @property
    def rule_sets(self) -> tuple[RuleSet, ...]:
        """All rule sets in order of precedence."""
        return (*self.per_file_schemas, self)

    def route(self) -> str:
        """Return a SQL expression for the index of the rule set matching a row's source."""
        index_expr = str(len(self.per_file_schemas))
        for set_index, rule_set in reversed(list(enumerate(self.per_file_schemas))):
            matches = f"contains({SOURCE}, {literal(rule_set.file_pattern)})"
            index_expr = f"if({matches}, {set_index}, {index_expr})"
        return index_expr


@dataclass(frozen=True)
class _Check:
    """Row-level SQL expressions that apply one rule from a rule set to one column."""

    set_no: int
    rule_name: str
    column_name: str
    fails: str
    raw_text: str = "string(NULL)"
    bad_number: str = "double(NULL)"


def count_failures(df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Count rows and failures per source, rule and column in one scan.

    Counts are additive across disjoint subsets of a table. Each source also gets a placeholder
    'min_rows' row, which is evaluated by :func:`evaluate_failure_counts`.
    """
    df, checks = _prepare_checks(df, rules)
    result_exprs = [
        _check_result_expr(
            check.set_no, check.rule_name, check.column_name, f"count_if({check.fails})"
        )
        for check in checks
    ]
    result_exprs += [
        _check_result_expr(set_index, "min_rows", "*", "0L")
        for set_index in range(len(rules.rule_sets))
    ]
    sources_df = summarize(
        df, [SOURCE], n_rows="count(*)", findings=array(result_exprs)
    )
    results_df = sources_df.selectExpr(SOURCE, "n_rows", "inline(findings)")
    return results_df.filter(f"set_no = {rules.route()}").drop("set_no")


def evaluate_failure_counts(counts_df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Evaluate 'min_rows' on :func:`count_failures` output; add ``too_few_rows`` and ``passed``."""
    min_rows_by_set = array(literal(rule_set.min_rows) for rule_set in rules.rule_sets)
    flagged_df = with_columns(
        counts_df, too_few_rows=f"n_rows < {min_rows_by_set}[{rules.route()}]"
    )
    evaluated_df = with_columns(
        flagged_df,
        n_failed="if(rule_name = 'min_rows', bigint(too_few_rows), n_failed)",
    )
    return with_columns(evaluated_df, passed="n_failed = 0")


def validate_sources(df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Return one validation result per source, rule and column.

    A source with too few rows reports only its 'min_rows' result.
    """
    report_df = evaluate_failure_counts(count_failures(df, rules), rules)
    filtered_df = report_df.filter("rule_name = 'min_rows' OR NOT too_few_rows")
    return filtered_df.select(SOURCE, "rule_name", "column_name", "n_failed", "passed")


def raise_on_failures(report_df: DataFrame) -> None:
    """Raise a single ``ValidationError`` listing every failed source and rule, if any."""
    failures = collect_summary(report_df.filter("NOT passed"), "failed rules")
    lines = sorted(
        f"{row[SOURCE]}: {row.rule_name} on {row.column_name} ({row.n_failed})"
        for row in failures
    )
    if lines:
        raise ValidationError(
            "validation failed for\n  " + "\n  ".join(lines), "validation"
        )


def find_failure_cases(df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Return every rule violation with its location, raw text and offending numeric value."""
    df, checks = _prepare_checks(df, rules)
    checks = checks or [_Check(0, "", "", "FALSE")]
    failure_conditions = [
        f"{rules.route()} = {check.set_no} AND {check.fails}" for check in checks
    ]
    case_structs = array(
        f"""struct({condition} AS is_broken, {literal(check.column_name)} AS column_name,
            {literal(check.rule_name)} AS rule_name, {check.raw_text} AS raw_text,
            {check.bad_number} AS bad_number)"""
        for check, condition in zip(checks, failure_conditions)
    )
    cases_df = df.filter(any_of(failure_conditions)).selectExpr(
        SOURCE, ROW_ID, f"inline({case_structs})"
    )
    return cases_df.filter("is_broken").drop("is_broken")


def validate_features(
    df: DataFrame, features: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Validate a train/test feature matrix before training and compute data quality metrics.

    ``reason`` explains why a group failed: too few training rows, or a feature or target column
    that is absent or not numeric. Nulls, infinities and duplicate rows are counted but do not fail
    validation.
    """
    dtypes = column_types(df)
    required_cols = [*features, target]
    value_exprs = {
        name: null_if_missing(quote(name), dtypes[name])
        for name in required_cols
        if name in dtypes
    }
    numeric_cols = [
        name for name in value_exprs if isinstance(dtypes[name], NumericType)
    ]
    schema_errors = [
        literal(f"{name} is {'not numeric' if name in dtypes else 'absent'}")
        for name in required_cols
        if name not in numeric_cols
    ]
    hash_high, hash_low = fingerprint({name: dtypes[name] for name in value_exprs})
    is_train = f"{SPLIT} = 'train'"
    row_stats_df = project(
        df,
        [*by, SPLIT],
        high=f"if({is_train}, {hash_high}, NULL)",
        low=f"if({is_train}, {hash_low}, NULL)",
        n_null=sum_of(f"int(isnull({expr}))" for expr in value_exprs.values()),
        n_infinite=sum_of(
            f"int(abs(double({quote(name)})) <=> double('inf'))"
            for name in numeric_cols
        ),
        label=(
            finite(f"double({quote(target)})")
            if target in numeric_cols
            else "double(NULL)"
        ),
    )
    hash_groups_df = summarize(
        row_stats_df,
        [*by, SPLIT, "high", "low"],
        n="count(*)",
        n_null="sum(n_null)",
        n_infinite="sum(n_infinite)",
        label=f"max(label) FILTER (WHERE {is_train})",
    )
    metrics_df = summarize(
        hash_groups_df,
        by,
        n_train=f"coalesce(sum(n) FILTER (WHERE {is_train}), 0)",
        n_test=f"coalesce(sum(n) FILTER (WHERE {SPLIT} = 'test'), 0)",
        train_share=f"sum(if({is_train}, n, 0)) / sum(n)",
        n_null_cells=f"coalesce(sum(n_null) FILTER (WHERE {is_train}), 0)",
        n_infinite_cells=f"coalesce(sum(n_infinite) FILTER (WHERE {is_train}), 0)",
        n_duplicate_rows=f"coalesce(sum(n - 1) FILTER (WHERE {is_train}), 0)",
        target_min="min(label)",
        target_mean="sum(n * label) / sum(n) FILTER (WHERE label IS NOT NULL)",
        target_max="max(label)",
    )
    min_rows_error = literal(f"fewer than {MIN_TRAINING_ROWS} training rows")
    reasons = [
        f"if(n_train < {MIN_TRAINING_ROWS}, {min_rows_error}, NULL)",
        *schema_errors,
    ]
    report_df = with_columns(
        metrics_df, reason=f"nullif(concat_ws('; ', {array(reasons)}), '')"
    )
    return with_columns(report_df, passed="reason IS NULL")


def _check_result_expr(
    set_index: int, rule_name: str, column_name: str, n_failed: str
) -> str:
    return f"""struct({set_index} AS set_no, {literal(rule_name)} AS rule_name,
        {literal(column_name)} AS column_name, {n_failed} AS n_failed)"""


def _prepare_checks(
    df: DataFrame, rules: ValidationRules
) -> tuple[DataFrame, list[_Check]]:
    """Return ``df`` with a parsed numeric copy of each bounded column, and the checks to run.

    An absent required column fails on every row. Bounds on an absent column are skipped.
    """
    dtypes = column_types(df)
    value_exprs = {
        name: null_if_missing(quote(name), dtype, rules.sentinel_values)
        for name, dtype in dtypes.items()
    }

    def raw_text_expr(name: str) -> str:
        return (
            quote(name) if isinstance(dtypes.get(name), StringType) else "string(NULL)"
        )

    checks, parsed_exprs = [], {}
    for set_index, rule_set in enumerate(rules.rule_sets):
        for name in dict.fromkeys(rule_set.required_columns):
            is_missing = f"isnull({value_exprs.get(name, 'NULL')})"
            checks.append(
                _Check(set_index, "required", name, is_missing, raw_text_expr(name))
            )
        for name, bounds in rule_set.numeric_bounds.items():
            if name not in dtypes:
                continue
            parsed_exprs[f"{name} as number"] = as_number(
                value_exprs[name], dtypes[name]
            )
            parsed_col = quote(f"{name} as number")
            parse_failed = f"(isnotnull({value_exprs[name]}) AND isnull({parsed_col}))"
            out_of_bounds = f"({parsed_col} < {double(bounds.min)} OR {parsed_col} > {double(bounds.max)})"
            checks.append(
                _Check(set_index, "numeric", name, parse_failed, raw_text_expr(name))
            )
            checks.append(
                _Check(
                    set_index,
                    "bounds",
                    name,
                    out_of_bounds,
                    raw_text_expr(name),
                    parsed_col,
                )
            )
    return with_columns(df, **parsed_exprs), checks
