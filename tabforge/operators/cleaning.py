"""Clean raw sources: null out sentinels, cast types, drop columns, impute and deduplicate.

One scan per table fits the plans for all of its sources. Applying them takes a projection and one
deduplication shuffle, shared by all sources with the same output schema.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from tabforge.execution import collect_summary, materialize_counted, new_work_dir
from tabforge.extensions import BUILT_IN_IMPUTERS, custom_imputers
from tabforge.frames import (
    ROW_ID,
    SOURCE,
    TABLE,
    Tables,
    data_columns,
    with_columns,
    numeric_columns,
    project,
    summarize,
)
from tabforge.functions.cells import as_number, is_number, null_if_missing, null_if_in
from tabforge.functions.sql import double, is_in, literal, quote
from tabforge.operators.counts import COLUMN_KEYS, cell_counts
from tabforge.operators.dedup import drop_duplicates
from tabforge.operators.imputation import fit_chained_imputer
from tabforge.operators.ordering import quantiles
from tabforge.sources.storage import Folder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for cleaning sources.

    Protected columns only have their sentinel values replaced with null. Label columns may also be
    cast to numeric, but are never dropped as sparse or imputed, which would fabricate labels.
    ``keep_columns`` are imputed as usual but never dropped as sparse.
    """

    sentinel_values: tuple[str, ...] = ()
    protect_columns: tuple[str, ...] = ()
    label_columns: tuple[str, ...] = ()
    keep_columns: tuple[str, ...] = ()
    drop_column_patterns: tuple[str, ...] = ()
    duplicates_subset: tuple[str, ...] | None = None
    impute_strategy: str = "median"
    max_null_share: float = 0.5

    def __post_init__(self) -> None:
        if self.impute_strategy not in (*BUILT_IN_IMPUTERS, *custom_imputers):
            logger.warning(
                "unknown impute_strategy %r: using medians", self.impute_strategy
            )

    def drops_by_name(self, column: str) -> bool:
        """Return whether the column name contains a drop pattern, ignoring case."""
        return any(
            pattern.lower() in column.lower() for pattern in self.drop_column_patterns
        )

    def keeps_gaps(self, column: str) -> bool:
        """Return whether the column is exempt from imputation and from being dropped as sparse."""
        return column in self.protect_columns or column in self.label_columns


@dataclass(frozen=True)
class ColumnPlan:
    """The cleaning plan for one column of one source."""

    name: str
    stored_type: DataType
    decision: str
    is_numeric: bool
    fill: float | str | None
    n_filled: int

    def typed(self, sentinels: tuple[str, ...]) -> str:
        """Return SQL for the column cast to its cleaned type, before imputation."""
        expr = null_if_missing(quote(self.name), self.stored_type, sentinels)
        if self.is_numeric and (
            self.n_filled or isinstance(self.stored_type, StringType)
        ):
            return as_number(expr, self.stored_type)
        return expr


@dataclass(frozen=True)
class SourcePlan:
    """The fitted cleaning plan for one source."""

    table_name: str
    source_file: str
    n_rows: int
    columns: tuple[ColumnPlan, ...]
    rules: CleaningRules

    def names(self, decision: str) -> list[str]:
        """Return the column names with this decision: 'kept', or 'sparse'/'pattern' if dropped."""
        return [column.name for column in self.columns if column.decision == decision]

    @property
    def regressed(self) -> list[str]:
        """The columns imputed by chained regression."""
        return [
            column.name
            for column in self.columns
            if column.n_filled and column.fill is None
        ]

    @property
    def layout(self) -> tuple[tuple[str, str], ...]:
        """The name and typed SQL expression of each kept column."""
        kept_cols = (col for col in self.columns if col.decision == "kept")
        return tuple(
            (col.name, col.typed(self.rules.sentinel_values)) for col in kept_cols
        )

    def fill(self, tables: Tables) -> DataFrame:
        """Select, cast and impute the source's kept columns, without deduplicating."""
        return SourceGroup(tables[self.table_name], (self,)).fill().drop(SOURCE)

    def clean(self, tables: Tables) -> DataFrame:
        """Return the fully cleaned source. Deduplication runs after imputation."""
        subset = self.rules.duplicates_subset
        return drop_duplicates(self.fill(tables), subset, max_rows=self.n_rows)


@dataclass(frozen=True)
class SourceGroup:
    """Sources of one table that share a layout and can be cleaned in a single scan."""

    table: DataFrame
    plans: tuple[SourcePlan, ...]

    def fill(self) -> DataFrame:
        """Select, cast and impute columns with per-source values, retaining the source column."""
        first_plan = self.plans[0]
        fill_cases = defaultdict(list)
        for plan in self.plans:
            for column in (column for column in plan.columns if column.n_filled):
                when_clause = (
                    f"WHEN {literal(plan.source_file)} THEN {literal(column.fill)}"
                )
                fill_cases[column.name].append(when_clause)
        select_exprs = {
            name: (
                f"coalesce({expr}, CASE {SOURCE} {' '.join(fill_cases[name])} END)"
                if fill_cases[name]
                else expr
            )
            for name, expr in first_plan.layout
        }
        sources_df = self.table.filter(
            is_in(SOURCE, [plan.source_file for plan in self.plans])
        )
        df = project(sources_df, [ROW_ID, SOURCE], **select_exprs)
        if not first_plan.regressed:
            return df
        input_cols = [
            c for c in numeric_columns(df) if c not in first_plan.rules.label_columns
        ]
        return fit_chained_imputer(df, input_cols).apply(df, first_plan.regressed)

    def clean(self, colocate_by: str | None = None) -> DataFrame:
        """Apply :meth:`fill`, then :func:`drop_duplicates` within each source."""
        subset = self.plans[0].rules.duplicates_subset
        n_rows = sum(plan.n_rows for plan in self.plans)
        return drop_duplicates(
            self.fill(), subset, [SOURCE], max_rows=n_rows, together=colocate_by
        )


def group_sources(tables: Tables, plans: Sequence[SourcePlan]) -> list[SourceGroup]:
    """Group source plans by table and layout.

    Chained regressions are fitted per source, so a table that needs them is first sorted by source
    and written to the shared work directory. Each fit then reads only its own rows.
    """
    tables, groups = dict(tables), defaultdict(list)
    for name in {plan.table_name for plan in plans if plan.regressed}:
        spark = tables[name].sparkSession
        staging_dir = Folder(spark, new_work_dir(spark, "sources"))
        tables[name] = staging_dir.write_table(tables[name], SOURCE)
    for plan in plans:
        groups[
            plan.table_name, plan.source_file if plan.regressed else plan.layout
        ].append(plan)
    return [
        SourceGroup(tables[name], tuple(group)) for (name, _), group in groups.items()
    ]


def column_decisions(tables: Tables, rules: CleaningRules) -> DataFrame:
    """Compute the inferred type, keep/drop decision and fill value for each source column.

    A text column is treated as numeric if over half of its non-null values parse as numbers.
    Numeric columns are imputed with their exact median or a custom imputer's value. Text columns
    are imputed with their mode, taking the smallest value on ties.
    """
    names = {name for table in tables.values() for name in data_columns(table)}
    is_protected = is_in("column_name", rules.protect_columns)
    preserves_nulls = is_in("column_name", sorted(filter(rules.keeps_gaps, names)))
    may_be_sparse = f"({preserves_nulls} OR {is_in('column_name', rules.keep_columns)})"
    matches_drop_pattern = is_in(
        "column_name", sorted(filter(rules.drops_by_name, names))
    )

    def build_text_expr(name: str) -> str:
        text_expr = f"string({quote(name)})"
        if rules.keeps_gaps(name) or rules.drops_by_name(name):
            # The column is never imputed, so limit cardinality by mapping it to two placeholders.
            is_present = f"isnotnull({null_if_in(text_expr, rules.sentinel_values)})"
            return f"if({is_present}, if({is_number(text_expr)}, '0', ''), NULL)"
        return null_if_in(text_expr, rules.sentinel_values)

    counts_df, n_counts = materialize_counted(cell_counts(tables, build_text_expr))
    stats_df = summarize(
        counts_df,
        COLUMN_KEYS,
        is_text="max(is_text)",
        n_rows="sum(n)",
        n_non_null="sum(if(text IS NULL AND number IS NULL, 0, n))",
        n_numbers="sum(if(number IS NULL, 0, n))",
        commonest="min_by(text, struct(-n, text)) FILTER (WHERE text IS NOT NULL)",
    )
    if imputer := custom_imputers.get(rules.impute_strategy):
        fill_expr = imputer(F.col("number"), F.col("n")).cast("double")
        fill_values_df = counts_df.groupBy(*COLUMN_KEYS).agg(fill_expr.alias("fill"))
    else:
        fill_values_df = quantiles(
            counts_df, COLUMN_KEYS, {"fill": 0.5}, "number", n_counts
        )
    stats_df = stats_df.join(fill_values_df, list(COLUMN_KEYS), "left")
    stats_df = with_columns(
        stats_df,
        is_numeric=f"NOT is_text OR 2 * n_numbers > n_non_null AND NOT {is_protected}",
    )
    stats_df = with_columns(
        stats_df, n_missing="n_rows - if(is_numeric, n_numbers, n_non_null)"
    )
    stats_df = with_columns(
        stats_df,
        null_share="n_missing / n_rows",
        decision=f"""CASE
            WHEN n_missing / n_rows > {double(rules.max_null_share)} AND NOT {may_be_sparse}
                THEN 'sparse'
            WHEN {matches_drop_pattern} THEN 'pattern'
            ELSE 'kept' END""",
    )
    is_imputed = f"decision = 'kept' AND NOT {preserves_nulls}"
    return with_columns(
        stats_df,
        fill_number=f"if({is_imputed} AND is_numeric, fill, NULL)",
        fill_text=f"if({is_imputed} AND NOT is_numeric, coalesce(commonest, 'unknown'), NULL)",
    ).drop("is_text", "commonest", "fill")


def fit_cleaning(tables: Tables, rules: CleaningRules) -> list[SourcePlan]:
    """Fit a cleaning plan for every non-empty source, sorted by table and source."""
    decisions_df = column_decisions(
        {name: _drop_protected_columns(table, rules) for name, table in tables.items()},
        rules,
    )
    stats_by_source = defaultdict(dict)
    for row in collect_summary(decisions_df, "source columns"):
        stats_by_source[row[TABLE], row[SOURCE]][row.column_name] = row
    plans = []
    for (table_name, source_file), stats in sorted(stats_by_source.items()):
        types = data_columns(tables[table_name])
        columns = tuple(
            _build_column_plan(name, dtype, stats, rules)
            for name, dtype in types.items()
        )
        n_rows = next(iter(stats.values())).n_rows
        plans.append(SourcePlan(table_name, source_file, n_rows, columns, rules))
    return plans


def drop_columns_by_name(tables: Tables, rules: CleaningRules) -> dict[str, DataFrame]:
    """Drop the columns that match a drop pattern. They are only needed for reporting."""
    return {
        name: table.drop(*filter(rules.drops_by_name, data_columns(table)))
        for name, table in tables.items()
    }


def _drop_protected_columns(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Drop protected columns, since no cleaning decision depends on their values.

    If every column is protected, add a null placeholder column so that rows can still be counted.
    """
    unprotected = [
        name for name in data_columns(df) if name not in rules.protect_columns
    ]
    return project(
        df, [SOURCE, *unprotected], **({} if unprotected else {"blank": "string(NULL)"})
    )


def _build_column_plan(
    name: str, stored_type: DataType, stats: dict, rules: CleaningRules
) -> ColumnPlan:
    """Build the cleaning plan for one column.

    Date, boolean and nested values pass through. Chained regression only imputes numeric columns.
    """
    if name in rules.protect_columns:
        decision = "pattern" if rules.drops_by_name(name) else "kept"
        return ColumnPlan(
            name, stored_type, decision, is_numeric=False, fill=None, n_filled=0
        )
    row = stats[name]
    fill_value = row.fill_number if row.is_numeric else row.fill_text
    is_imputed = fill_value is not None and isinstance(
        stored_type, (StringType, NumericType)
    )
    if rules.impute_strategy == "iterative":
        fill_value = None
        is_imputed = is_imputed and row.is_numeric
    n_filled = row.n_missing if is_imputed else 0
    return ColumnPlan(
        name, stored_type, row.decision, row.is_numeric, fill_value, n_filled
    )
