"""Build a wide table with one row per entity from a spine and long- or wide-format side sources.

Every source is reduced to one row per key before it is joined. This removes join skew, and the
joins reuse the partitioning of those aggregations, so each source is shuffled only once.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabforge.errors import MissingInputError, RecipeError, SummaryTooLargeError
from tabforge.execution import collect_summary, map_in_parallel
from tabforge.frames import (
    ROW_ID,
    SOURCE,
    SPLIT,
    column_types,
    project_without_pushdown,
    with_columns,
    project,
    union_by_name,
    summarize,
)
from tabforge.functions.cells import as_number, integer_key
from tabforge.functions.sql import array, is_in, literal, quote
from tabforge.operators.dedup import deduplicate_by_key

MAX_PIVOT_COLUMNS = 10_000
# Up to this width, one filtered aggregate per column beats Spark's pivot, which shuffles twice.
NARROW_PIVOT_COLUMNS = 48
_PROBE_ROWS = 1000


@dataclass(frozen=True)
class Spine:
    """The source that holds the target and defines the rows, optionally filtered to one measure."""

    file_pattern: str
    measure_column: str | None = None
    measure_value: str | None = None


@dataclass(frozen=True)
class Pivot:
    """A long-format source of (entity, measure, value) rows.

    Only measures containing ``measure_filter`` are used, with ``strip_suffix`` removed from their
    names. ``columns`` maps the selected measures to output column names. If it is empty, the
    measures are inferred from the data.
    """

    file_pattern: str
    measure_column: str
    value_column: str
    measure_filter: str = ""
    strip_suffix: str = ""
    columns: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class DirectJoin:
    """A wide-format source that is joined without pivoting."""

    file_pattern: str


@dataclass(frozen=True)
class JoinStrategy:
    """The source roles and the id column from which the integer ``key_column`` is derived."""

    id_column: str
    spine: Spine
    pivots: tuple[Pivot, ...] = ()
    direct_joins: tuple[DirectJoin, ...] = ()
    key_column: str = "entity_key"

    def role(self, source: str) -> Spine | Pivot | DirectJoin | None:
        """Return the first role whose file pattern occurs in the source name, or None."""
        roles = (self.spine, *self.pivots, *self.direct_joins)
        return next((role for role in roles if role.file_pattern in source), None)


@dataclass(frozen=True)
class Assembly:
    """A wide table and a record of how column name collisions were resolved.

    ``discarded`` lists, per source, the columns dropped because an earlier source already had them.
    Spark column names are case-insensitive, so a name that differs from another only by case, or
    matches a reserved column, gets a suffix. ``renamed`` maps it back to the original name.
    """

    table: DataFrame
    discarded: Mapping[str, list[str]] = field(default_factory=dict)
    renamed: Mapping[str, str] = field(default_factory=dict)


def with_join_key(df: DataFrame, strategy: JoinStrategy) -> DataFrame:
    """Replace the id column with the integer join key, which is null if none can be parsed."""
    if strategy.id_column not in df.columns:
        raise RecipeError(
            f"a joined source has no column {strategy.id_column!r}", "no_key"
        )
    other_cols = [name for name in df.columns if name != strategy.id_column]
    return project(
        df, other_cols, **{strategy.key_column: integer_key(quote(strategy.id_column))}
    )


def filter_spine_rows(df: DataFrame, spine: Spine) -> DataFrame:
    """Filter to the spine's measure, or return all rows if no measure is configured."""
    if not (spine.measure_column and spine.measure_value):
        return df
    measure_expr = (
        quote(spine.measure_column) if spine.measure_column in df.columns else "NULL"
    )
    return df.filter(f"string({measure_expr}) = {literal(spine.measure_value)}")


def measure_cells(df: DataFrame, pivot: Pivot, keys: Sequence[str]) -> DataFrame:
    """Return a long-format source's valid rows as ``keys``, row id, measure and numeric value."""
    raw_measure_expr = f"string({quote(pivot.measure_column)})"
    cells = project_without_pushdown(
        df.filter(f"contains({raw_measure_expr}, {literal(pivot.measure_filter)})"),
        [ROW_ID],
        **{key: quote(key) for key in keys},
        measure=_measure_name(pivot),
        value=as_number(
            quote(pivot.value_column), column_types(df)[pivot.value_column]
        ),
    )
    if pivot.columns:
        cells = cells.filter(is_in("measure", pivot.columns))
    return cells.filter(
        " AND ".join(f"{quote(name)} IS NOT NULL" for name in ["value", *keys])
    )


def pivot_first(
    cells: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Pivot :func:`measure_cells` output to one row per key, taking each measure's first value."""
    agg_expr = f"min_by(value, {ROW_ID})"
    if len(columns) > NARROW_PIVOT_COLUMNS:
        df = (
            cells.groupBy(*map(quote, keys))
            .pivot("measure", list(columns))
            .agg(F.expr(agg_expr))
        )
        return df.toDF(*keys, *columns.values())
    filtered_aggs = {
        name: f"{agg_expr} FILTER (WHERE measure = {literal(measure)})"
        for measure, name in columns.items()
    }
    return summarize(cells, keys, **filtered_aggs)


def pivot_each_source(cells: DataFrame, key: str) -> DataFrame:
    """Apply :func:`pivot_first` to sources with different measures in a single shuffle.

    ``measure_ids`` holds the sorted measures of the row's source and ``scores`` holds their values.
    """
    pairs_df = cells.select(SOURCE, "measure").distinct()
    measures, columns = {}, {}
    for source, measure in sorted(
        collect_summary(pairs_df, "measures", MAX_PIVOT_COLUMNS)
    ):
        measures.setdefault(source, []).append(measure)
        columns.setdefault(measure, f"score_{len(columns)}")

    def build_array_expr(to_expr: Callable[[str], str], element_type: str) -> str:
        cases = (
            f"WHEN {literal(s)} THEN {array(map(to_expr, m))}"
            for s, m in measures.items()
        )
        case_expr = f"CASE {SOURCE} {' '.join(cases)} END" if measures else "NULL"
        return f"CAST({case_expr} AS ARRAY<{element_type}>)"

    return project(
        pivot_first(cells, [SOURCE, key], columns) if columns else cells,
        [SOURCE, key],
        measure_ids=build_array_expr(literal, "STRING"),
        scores=build_array_expr(columns.get, "DOUBLE"),
    )


def assemble(sources: Mapping[str, DataFrame], strategy: JoinStrategy) -> Assembly:
    """Left-join all side sources, in name order, onto the spine's first row per key.

    The joins never duplicate or drop spine rows, and null keys never match. Sources without a role
    are skipped, as are long-format sources that lack their measure or value column.
    """
    key = strategy.key_column
    spines = [name for name in sources if strategy.role(name) is strategy.spine]
    if not spines:
        pattern = strategy.spine.file_pattern
        raise MissingInputError(f"no spine source matches {pattern!r}", "no_spine")
    if len(spines) > 1:
        matching = ", ".join(sorted(spines))
        raise RecipeError(
            f"several sources match the spine: {matching}", "several_spines"
        )
    spine_df = filter_spine_rows(sources[spines[0]], strategy.spine)
    wide_df = deduplicate_by_key(with_join_key(spine_df, strategy), [key])

    side_names = sorted(
        name for name in sources if strategy.role(name) and name not in spines
    )
    side_sources = map_in_parallel(
        spine_df.sparkSession,
        lambda name: _SideSource(
            with_join_key(sources[name], strategy), strategy.role(name), key
        ),
        side_names,
    )
    allocator = _ColumnNameAllocator(
        wide_df.columns, reserved={ROW_ID, SOURCE, SPLIT, key}
    )
    discarded = {}
    for source_name, side_source in zip(side_names, side_sources):
        duplicate_cols = [
            name for name in side_source.columns.values() if name in allocator
        ]
        if duplicate_cols:
            discarded[source_name] = duplicate_cols
        new_cols = {
            input_name: allocator.claim(name)
            for input_name, name in side_source.columns.items()
            if name not in duplicate_cols
        }
        if new_cols:
            wide_df = wide_df.join(side_source.one_row_per_key(new_cols), key, "left")
    ordered_cols = [ROW_ID, *(name for name in wide_df.columns if name != ROW_ID)]
    return Assembly(project(wide_df, ordered_cols), discarded, allocator.renamed)


def union_sources(sources: Iterable[DataFrame]) -> Assembly:
    """Union sources by column name, casting columns with conflicting types to string."""
    sources = list(sources)
    if not sources:
        raise MissingInputError("there is no source to stack")
    types = {}
    for source_df in sources:
        for name, dtype in column_types(source_df).items():
            types.setdefault(name, set()).add(
                "number" if isinstance(dtype, NumericType) else dtype
            )

    def align_types(df: DataFrame) -> DataFrame:
        conflicting_cols = [name for name in df.columns if len(types[name]) > 1]
        return with_columns(
            df, **{name: f"string({quote(name)})" for name in conflicting_cols}
        )

    return Assembly(union_by_name(map(align_types, sources)))


class _SideSource:
    """A source to join onto the spine. ``columns`` maps its measures or columns to output names."""

    def __init__(self, df: DataFrame, role: Pivot | DirectJoin, key: str) -> None:
        self.rows, self.role, self.key = df, role, key
        self.columns = {}
        if isinstance(role, DirectJoin):
            self.columns = {
                name: name for name in df.columns if name not in (ROW_ID, key)
            }
        elif {role.measure_column, role.value_column} <= set(df.columns):
            self.rows = measure_cells(df, role, [key])
            measures = _find_present_measures(df, role, key)
            self.columns = {
                name: role.columns.get(name, name) for name in sorted(measures)
            }

    def one_row_per_key(self, columns: Mapping[str, str]) -> DataFrame:
        if isinstance(self.role, Pivot):
            return pivot_first(self.rows, [self.key], columns)
        select_exprs = {name: quote(input_name) for input_name, name in columns.items()}
        selected_df = project(self.rows, [ROW_ID, self.key], **select_exprs)
        return deduplicate_by_key(selected_df, [self.key]).drop(ROW_ID)


def _measure_name(pivot: Pivot) -> str:
    return f"replace(string({quote(pivot.measure_column)}), {literal(pivot.strip_suffix)}, '')"


def _find_present_measures(df: DataFrame, pivot: Pivot, key: str) -> set[str]:
    """Return the measures that have at least one valid row.

    The first rows are sampled, so the full scan only parses keys and values for measures missing
    from the sample. The scan is skipped if the sample contains every declared measure.
    """

    def get_measures(source_df: DataFrame) -> DataFrame:
        return measure_cells(source_df, pivot, [key]).select("measure")

    seen = {row[0] for row in get_measures(df).take(_PROBE_ROWS)}
    if seen == set(pivot.columns):
        return seen
    unseen = get_measures(
        df.filter(f"NOT {is_in(_measure_name(pivot), sorted(seen))}")
    ).distinct()
    measures = seen | {
        row[0] for row in collect_summary(unseen, "measures", MAX_PIVOT_COLUMNS)
    }
    if len(measures) > MAX_PIVOT_COLUMNS:
        raise SummaryTooLargeError(f"more than {MAX_PIVOT_COLUMNS:,} measures")
    return measures


class _ColumnNameAllocator:
    """Allocates case-insensitively unique column names that avoid the reserved names."""

    def __init__(self, existing: Iterable[str], reserved: set[str]) -> None:
        self.exact = set(existing) - reserved
        self.folded = {"", *(name.lower() for name in self.exact | reserved)}
        self.renamed = {}

    def __contains__(self, name: str) -> bool:
        return name in self.exact

    def claim(self, name: str) -> str:
        unique_name = name
        while unique_name.lower() in self.folded:
            unique_name += "~"
        self.exact.add(name)
        self.folded.add(unique_name.lower())
        if unique_name != name:
            self.renamed[unique_name] = name
        return unique_name
