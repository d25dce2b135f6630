"""Column-level and row-level data profiling.

Functions that take ``counts_df`` expect the output of ``cell_counts``, so they can all share a
single scan of the data.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabforge.execution import materialize_counted
from tabforge.frames import (
    ROW_ID,
    SOURCE,
    TABLE,
    data_columns,
    with_columns,
    project,
    union_by_name,
    summarize,
)
from tabforge.functions.cells import fingerprint, finite, is_finite
from tabforge.functions.sql import array, double, literal, quote
from tabforge.operators.counts import COLUMN_KEYS, finite_values, melt, value_counts
from tabforge.operators.lookup import Lookup
from tabforge.operators.ordering import quantiles

PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Maps each alert name to the SQL condition on column statistics that triggers it.
ALERTS = {
    "constant": "n_distinct = 1",
    "unique": "n_values > 1 AND n_distinct = n_values",
    "missing": "missing_share > 0.01D",
    "high_cardinality": "is_text AND n_distinct > 50",
    "zeros": "NOT is_text AND n_zeros / n_rows > 0.01D",
    "skewed": "abs(skew) > 20",
    "correlated": "strongest_correlation > 0.9D",
}

_HAS_VALUE = "(text IS NOT NULL OR number IS NOT NULL)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def compute_column_statistics(counts_df: DataFrame) -> DataFrame:
    """Compute each column's inferred type and its missing, distinct and singleton value counts.

    ``chi_square`` compares the value counts against a uniform distribution.
    """
    frequency = f"if({_HAS_VALUE}, n, NULL)"
    stats_df = summarize(
        counts_df,
        COLUMN_KEYS,
        is_text="max(is_text)",
        n_rows="sum(n)",
        n_values=f"sum(if({_HAS_VALUE}, n, 0))",
        n_numbers="sum(if(number IS NULL, 0, n))",
        n_zeros="sum(if(number = 0, n, 0))",
        n_distinct=f"count_if({_HAS_VALUE})",
        n_seen_once=f"count_if({_HAS_VALUE} AND n = 1)",
        count_variance=f"var_pop({frequency}) * int(min({frequency}) < max({frequency}))",
    )
    return with_columns(
        stats_df,
        kind="CASE n_values WHEN 0 THEN 'empty' WHEN n_numbers THEN 'numeric' ELSE 'text' END",
        n_missing="n_rows - n_values",
        missing_share="(n_rows - n_values) / n_rows",
        chi_square="try_divide(count_variance * n_distinct * n_distinct, n_values)",
    ).drop("count_variance", "n_numbers")


def estimate_distinct_counts(df: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct counts per source and column with HyperLogLog, to about 1% by default.

    Only one fixed-size sketch per column and task is shuffled, regardless of cardinality.
    """

    def build_estimate_expr(name: str) -> str:
        column = quote(name)
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        sketch = f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {precision_bits})"
        # Union the sketch with itself to make the estimate independent of row order.
        return f"""struct({literal(name)} AS column_name, count({column}) AS n_values,
            hll_sketch_estimate(hll_union({sketch}, {sketch})) AS approx_distinct)"""

    estimates_df = summarize(
        df, [SOURCE], estimates=array(map(build_estimate_expr, data_columns(df)))
    )
    return estimates_df.selectExpr(SOURCE, "inline(estimates)")


def get_top_values(counts_df: DataFrame, size: int = 10) -> DataFrame:
    """Return each column's top 'frequent', 'smallest' and 'largest' values.

    Ties are broken by string value in ascending order.
    """
    entries_df = counts_df.filter(_HAS_VALUE).selectExpr(
        *COLUMN_KEYS,
        "coalesce(text, string(number)) AS cell_text",
        "n AS n_rows",
        """stack(3, 'frequent', double(-n), 'smallest', number + 0D, 'largest', 0D - number)
            AS (list_name, sort_key)""",
    )

    def take_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_top_k_entries(batch, size) for batch in batches)

    # Spark's built-in top-k sorts the whole partition, so reduce each batch to its top k first.
    entries_df = entries_df.filter("sort_key IS NOT NULL").mapInArrow(
        take_top_k, entries_df.schema
    )
    window = (
        f"PARTITION BY {', '.join(COLUMN_KEYS)}, list_name ORDER BY sort_key, cell_text"
    )
    ranked_df = with_columns(entries_df, place=f"row_number() OVER ({window})")
    return ranked_df.filter(f"place <= {size}").drop("sort_key")


def compute_text_statistics(counts_df: DataFrame) -> DataFrame:
    """Compute length and word statistics per text column, tokenizing each distinct value once."""
    text_df = counts_df.filter("text IS NOT NULL")
    length_stats_df = summarize(
        text_df,
        COLUMN_KEYS,
        n_values="sum(n)",
        min_length="min(length(text))",
        mean_length="sum(n * length(text)) / sum(n)",
        max_length="max(length(text))",
    )
    lowercase_expr = f"translate(text, '{_UPPER_CASE}', '{_UPPER_CASE.lower()}')"
    words_df = with_columns(
        text_df, word=f"explode(split({lowercase_expr}, '[ \\t\\r\\n]+'))"
    ).filter("word != ''")
    word_stats_df = summarize(
        summarize(words_df, [*COLUMN_KEYS, "word"], n="sum(n)"),
        COLUMN_KEYS,
        n_words="sum(n)",
        n_distinct_words="count(*)",
        top_word="min_by(word, struct(-n, word))",
        top_word_count="max(n)",
    )
    joined_df = length_stats_df.join(word_stats_df, list(COLUMN_KEYS), "left")
    return joined_df.fillna(0, ["n_words", "n_distinct_words", "top_word_count"])


def numeric_shape(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute per-column counts, range and bias-corrected moments of finite values in one scan."""
    melted_df = melt(
        frame, {name: f"nanvl(double({quote(name)}), NULL)" for name in columns}, by
    )
    stats_df = summarize(
        with_columns(melted_df, x=finite("value")),
        [*by, "column_name"],
        n_missing="count_if(value IS NULL)",
        n_infinite="count(value) - count(x)",
        n_finite="count(x)",
        n_zeros="count_if(x = 0)",
        n_negative="count_if(x < 0)",
        mean="avg(x)",
        deviation="stddev_samp(x) * int(min(x) < max(x))",
        min_value="min(x)",
        max_value="max(x)",
        skew="skewness(x)",
        excess_kurtosis="kurtosis(x)",
    )
    n = "double(n_finite)"
    return with_columns(
        stats_df,
        skew=f"""CASE WHEN {n} < 3 THEN NULL WHEN min_value = max_value THEN 0
            ELSE skew * sqrt({n} * ({n} - 1)) / ({n} - 2) END""",
        excess_kurtosis=f"""CASE WHEN {n} < 4 THEN NULL WHEN min_value = max_value THEN 0
            ELSE (({n} + 1) * excess_kurtosis + 6) * ({n} - 1) / (({n} - 2) * ({n} - 3)) END""",
    )


def compute_numeric_statistics(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Extend :func:`numeric_shape` with exact percentiles, IQR and median absolute deviation."""
    keys = [*by, "column_name"]
    counts_df, n_counts = materialize_counted(
        value_counts(frame, finite_values(columns), by)
    )
    percentile_lookup = Lookup.of(
        quantiles(counts_df, keys, PERCENTILES, max_rows=n_counts)
    )
    joined_df = percentile_lookup.attach(counts_df, keys, spread_by=["value"])
    deviations_df = with_columns(joined_df, value="abs(value - p50)")
    mad_df = quantiles(deviations_df, keys, {"mad": 0.5}, max_rows=n_counts)
    dispersion_df = percentile_lookup.table.join(mad_df, keys)
    return with_columns(
        numeric_shape(frame, columns, by).join(dispersion_df, keys, "left"),
        iqr="p75 - p25",
    )


def estimate_percentiles(
    frame: DataFrame, value_col: str, by: Sequence[str], rank_error: float = 0.0002
) -> DataFrame:
    """Compute approximate percentiles and the exact count and range of finite values per group."""
    column = quote(value_col)
    probabilities = array(map(double, PERCENTILES.values()))
    stats_df = summarize(
        frame.filter(is_finite(column)),
        by,
        n_values="count(*)",
        min_value=f"min({column})",
        max_value=f"max({column})",
        estimates=f"percentile_approx({column}, {probabilities}, {round(1 / rank_error)})",
    )
    percentile_exprs = {name: f"estimates[{i}]" for i, name in enumerate(PERCENTILES)}
    return with_columns(stats_df, **percentile_exprs).drop("estimates")


def assign_equal_width_bins(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str], n_bins: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with finite values replaced by bin indices, and each column's range.

    The maximum falls in the last bin. All values of a constant column fall in bin 0.
    """
    value_exprs = finite_values(columns)
    range_exprs = {}
    for i, value in enumerate(value_exprs.values()):
        range_exprs |= {f"_low_{i}": f"min({value})", f"_high_{i}": f"max({value})"}
        range_exprs[f"_width_{i}"] = (
            f"coalesce(nullif(max({value}) - min({value}), 0), double('inf'))"
        )
    range_lookup = Lookup.of(summarize(frame, by, **range_exprs))

    def build_bin_expr(i: int, expr: str) -> str:
        position = f"least(({n_bins} * ({expr} - _low_{i})) / _width_{i}, {n_bins - 1})"
        return f"if({is_finite(expr)}, floor({position}), NULL)"

    bin_exprs = {
        name: build_bin_expr(i, f"double({quote(name)})")
        for i, name in enumerate(columns)
    }
    range_structs = array(
        f"struct({literal(name)} AS column_name, _low_{i} AS low, _high_{i} AS high)"
        for i, name in enumerate(columns)
    )
    return (
        project(range_lookup.attach(frame, by, spread_by=[ROW_ID]), by, **bin_exprs),
        range_lookup.table.selectExpr(
            *map(quote, by), f"inline({range_structs})"
        ).filter("low IS NOT NULL"),
    )


def compute_histograms(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str], n_bins: int = 50
) -> DataFrame:
    """Count each column's finite values in equal-width bins, including empty bins."""
    keys = [*by, "column_name"]
    binned_df, ranges_df = assign_equal_width_bins(frame, columns, by, n_bins)
    bin_counts_df = value_counts(binned_df, {name: quote(name) for name in columns}, by)
    all_bins_df = with_columns(
        ranges_df, value=f"explode(sequence(0L, if(high > low, {n_bins - 1}, 0)))"
    )
    return project(
        all_bins_df.join(bin_counts_df, [*keys, "value"], "left"),
        keys,
        bin_no="int(value)",
        bin_start=f"low + value * (high - low) / {n_bins}",
        n_values="coalesce(n, 0)",
    )


def find_duplicate_groups(df: DataFrame) -> DataFrame:
    """Return each source's groups of duplicate rows, with their size and first and last row IDs."""
    return _group_by_row_hash(df).filter("n_copies > 1")


def count_duplicate_rows(
    df: DataFrame, groups_df: DataFrame | None = None
) -> DataFrame:
    """Count the rows in each source that duplicate an earlier row across all data columns.

    If available, pass the output of :func:`find_duplicate_groups` to avoid shuffling the rows.
    """
    if groups_df is None:
        groups_df = _group_by_row_hash(df)
    else:
        groups_df = union_by_name([groups_df, project(df, [SOURCE], n_copies="1L")])
    return summarize(groups_df, [SOURCE], n_repeated_rows="sum(n_copies - 1)")


def summarize_sources(columns: DataFrame, duplicate_counts_df: DataFrame) -> DataFrame:
    """Summarize each source's dimensions, missing values and duplicate rows.

    ``columns`` is the output of :func:`compute_column_statistics`.
    """
    source_stats_df = summarize(
        columns,
        [TABLE, SOURCE],
        n_rows="max(n_rows)",
        n_columns="int(count(*))",
        n_missing_cells="sum(n_missing)",
        missing_share="sum(n_missing) / sum(n_rows)",
        n_empty_columns="int(count_if(n_values = 0))",
    )
    return source_stats_df.join(duplicate_counts_df, [TABLE, SOURCE])


def get_top_duplicates(
    df: DataFrame, size: int = 10, groups_df: DataFrame | None = None
) -> DataFrame:
    """Return each source's largest duplicate groups, breaking ties by lowest first row ID.

    See :func:`count_duplicate_rows` for ``groups_df``.
    """
    window = f"PARTITION BY {SOURCE} ORDER BY n_copies DESC, first_row_id"
    duplicates_df = find_duplicate_groups(df) if groups_df is None else groups_df
    return with_columns(duplicates_df, place=f"row_number() OVER ({window})").filter(
        f"place <= {size}"
    )


def compute_alerts(
    columns: DataFrame,
    numeric_stats_df: DataFrame | None = None,
    correlations_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per column and triggered alert.

    ``columns`` is the output of :func:`compute_column_statistics`. ``numeric_stats_df`` (from
    :func:`numeric_shape`) and ``correlations_df`` (rank correlations) must include the table name
    column. If either is omitted, the alerts that depend on it are skipped.
    """
    keys = list(COLUMN_KEYS)
    if numeric_stats_df is None:
        columns = with_columns(columns, skew=double(None))
    else:
        columns = columns.join(numeric_stats_df.select(*keys, "skew"), keys, "left")
    if correlations_df is None:
        columns = with_columns(columns, strongest_correlation=double(None))
    else:
        exploded_df = project(
            correlations_df,
            [TABLE, SOURCE, "spearman"],
            column_name="explode(array(column_a, column_b))",
        )
        max_correlations_df = summarize(
            exploded_df, keys, strongest_correlation="max(abs(spearman))"
        )
        columns = columns.join(max_correlations_df, keys, "left")
    alerts_expr = array(
        f"if({condition}, {literal(name)}, NULL)" for name, condition in ALERTS.items()
    )
    return project(columns, keys, alert=f"explode(array_compact({alerts_expr}))")


def _top_k_entries(batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """Return the top ``size`` entries of each list. Arrow, like Spark, sorts strings bytewise."""
    group_keys = [*COLUMN_KEYS, "list_name"]
    sort_indices = pc.sort_indices(
        batch, [("sort_key", "ascending"), ("cell_text", "ascending")]
    )
    ranked = (
        pa.table(batch.select(group_keys))
        .take(sort_indices)
        .append_column("entry", sort_indices)
    )
    grouped = ranked.group_by(group_keys, use_threads=False).aggregate(
        [("entry", "list")]
    )
    top_indices = pc.list_flatten(pc.list_slice(grouped["entry_list"], 0, max(size, 1)))
    return batch.take(top_indices.combine_chunks())


def _group_by_row_hash(df: DataFrame) -> DataFrame:
    hash_high, hash_low = fingerprint(data_columns(df))
    return summarize(
        project(df, [SOURCE, ROW_ID], high=hash_high, low=hash_low),
        [SOURCE, "high", "low"],
        n_copies="count(*)",
        first_row_id=f"min({ROW_ID})",
        last_row_id=f"max({ROW_ID})",
    ).drop("high", "low")
