"""DuckDB reference SQL for the profiling jobs."""

from tabforge.queries.profiling import DIRECTORY_CATEGORIES
from tabforge.queries.sql_parts import (
    GENE_CELLS,
    RAW_CELLS,
    RELEASE_CELLS,
    finite_or_null,
    unpivot_sql,
    not_nan,
    number,
    unpivot_text_sql,
)

_COLUMN_KEYS = "table_name, source_file, column_name"
_VALUE_COUNTS = (
    f"(SELECT {_COLUMN_KEYS}, value, count(*) AS n FROM {RELEASE_CELLS} GROUP BY ALL)"
)
_GENE_VALUES = (
    f"(SELECT * EXCLUDE (value), {finite_or_null('value')} AS x FROM {GENE_CELLS})"
)
_ROW_VALUES = f"""(SELECT table_name, source_file, row_id, list(value ORDER BY column_name) AS cells
    FROM {RAW_CELLS} GROUP BY ALL)"""

SOURCE_OVERVIEW = f"""
WITH per_column AS (
    SELECT {_COLUMN_KEYS}, count(*) AS n, count(*) - count(value) AS gaps FROM {RAW_CELLS} GROUP BY ALL),
repeats AS (
    SELECT table_name, source_file, count(*) - count(DISTINCT cells) AS n_repeats
    FROM {_ROW_VALUES} GROUP BY ALL)
SELECT table_name, source_file, max(n) AS n_rows, count(*)::INT AS n_columns,
    sum(gaps)::BIGINT AS n_missing_cells, sum(gaps) / sum(n) AS missing_share,
    count(*) FILTER (gaps = n)::INT AS n_empty_columns, max(n_repeats) AS n_repeated_rows
FROM per_column JOIN repeats USING (table_name, source_file) GROUP BY ALL
"""

COLUMN_KINDS = f"""
SELECT {_COLUMN_KEYS},
    CASE WHEN count(value) = 0 THEN 'empty'
        WHEN count(value) = count({number('value')}) THEN 'numeric' ELSE 'text' END AS kind,
    sum(if(value IS NULL, n, 0))::BIGINT AS n_missing, n_missing / sum(n) AS missing_share,
    count(value) AS n_distinct, count(value) FILTER (n = 1) AS n_seen_once
FROM {_VALUE_COUNTS} GROUP BY {_COLUMN_KEYS}
"""

UNIFORMITY = f"""
WITH categories AS (SELECT {_COLUMN_KEYS}, if(value IS NULL, NULL, n) AS n FROM {_VALUE_COUNTS}),
expected AS (SELECT *, avg(n) OVER (PARTITION BY {_COLUMN_KEYS}) AS e FROM categories)
SELECT {_COLUMN_KEYS}, coalesce(sum(n), 0)::BIGINT AS n_values, count(n) AS n_categories,
    sum((n - e) * (n - e) / e) AS chi_square
FROM expected GROUP BY ALL
"""

TOP_VALUES = f"""
WITH counts AS (SELECT *, {number('value')} AS x FROM {_VALUE_COUNTS} WHERE value IS NOT NULL),
entries AS (
    SELECT *, 'frequent' AS list_name, -n::DOUBLE AS sort_key FROM counts
    UNION ALL SELECT *, 'smallest', x FROM counts WHERE x IS NOT NULL
    UNION ALL SELECT *, 'largest', -x FROM counts WHERE x IS NOT NULL)
SELECT {_COLUMN_KEYS}, list_name,
    row_number() OVER (PARTITION BY {_COLUMN_KEYS}, list_name ORDER BY sort_key, value)::INT AS place,
    value AS cell_text, n AS n_rows
FROM entries QUALIFY place <= 10
"""

TEXT_STATISTICS = rf"""
WITH cells AS (FROM {unpivot_text_sql(['hospitals', 'survey_answers'])} WHERE value IS NOT NULL),
lengths AS (
    SELECT {_COLUMN_KEYS}, count(*) AS n_values, min(length(value))::INT AS min_length,
        avg(length(value)) AS mean_length, max(length(value))::INT AS max_length
    FROM cells GROUP BY ALL),
occurrences AS (
    SELECT {_COLUMN_KEYS}, unnest(regexp_extract_all(
        translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^ \t\r\n]+')) AS word
    FROM cells),
words AS (SELECT {_COLUMN_KEYS}, word, count(*) AS n FROM occurrences GROUP BY ALL)
SELECT lengths.*, coalesce(sum(n), 0)::BIGINT AS n_words, count(word) AS n_distinct_words,
    first(word ORDER BY n DESC, word) AS top_word, coalesce(max(n), 0) AS top_word_count
FROM lengths LEFT JOIN words USING ({_COLUMN_KEYS}) GROUP BY ALL
"""

NUMERIC_STATISTICS = f"""
SELECT source_file, column_name, count(*) - count({not_nan('value')}) AS n_missing,
    count(*) FILTER (isinf(value)) AS n_infinite, count(x) AS n_finite,
    count(*) FILTER (x = 0) AS n_zeros, count(*) FILTER (x < 0) AS n_negative,
    avg(x) AS mean, stddev_samp(x) AS deviation, min(x) AS min_value, max(x) AS max_value,
    quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, p75 - p25 AS iqr, mad(x) AS mad,
    CASE WHEN n_finite >= 3 THEN if(min_value = max_value, 0, skewness(x - centre)) END AS skew,
    CASE WHEN n_finite >= 4 THEN if(min_value = max_value, 0, kurtosis(x - centre)) END
        AS excess_kurtosis
FROM (
    SELECT *, {finite_or_null('value')} AS x, avg(x) OVER (PARTITION BY source_file, column_name) AS centre
    FROM {GENE_CELLS})
GROUP BY source_file, column_name
"""


def _binned_sql(n_bins: int) -> str:
    return f"""(
        SELECT *, min(x) OVER own AS lo, max(x) OVER own AS hi,
            if(hi = lo, 0, least(floor(({n_bins} * (x - lo)) / (hi - lo)), {n_bins - 1}))::INT
                AS bin_no
        FROM {_GENE_VALUES} WHERE x IS NOT NULL
        WINDOW own AS (PARTITION BY source_file, column_name))"""


HISTOGRAMS = f"""
WITH binned AS {_binned_sql(50)},
bins AS (
    SELECT *, unnest(range(if(hi = lo, 1, 50)))::INT AS bin_no
    FROM (SELECT DISTINCT source_file, column_name, lo, hi FROM binned))
SELECT source_file, column_name, bin_no, lo + bin_no * (hi - lo) / 50 AS bin_start,
    count(x) AS n_values
FROM bins LEFT JOIN binned USING (source_file, column_name, lo, hi, bin_no) GROUP BY ALL
"""

JOINT_HISTOGRAMS = f"""
WITH binned AS {_binned_sql(10)}
SELECT source_file, a.column_name AS column_a, b.column_name AS column_b, a.bin_no AS bin_a,
    b.bin_no AS bin_b, count(*) AS n_rows
FROM binned a JOIN binned b USING (source_file, row_id)
WHERE a.column_name < b.column_name GROUP BY ALL
"""

_PAIR_KEYS = "source_file, column_a, column_b"

RANK_CORRELATIONS = f"""
WITH pairs AS (
    SELECT source_file, a.column_name AS column_a, b.column_name AS column_b,
        if(b.x IS NULL, NULL, a.x) AS x, if(a.x IS NULL, NULL, b.x) AS y
    FROM {_GENE_VALUES} a JOIN {_GENE_VALUES} b USING (source_file, row_id)
    WHERE a.column_name < b.column_name),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY {_PAIR_KEYS} ORDER BY x)
            + (count(*) OVER (PARTITION BY {_PAIR_KEYS}, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY {_PAIR_KEYS} ORDER BY y)
            + (count(*) OVER (PARTITION BY {_PAIR_KEYS}, y) - 1) / 2 AS y_rank
    FROM pairs)
SELECT {_PAIR_KEYS}, count(x) AS n_pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y)
        THEN corr(x_rank, y_rank) FILTER (x IS NOT NULL) END AS spearman
FROM ranked GROUP BY ALL
"""

CATEGORY_ASSOCIATIONS = f"""
WITH cells AS {unpivot_sql('hospitals', DIRECTORY_CATEGORIES, 'source_file, row_id')},
pairs AS (
    SELECT source_file, a.column_name AS column_a, b.column_name AS column_b, a.value AS x,
        b.value AS y
    FROM cells a JOIN cells b USING (source_file, row_id) WHERE a.column_name < b.column_name),
observed AS (
    SELECT *, count(*) AS n FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT {_PAIR_KEYS}, x, y, coalesce(n, 0) AS n,
        n_x * n_y / sum(observed.n) OVER (PARTITION BY {_PAIR_KEYS}) AS expected
    FROM (SELECT {_PAIR_KEYS}, x, sum(n) AS n_x FROM observed GROUP BY ALL)
    JOIN (SELECT {_PAIR_KEYS}, y, sum(n) AS n_y FROM observed GROUP BY ALL) USING ({_PAIR_KEYS})
    LEFT JOIN observed USING ({_PAIR_KEYS}, x, y)),
tested AS (
    SELECT {_PAIR_KEYS}, sum(n) AS total, least(count(DISTINCT x), count(DISTINCT y)) AS k,
        sum((n - expected) * (n - expected) / expected) AS statistic
    FROM grid GROUP BY ALL)
SELECT {_PAIR_KEYS}, coalesce(total, 0)::BIGINT AS n_pairs, if(k > 1, statistic, NULL) AS chi_square,
    sqrt(chi_square / (total * (k - 1))) AS cramers_v
FROM (SELECT DISTINCT {_PAIR_KEYS} FROM pairs) LEFT JOIN tested USING ({_PAIR_KEYS})
"""

NULLITY_CORRELATIONS = f"""
WITH gaps AS (
    SELECT {_COLUMN_KEYS}, row_id, (value IS NULL)::INT AS gap FROM {RAW_CELLS}
    QUALIFY min(gap) OVER (PARTITION BY {_COLUMN_KEYS}) < max(gap) OVER (PARTITION BY {_COLUMN_KEYS}))
SELECT table_name, source_file, a.column_name AS column_a, b.column_name AS column_b,
    sum(a.gap)::BIGINT AS n_missing_a, sum(b.gap)::BIGINT AS n_missing_b,
    sum(a.gap * b.gap)::BIGINT AS n_missing_both, corr(a.gap, b.gap) AS null_correlation
FROM gaps a JOIN gaps b USING (table_name, source_file, row_id)
WHERE a.column_name < b.column_name GROUP BY ALL
"""

TOP_DUPLICATES = f"""
SELECT table_name, source_file,
    row_number() OVER (
        PARTITION BY table_name, source_file ORDER BY count(*) DESC, min(row_id))::INT AS place,
    count(*) AS n_copies, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM {_ROW_VALUES} GROUP BY table_name, source_file, cells HAVING count(*) > 1 QUALIFY place <= 10
"""

COLUMN_ALERTS = f"""
WITH per_column AS (
    SELECT {_COLUMN_KEYS}, count(*) AS n_rows, count(value) AS n, count(DISTINCT value) AS n_distinct
    FROM {RAW_CELLS} WHERE table_name IN ('hospitals', 'gene_expression') GROUP BY ALL),
correlated AS (
    SELECT DISTINCT source_file, unnest([column_a, column_b]) AS column_name, true AS is_correlated
    FROM ({RANK_CORRELATIONS}) WHERE abs(spearman) > 0.9),
candidates AS (
    SELECT {_COLUMN_KEYS}, unnest([
        if(n_distinct = 1, 'constant', NULL),
        if(n > 1 AND n = n_distinct, 'unique', NULL),
        if(100 * (n_rows - n) > n_rows, 'missing', NULL),
        if(n_finite IS NULL AND n_distinct > 50, 'high_cardinality', NULL),
        if(100 * n_zeros > n_rows, 'zeros', NULL),
        if(abs(skew) > 20, 'skewed', NULL),
        if(is_correlated, 'correlated', NULL)]) AS alert
    FROM per_column LEFT JOIN ({NUMERIC_STATISTICS}) USING (source_file, column_name)
    LEFT JOIN correlated USING (source_file, column_name))
SELECT * FROM candidates WHERE alert IS NOT NULL
"""
