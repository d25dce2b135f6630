"""DuckDB reference SQL for the ingestion jobs."""

from tabforge.queries.domain import LAGGED_SOURCES, RELEASE_COLUMNS, VALUE_COLUMNS
from tabforge.queries.sql_parts import (
    IS_COMPLETE,
    IS_INGESTIBLE,
    format_each,
    string_literals,
)
from tabforge.sources.csv_files import MISSING_TOKENS

FILE_MANIFEST = f"""
SELECT file_id, drop_id, run_id, file_name,
    if(lower(file_name) LIKE '%.csv', 'csv', 'parquet') AS file_format,
    octet_length(file_bytes) AS size_bytes, sha256(file_bytes) AS sha256
FROM landing_files WHERE {IS_INGESTIBLE}
"""

DROP_VALIDATION_RESULTS = """
WITH files AS (SELECT DISTINCT drop_id, file_name FROM landing_files WHERE recipe = 'lagged'),
required AS (
    SELECT drop_id, unnest(['complications.csv', 'hospitals.csv', 'infections.csv',
        'readmissions.csv', 'survey.csv', 'timely_care.csv']) AS file_name
    FROM (SELECT DISTINCT drop_id FROM files)),
findings AS (
    SELECT *, 'missing' AS finding, 'error' AS severity FROM (FROM required EXCEPT FROM files)
    UNION ALL
    SELECT *, 'unexpected', 'warning' FROM (FROM files EXCEPT FROM required)
    WHERE file_name NOT LIKE '.%')
SELECT *, bool_or(finding = 'missing') OVER (PARTITION BY drop_id) AS drop_blocked FROM findings
"""

_SOURCE_ROW_COUNTS = "SELECT '{0}' AS table_name, source_file, count(*) AS n FROM {0} GROUP BY source_file"
STAGED_SOURCES = f"""
WITH present AS ({format_each(_SOURCE_ROW_COUNTS, RELEASE_COLUMNS, ' UNION ALL ')}),
required AS (
    SELECT unnest([{string_literals(LAGGED_SOURCES.values())}]) AS table_name,
        unnest([{string_literals(LAGGED_SOURCES)}]) AS source_file, true AS is_required)
SELECT table_name, source_file,
    CASE WHEN is_required IS NULL THEN 'left_out' WHEN n IS NULL THEN 'missing'
        WHEN bool_or(n IS NULL) OVER () THEN 'blocked' ELSE 'staged' END AS status,
    coalesce(n, 0) AS n_rows, if(status = 'staged', n, 0) AS n_staged
FROM present FULL JOIN required USING (table_name, source_file)
"""

_NULL_IF_MISSING = f"CASE WHEN {{0}} NOT IN ({string_literals(MISSING_TOKENS)}) THEN {{0}} END AS {{0}}"
DIRECTORY_ROUND_TRIP = f"""
SELECT row_id, {format_each(_NULL_IF_MISSING, ['source_file', *RELEASE_COLUMNS['hospitals']])}
FROM hospitals
"""

ZONE_AFTER_RERUN = f"""
SELECT run_id, split_name, count(*) AS n_rows,
    count(*) FILTER (NOT {IS_COMPLETE}) AS n_incomplete,
    min(row_id) AS min_row_id, max(row_id) AS max_row_id
FROM feature_rows
WHERE run_id < (SELECT max(run_id) FROM feature_rows) OR {IS_COMPLETE}
GROUP BY run_id, split_name
"""

CURRENT_BENCHMARK = f"""
WITH training AS (SELECT * FROM feature_rows WHERE split_name = 'train'),
refreshed AS (SELECT DISTINCT run_id FROM training ORDER BY run_id DESC LIMIT 2)
SELECT run_id AS benchmark_version, row_id, {', '.join(VALUE_COLUMNS)}
FROM training WHERE run_id = (SELECT min(run_id) FROM refreshed)
"""
