"""DuckDB reference SQL for the lineage of a resumed run."""

from tabforge.queries.assembly_sql import CLINICAL_ROWS
from tabforge.queries.cleaning_sql import CLEANING_REPORT

RESUMED_LINEAGE = f"""
WITH sources AS (
    SELECT * FROM ({CLEANING_REPORT})
    WHERE source_file IN ('2024/readmissions.csv', '2024/survey.csv'))
SELECT 'ingest' AS stage_name, source_file AS output_name, rows_before AS n_rows, 1 AS attempt_no
FROM sources
UNION ALL SELECT 'clean', source_file, rows_after, 1 FROM sources
UNION ALL SELECT 'assemble', 'assembled', count(*), 2 FROM ({CLINICAL_ROWS})
"""
