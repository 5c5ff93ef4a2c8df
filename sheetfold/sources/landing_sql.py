"""Reference SQL (DuckDB dialect) for the landing-file listing steps."""

_KEPT = """
SELECT DISTINCT batch_id, file_id, file_name, lower(split_part(file_name, '.', -1)) AS ext, size_bytes
FROM landing_files
WHERE file_name LIKE '%.%' AND lower(split_part(file_name, '.', -1)) IN ('xlsx', 'xls', 'xlsm', 'csv')
  AND NOT starts_with(file_name, '~$')
"""

LISTED_FILES_SQL = f"""
SELECT batch_id, file_id, file_name, ext, size_bytes,
  row_number() OVER (PARTITION BY batch_id ORDER BY file_name, file_id) AS file_ord
FROM ({_KEPT})
"""

INPUT_SUMMARY_SQL = f"""
SELECT batch_id, count(*) AS files, count(*) FILTER (WHERE ext IN ('xlsx', 'xls', 'xlsm')) AS excel,
  count(*) FILTER (WHERE ext = 'csv') AS csv, CAST(sum(size_bytes) AS DOUBLE) / 1048576 AS total_mib
FROM ({_KEPT}) GROUP BY batch_id
"""

SIZE_LABELS_SQL = """
WITH f AS (
  SELECT DISTINCT file_id, size_bytes FROM landing_files
), r AS (
  SELECT file_id, size_bytes,
    size_bytes * 10 // 1024 AS q1, size_bytes * 10 % 1024 AS r1,
    size_bytes * 100 // 1048576 AS q2, size_bytes * 100 % 1048576 AS r2
  FROM f
), u AS (
  SELECT file_id, size_bytes,
    q1 + CASE WHEN 2 * r1 > 1024 OR (2 * r1 = 1024 AND q1 % 2 = 1) THEN 1 ELSE 0 END AS tenths,
    q2 + CASE WHEN 2 * r2 > 1048576 OR (2 * r2 = 1048576 AND q2 % 2 = 1) THEN 1 ELSE 0 END AS hundredths
  FROM r
)
SELECT file_id, CASE WHEN size_bytes < 1048576
    THEN CAST(tenths // 10 AS VARCHAR) || '.' || CAST(tenths % 10 AS VARCHAR) || ' KB'
    ELSE CAST(hundredths // 100 AS VARCHAR) || '.' || lpad(CAST(hundredths % 100 AS VARCHAR), 2, '0') || ' MB' END AS label
FROM u
"""
