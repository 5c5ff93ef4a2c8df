"""Reference SQL (DuckDB dialect) for the staged-batch consolidation steps.

Each constant states one step's result directly over the tables ``staged_sheets`` and
``staged_rows``; the test suite runs them in DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from sheetfold.functions.text import CLEAN_NULL_TOKENS, READ_NULL_MARKERS, WHITESPACE


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _list(values) -> str:
    return "(" + ", ".join(_lit(v) for v in values) + ")"


_WS = "(" + " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE) + ")"
_MARKERS = _list(READ_NULL_MARKERS)
_TOKENS = _list(CLEAN_NULL_TOKENS)


def _parse(c: str) -> str:
    return f"(CASE WHEN {c} IN {_MARKERS} THEN NULL ELSE {c} END)"


def _clean(c: str) -> str:
    t = f"trim({_parse(c)}, {_WS})"
    return f"(CASE WHEN {t} IN {_TOKENS} THEN NULL ELSE {t} END)"


# Shared CTE chain: normalized headers, per-sheet facts, reference header, gate, stacked rows.
STAGED_PRELUDE = f"""
WITH sh AS (
  SELECT s.*, list_transform(header, lambda x, i: CASE WHEN x IS NULL OR x = '' THEN 'Unnamed: ' || CAST(i - 1 AS VARCHAR) ELSE x END) AS h1
  FROM staged_sheets s
), sh2 AS (
  SELECT sh.*, CASE WHEN header IS NULL THEN NULL ELSE list_transform(h1, lambda x, i: trim(
      CASE WHEN len(list_filter(h1[1:i-1], lambda y: y = x)) > 0
           THEN x || '.' || CAST(len(list_filter(h1[1:i-1], lambda y: y = x)) AS VARCHAR) ELSE x END, {_WS})) END AS names
  FROM sh
), rows_d AS (
  SELECT DISTINCT sheet_uid, row_ord, cells FROM staged_rows
), rstat AS (
  SELECT d.sheet_uid, count(*) AS n_rows,
    sum(CASE WHEN len(list_filter(list_transform(d.cells[1:len(s.header)], lambda c: {_clean('c')}), lambda v: v IS NOT NULL)) = 0 THEN 1 ELSE 0 END) AS blank_rows,
    bool_or(len(list_filter(d.cells, lambda c: {_parse('c')} IS NOT NULL)) > 0) AS has_data
  FROM rows_d d JOIN staged_sheets s USING (sheet_uid)
  GROUP BY d.sheet_uid
), f1 AS (
  SELECT sh2.*, coalesce(r.n_rows, 0) AS n_rows, coalesce(r.blank_rows, 0) AS blank_rows, coalesce(r.has_data, false) AS has_data,
    sheet_name = 'CSV' AS is_csv
  FROM sh2 LEFT JOIN rstat r USING (sheet_uid)
), f2 AS (
  SELECT *, (is_csv AND (read_error IS NOT NULL OR header IS NULL OR len(header) < 2 OR n_rows = 0)) OR (sheet_name = '*' AND read_error IS NOT NULL) AS file_read_failure,
    CASE WHEN header IS NULL THEN NULL ELSE len(list_distinct(names)) = len(names) AND NOT list_has_any(names, ['__archivo__', '__hoja__']) END AS valid,
    CASE WHEN NOT is_csv AND read_error IS NULL AND sheet_name <> '*' THEN
      CASE WHEN header IS NULL OR NOT has_data THEN 'no_data' WHEN len(header) < 2 THEN 'few_columns' END END AS skip_reason
  FROM f1
), facts AS (
  SELECT *, read_error IS NOT NULL OR file_read_failure AS read_failed, coalesce(NOT valid, false) AS invalid_header,
    NOT (read_error IS NOT NULL OR file_read_failure) AND header IS NOT NULL AND coalesce(valid, false) AND skip_reason IS NULL AS eligible,
    dense_rank() OVER (PARTITION BY batch_id ORDER BY file_name) AS file_ord,
    row_number() OVER (PARTITION BY batch_id ORDER BY file_name, sheet_ord, sheet_uid) AS sheet_seq,
    n_rows - blank_rows AS kept_rows
  FROM f2
), ref AS (
  SELECT batch_id, file_name, sheet_ord, names AS header FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY file_name, sheet_ord) AS rn FROM facts WHERE eligible
  ) WHERE rn = 1
), gate AS (
  SELECT f.*, r.header AS ref_header,
    CASE WHEN read_failed THEN 'read_error' WHEN invalid_header THEN 'invalid_header'
         WHEN skip_reason IS NOT NULL THEN 'skipped' WHEN r.header IS NULL THEN 'no_reference'
         WHEN list_sort(list_distinct(names)) = list_sort(list_distinct(r.header)) THEN 'admitted' ELSE 'mismatch' END AS outcome,
    list_sort(list_distinct(list_filter(r.header, lambda n: NOT list_contains(f.names, n)))) AS missing,
    list_sort(list_distinct(list_filter(f.names, lambda n: NOT list_contains(r.header, n)))) AS extra
  FROM facts f LEFT JOIN ref r USING (batch_id)
), stacked AS (
  SELECT g.batch_id, g.file_name, g.sheet_name, g.sheet_ord, d.row_ord,
    list_transform(g.ref_header, lambda n: {_clean('d.cells[list_position(g.names, n)]')}) AS vals
  FROM rows_d d JOIN gate g USING (sheet_uid)
  WHERE g.outcome = 'admitted'
), union_rows AS (
  SELECT * FROM stacked WHERE len(list_filter(vals, lambda v: v IS NOT NULL)) > 0
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, vals ORDER BY file_name, sheet_ord, row_ord) AS rn FROM union_rows
  ) WHERE rn = 1
)
"""

NORMALIZED_HEADERS_SQL = STAGED_PRELUDE + """
SELECT sheet_uid, names, valid FROM facts WHERE header IS NOT NULL
"""

READ_NULL_PARSED_CELLS_SQL = f"""
SELECT DISTINCT sheet_uid, row_ord, list_transform(cells, lambda c: {_parse('c')}) AS cells FROM staged_rows
"""

CLEANED_CELLS_SQL = f"""
SELECT DISTINCT sheet_uid, row_ord, list_transform(cells, lambda c: {_clean('c')}) AS cells FROM staged_rows
"""

BLANK_ROWS_PER_SHEET_SQL = STAGED_PRELUDE + """
SELECT sheet_uid, n_rows AS rows, blank_rows, kept_rows FROM facts WHERE header IS NOT NULL AND n_rows > 0
"""

SKIPPED_SHEETS_SQL = STAGED_PRELUDE + """
SELECT sheet_uid, batch_id, skip_reason AS reason FROM facts WHERE skip_reason IS NOT NULL
"""

REFERENCE_HEADERS_SQL = STAGED_PRELUDE + """
SELECT batch_id, file_name, sheet_ord, header FROM ref
"""

GATE_OUTCOMES_SQL = STAGED_PRELUDE + """
SELECT sheet_uid, batch_id, outcome FROM gate
"""

ALIGNMENT_POSITIONS_SQL = STAGED_PRELUDE + """
SELECT sheet_uid, batch_id, list_transform(ref_header, lambda n: CAST(list_position(names, n) - 1 AS INTEGER)) AS positions
FROM gate WHERE outcome = 'admitted'
"""

SCHEMA_COMPARISON_SQL = STAGED_PRELUDE + """
SELECT sheet_uid, batch_id, len(missing) = 0 AND len(extra) = 0 AS matches, missing, extra FROM (
  SELECT f.sheet_uid, f.batch_id,
    list_sort(list_distinct(list_filter(r.header, lambda n: NOT list_contains(f.names, n)))) AS missing,
    list_sort(list_distinct(list_filter(f.names, lambda n: NOT list_contains(r.header, n)))) AS extra
  FROM facts f JOIN ref r USING (batch_id) WHERE f.valid
)
"""

MISMATCH_DETAIL_SQL = STAGED_PRELUDE + """
SELECT sheet_uid, concat_ws('; ',
    CASE WHEN len(missing) > 0 THEN 'Faltan: [' || array_to_string(list_transform(missing, lambda n: '''' || n || ''''), ', ') || ']' END,
    CASE WHEN len(extra) > 0 THEN 'Sobran: [' || array_to_string(list_transform(extra, lambda n: '''' || n || ''''), ', ') || ']' END) AS detail
FROM (
  SELECT f.sheet_uid,
    list_sort(list_distinct(list_filter(r.header, lambda n: NOT list_contains(f.names, n)))) AS missing,
    list_sort(list_distinct(list_filter(f.names, lambda n: NOT list_contains(r.header, n)))) AS extra
  FROM facts f JOIN ref r USING (batch_id) WHERE f.valid
) WHERE len(missing) > 0 OR len(extra) > 0
"""

STACKED_ROWS_SQL = STAGED_PRELUDE + """
SELECT batch_id, file_name AS __archivo__, sheet_name AS __hoja__, sheet_ord, row_ord, vals AS "values" FROM union_rows
"""

CONSOLIDATED_ROWS_SQL = STAGED_PRELUDE + """
SELECT batch_id, file_name AS __archivo__, sheet_name AS __hoja__, sheet_ord, row_ord, vals AS "values" FROM kept
"""

MASTER_ROWS_SQL = STAGED_PRELUDE + """
, layout AS (
  SELECT batch_id, header AS own, list_sort(header) AS names FROM ref
), placed AS (
  SELECT l.names, k.batch_id, k.file_name AS __archivo__, k.sheet_name AS __hoja__, k.sheet_ord, k.row_ord,
    list_transform(l.names, lambda n: k.vals[list_position(l.own, n)]) AS "values"
  FROM kept k JOIN layout l USING (batch_id)
)
SELECT names, batch_id, __archivo__, __hoja__, sheet_ord, row_ord, "values" FROM placed
QUALIFY row_number() OVER (PARTITION BY names, "values" ORDER BY batch_id, __archivo__, sheet_ord, row_ord) = 1
"""

DUPLICATES_REMOVED_SQL = STAGED_PRELUDE + """
SELECT r.batch_id, coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after, coalesce(b.n, 0) - coalesce(a.n, 0) AS removed
FROM ref r
LEFT JOIN (SELECT batch_id, count(*) AS n FROM union_rows GROUP BY 1) b USING (batch_id)
LEFT JOIN (SELECT batch_id, count(*) AS n FROM kept GROUP BY 1) a USING (batch_id)
"""

_DETAIL = """concat_ws('; ',
    CASE WHEN len(missing) > 0 THEN 'Faltan: [' || array_to_string(list_transform(missing, lambda n: '''' || n || ''''), ', ') || ']' END,
    CASE WHEN len(extra) > 0 THEN 'Sobran: [' || array_to_string(list_transform(extra, lambda n: '''' || n || ''''), ', ') || ']' END)"""

# File-level outcomes and the ledger, appended to the shared chain.
_LEDGER_CTES = f"""
, files AS (
  SELECT batch_id, file_name, min(file_ord) AS file_ord, bool_or(file_read_failure) AS file_read_failure, count(*) AS sheets,
    sum(CASE WHEN outcome = 'admitted' THEN 1 ELSE 0 END) AS admitted, bool_or(ref_header IS NOT NULL) AS has_reference,
    sum(CASE WHEN outcome = 'admitted' THEN blank_rows ELSE 0 END) AS blank_rows,
    sum(CASE WHEN outcome = 'admitted' THEN kept_rows ELSE 0 END) AS rows_kept,
    sum(CASE WHEN outcome = 'admitted' THEN n_rows ELSE 0 END) AS rows_read
  FROM gate GROUP BY batch_id, file_name
), dedup AS (
  SELECT r.batch_id, coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after, coalesce(b.n, 0) - coalesce(a.n, 0) AS removed
  FROM ref r
  LEFT JOIN (SELECT batch_id, count(*) AS n FROM union_rows GROUP BY 1) b USING (batch_id)
  LEFT JOIN (SELECT batch_id, count(*) AS n FROM kept GROUP BY 1) a USING (batch_id)
), events AS (
  SELECT batch_id, file_ord, 0 AS level, sheet_ord, file_name, sheet_name,
    CASE WHEN read_error IS NOT NULL OR invalid_header THEN 'sheet_read_error' WHEN outcome = 'mismatch' THEN 'schema_mismatch' END AS kind,
    CASE WHEN read_error IS NOT NULL THEN read_error
         WHEN invalid_header THEN 'Encabezado con nombres repetidos o reservados: [' || array_to_string(list_transform(names, lambda n: '''' || n || ''''), ', ') || ']'
         WHEN outcome = 'mismatch' THEN {_DETAIL} END AS detail
  FROM gate WHERE NOT file_read_failure AND (read_error IS NOT NULL OR invalid_header OR outcome = 'mismatch')
  UNION ALL
  SELECT batch_id, file_ord, 1, -1, file_name, '*', 'file_read_error',
    coalesce(read_error, CASE WHEN header IS NULL OR len(header) < 2 THEN 'El CSV tiene menos de dos columnas' ELSE 'El CSV no tiene filas de datos' END)
  FROM gate WHERE file_read_failure
  UNION ALL
  SELECT batch_id, file_ord, 1, -1, file_name, '*', 'file_rejected', 'Ninguna hoja coincide con la estructura de referencia'
  FROM files WHERE has_reference AND NOT file_read_failure AND admitted = 0
  UNION ALL
  SELECT batch_id, NULL, 2, -1, 'GLOBAL', '*', 'duplicates_removed', CAST(removed AS VARCHAR) FROM dedup WHERE removed > 0
), ledger AS (
  SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY file_ord NULLS LAST, level, sheet_ord) AS event_ord,
    file_name, sheet_name, kind, detail
  FROM events
), validated AS (
  SELECT v.*, CASE WHEN read_failed OR invalid_header OR names IS NULL THEN 'read_error'
                   WHEN list_sort(list_distinct(names)) = list_sort(list_distinct(o.file_ref)) THEN 'ok' ELSE 'mismatch' END AS status
  FROM (SELECT * FROM facts WHERE skip_reason IS NULL) v
  LEFT JOIN (
    SELECT batch_id, file_name, names AS file_ref FROM (
      SELECT *, row_number() OVER (PARTITION BY batch_id, file_name ORDER BY sheet_ord) AS rn
      FROM facts WHERE skip_reason IS NULL AND NOT read_failed AND coalesce(valid, false)
    ) WHERE rn = 1
  ) o USING (batch_id, file_name)
), vfiles AS (
  SELECT batch_id, file_name, len(missing) = 0 AND len(extra) = 0 AS compatible, missing, extra FROM (
    SELECT v.batch_id, v.file_name,
      list_sort(list_distinct(list_filter(r.header, lambda n: NOT list_contains(v.names, n)))) AS missing,
      list_sort(list_distinct(list_filter(v.names, lambda n: NOT list_contains(r.header, n)))) AS extra
    FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, file_name ORDER BY sheet_ord) AS rn FROM validated WHERE status = 'ok') v
    JOIN ref r USING (batch_id) WHERE v.rn = 1
  )
)
"""

ERROR_LEDGER_SQL = STAGED_PRELUDE + _LEDGER_CTES + """
SELECT batch_id, event_ord, file_name, sheet_name, kind, detail FROM ledger
"""

REJECTED_FILES_SQL = STAGED_PRELUDE + _LEDGER_CTES + """
SELECT batch_id, file_name, sheets FROM files WHERE has_reference AND NOT file_read_failure AND admitted = 0
"""

SCHEMA_MISMATCH_EVENTS_SQL = STAGED_PRELUDE + _LEDGER_CTES + """
SELECT batch_id, event_ord, file_name, sheet_name, substr(detail, 1, 300) AS detail FROM ledger WHERE kind = 'schema_mismatch'
"""

ERROR_SUMMARY_SQL = STAGED_PRELUDE + _LEDGER_CTES + """
SELECT batch_id, list_sort(list_distinct(list(kind))) AS kinds, count(*) AS events, bool_or(kind = 'file_read_error') AS read_failed
FROM ledger GROUP BY batch_id
"""

LOAD_AUDIT_SQL = STAGED_PRELUDE + _LEDGER_CTES + """
SELECT batch_id, file_name, file_ord, admitted AS sheets_admitted, blank_rows, rows_kept,
  sum(rows_kept) OVER (PARTITION BY batch_id ORDER BY file_ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_rows
FROM files WHERE has_reference
"""

DUPLICATES_BY_FILE_SQL = STAGED_PRELUDE + """
SELECT batch_id, file_name, rows_in, rows_kept, rows_in - rows_kept AS dropped, CAST(rows_in - rows_kept AS DOUBLE) / rows_in AS dropped_share FROM (
  SELECT u.batch_id, u.file_name, u.n AS rows_in, coalesce(k.n, 0) AS rows_kept
  FROM (SELECT batch_id, file_name, count(*) AS n FROM union_rows GROUP BY ALL) u
  LEFT JOIN (SELECT batch_id, file_name, count(*) AS n FROM kept GROUP BY ALL) k USING (batch_id, file_name)
)
"""

VALIDATED_SHEETS_SQL = STAGED_PRELUDE + _LEDGER_CTES + """
SELECT batch_id, file_name, sheet_ord, sheet_name, status FROM validated
"""

VALIDATED_FILES_SQL = STAGED_PRELUDE + _LEDGER_CTES + """
SELECT batch_id, file_name, compatible, missing, extra FROM vfiles
"""

COMPATIBILITY_SUMMARY_SQL = STAGED_PRELUDE + _LEDGER_CTES + """
SELECT s.batch_id, s.files, coalesce(c.n, 0) AS compatible, s.files - coalesce(c.n, 0) AS other
FROM (SELECT batch_id, count(DISTINCT file_name) AS files FROM staged_sheets GROUP BY 1) s
LEFT JOIN (SELECT batch_id, count(*) AS n FROM vfiles WHERE compatible GROUP BY 1) c USING (batch_id)
"""

BATCH_OVERVIEW_SQL = STAGED_PRELUDE + _LEDGER_CTES + """
SELECT g.batch_id, g.files, g.sheets, g.admitted, g.rows_read, g.blank_rows,
  coalesce(d.removed, 0) AS duplicates, coalesce(d.rows_after, 0) AS rows_out, coalesce(e.n, 0) AS errors
FROM (
  SELECT batch_id, count(DISTINCT file_name) AS files, count(*) AS sheets,
    sum(CASE WHEN outcome = 'admitted' THEN 1 ELSE 0 END) AS admitted,
    sum(CASE WHEN outcome = 'admitted' THEN n_rows ELSE 0 END) AS rows_read,
    sum(CASE WHEN outcome = 'admitted' THEN blank_rows ELSE 0 END) AS blank_rows
  FROM gate GROUP BY batch_id
) g
LEFT JOIN dedup d USING (batch_id)
LEFT JOIN (SELECT batch_id, count(*) AS n FROM ledger WHERE kind <> 'duplicates_removed' GROUP BY 1) e USING (batch_id)
"""

NULL_WARNINGS_SQL = STAGED_PRELUDE + _LEDGER_CTES + f"""
, first_ok AS (
  SELECT batch_id, file_name, sheet_uid, names FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, file_name ORDER BY sheet_ord) AS rn FROM validated WHERE status = 'ok'
  ) WHERE rn = 1
), cols AS (
  SELECT f.batch_id, f.file_name, f.sheet_uid, unnest(f.names) AS col, generate_subscripts(f.names, 1) AS i FROM first_ok f
), counted AS (
  SELECT c.batch_id, c.file_name, c.col AS "column",
    count(d.row_ord) FILTER (WHERE d.cells[c.i] IS NULL OR d.cells[c.i] IN {_MARKERS}) AS nulls,
    count(d.row_ord) AS rows
  FROM cols c JOIN rows_d d ON d.sheet_uid = c.sheet_uid
  GROUP BY ALL
)
SELECT batch_id, file_name, "column", nulls, rows,
  CASE WHEN 10 * nulls > 9 * rows THEN 'possibly empty' WHEN 2 * nulls > rows THEN 'warning' END AS level
FROM counted WHERE 2 * nulls > rows
"""

HEADER_VARIANTS_SQL = STAGED_PRELUDE + """
SELECT list_sort(list_distinct(names)) AS names, count(*) AS sheets, count(DISTINCT batch_id) AS batches, min(staged_at) AS first_staged
FROM facts WHERE valid GROUP BY 1
"""

_PROFILE_CTES = """
, pcols AS (
  SELECT batch_id, unnest(['__archivo__', '__hoja__'] || header) AS "column", generate_subscripts(['__archivo__', '__hoja__'] || header, 1) AS col_ord FROM ref
), pcells AS (
  SELECT batch_id, unnest([file_name, sheet_name] || vals) AS value, generate_subscripts([file_name, sheet_name] || vals, 1) AS col_ord FROM kept
), pstats AS (
  SELECT batch_id, col_ord, count(*) FILTER (WHERE value IS NULL) AS nulls, count(DISTINCT value) AS n_distinct FROM pcells GROUP BY ALL
), prows AS (
  SELECT batch_id, count(*) AS n FROM kept GROUP BY 1
), profile AS (
  SELECT c.batch_id, c."column", CAST(c.col_ord AS INTEGER) AS col_ord, 'string' AS type, coalesce(s.nulls, 0) AS nulls,
    CAST(100 * coalesce(s.nulls, 0) AS DOUBLE) / greatest(coalesce(r.n, 0), 1) AS null_pct, coalesce(s.n_distinct, 0) AS "distinct"
  FROM pcols c LEFT JOIN prows r USING (batch_id) LEFT JOIN pstats s USING (batch_id, col_ord)
)
"""

COLUMN_PROFILE_SQL = STAGED_PRELUDE + _PROFILE_CTES + """
SELECT batch_id, "column", col_ord, type, nulls, null_pct, "distinct",
  CASE WHEN null_pct > 50 THEN 'alert' WHEN null_pct < 10 THEN 'ok' ELSE 'review' END AS status
FROM profile
"""

TABLE_METRICS_SQL = STAGED_PRELUDE + """
SELECT r.batch_id, coalesce(m.n, 0) AS rows, 2 + len(r.header) AS columns, coalesce(m.null_cells, 0) AS null_cells,
  coalesce(m.n, 0) - coalesce(m.n_distinct, 0) AS duplicate_rows
FROM ref r LEFT JOIN (
  SELECT batch_id, count(*) AS n, sum(len(list_filter(vals, lambda v: v IS NULL))) AS null_cells,
    count(DISTINCT (file_name, sheet_name, vals)) AS n_distinct
  FROM union_rows GROUP BY 1
) m USING (batch_id)
"""

ROWS_PER_FILE_SQL = STAGED_PRELUDE + """
SELECT batch_id, file_name AS __archivo__, count(*) AS rows,
  row_number() OVER (PARTITION BY batch_id ORDER BY count(*) DESC, file_name) AS rank
FROM kept GROUP BY batch_id, file_name
"""

ROWS_PER_SHEET_SQL = STAGED_PRELUDE + """
SELECT batch_id, sheet_name AS __hoja__, count(*) AS rows,
  row_number() OVER (PARTITION BY batch_id ORDER BY count(*) DESC, sheet_name) AS rank
FROM kept GROUP BY batch_id, sheet_name
"""

PREVIEW_ROWS_SQL = STAGED_PRELUDE + """
SELECT batch_id, CAST(preview_ord AS INTEGER) AS preview_ord, file_name AS __archivo__, sheet_name AS __hoja__,
  list_transform(vals, lambda v: coalesce(v, '')) AS "values"
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY file_name, sheet_ord, row_ord) AS preview_ord FROM kept)
WHERE preview_ord <= 100
"""

DUPLICATE_GROUPS_SQL = STAGED_PRELUDE + """
SELECT g.batch_id, g.vals AS "values", g.copies, g.files, k.file_name AS __archivo__, k.sheet_name AS __hoja__, k.sheet_ord, k.row_ord
FROM (SELECT batch_id, vals, count(*) AS copies, count(DISTINCT file_name) AS files FROM union_rows GROUP BY batch_id, vals HAVING count(*) > 1) g
JOIN kept k ON k.batch_id = g.batch_id AND k.vals = g.vals
"""

COLUMN_TOP_VALUES_SQL = STAGED_PRELUDE + _PROFILE_CTES + """
, counts AS (
  SELECT batch_id, col_ord, value, count(*) AS rows FROM pcells WHERE value IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, col_ord ORDER BY rows DESC, value) AS rank FROM counts
)
SELECT r.batch_id, c."column", CAST(r.col_ord AS INTEGER) AS col_ord, CAST(r.rank AS INTEGER) AS rank, r.value, r.rows,
  CAST(r.rows AS DOUBLE) / p.n AS share
FROM ranked r JOIN pcols c USING (batch_id, col_ord) JOIN prows p USING (batch_id)
WHERE r.rank <= 5
"""
