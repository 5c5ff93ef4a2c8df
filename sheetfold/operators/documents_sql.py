"""Reference SQL (DuckDB dialect) for document and model-log steps that need no file decoding."""

DOCUMENT_TYPES_SQL = """
SELECT upload_id,
  CASE WHEN split_part(lower(name), '.', -1) = 'pdf' THEN 'pdf'
       WHEN split_part(lower(name), '.', -1) IN ('docx', 'doc') THEN 'docx' ELSE 'txt' END AS doc_type
FROM doc_uploads
"""

NEW_UPLOADS_SQL = """
SELECT upload_id, collection, name, upload_ord FROM (
  SELECT *, row_number() OVER (PARTITION BY collection, name ORDER BY upload_ord, upload_id) AS rn
  FROM doc_uploads WHERE octet_length(content) > 0
) WHERE rn = 1
"""

RECENT_HISTORY_SQL = """
SELECT conv_id,
  string_agg(CASE WHEN role = 'user' THEN 'Usuario' ELSE 'Asistente' END || ': ' || text || chr(10), '' ORDER BY turn) AS history,
  CAST(count(*) AS INTEGER) AS messages
FROM (
  SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC) AS rn
  FROM (SELECT DISTINCT conv_id, turn, role, text FROM chat_turns)
) WHERE rn <= 6
GROUP BY conv_id
"""

_CLASS = """
CASE WHEN provider = 'gemini' THEN
       CASE WHEN error_text LIKE '%API_KEY_INVALID%' OR error_text LIKE '%API key not valid%' THEN 'bad_key'
            WHEN lower(error_text) LIKE '%not found%' OR error_text LIKE '%404%' THEN 'unknown_model'
            WHEN lower(error_text) LIKE '%quota%' THEN 'quota' ELSE 'other' END
     WHEN provider = 'anthropic' THEN
       CASE WHEN lower(error_text) LIKE '%authentication%' OR error_text LIKE '%401%' THEN 'bad_key'
            WHEN lower(error_text) LIKE '%not found%' OR error_text LIKE '%404%' THEN 'unknown_model' ELSE 'other' END
     WHEN provider = 'openai' THEN
       CASE WHEN error_text LIKE '%401%' OR error_text LIKE '%Incorrect API key%' THEN 'bad_key'
            WHEN lower(error_text) LIKE '%not found%' OR error_text LIKE '%404%' THEN 'unknown_model' ELSE 'other' END
     ELSE 'unsupported_provider' END
"""

MODEL_ERROR_CLASSES_SQL = f"""
SELECT DISTINCT call_id, provider, {_CLASS} AS error_class FROM model_calls WHERE error_text IS NOT NULL
"""

MODEL_ERROR_RATES_SQL = f"""
SELECT provider, model, count(*) AS calls, count(error_text) AS failures, CAST(count(error_text) AS DOUBLE) / count(*) AS failure_share,
  count(*) FILTER (WHERE cls = 'bad_key') AS bad_key, count(*) FILTER (WHERE cls = 'unknown_model') AS unknown_model,
  count(*) FILTER (WHERE cls = 'quota') AS quota, count(*) FILTER (WHERE cls = 'other') AS other,
  count(*) FILTER (WHERE cls = 'unsupported_provider') AS unsupported_provider
FROM (
  SELECT *, CASE WHEN error_text IS NOT NULL THEN {_CLASS} END AS cls
  FROM (SELECT DISTINCT ON (call_id) * FROM model_calls ORDER BY call_id)
) GROUP BY provider, model
"""

MERGED_SUMMARY_STORE_SQL = """
WITH s AS (
  SELECT collection, name, summary, model, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY collection, name ORDER BY created_at, summary, model) AS rn FROM summary_store
  ) WHERE rn = 1
), c AS (
  SELECT collection, target AS name, reply_text AS summary, model, requested_at AS created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY collection, target ORDER BY requested_at, call_id) AS rn
    FROM (SELECT DISTINCT ON (call_id) * FROM model_calls ORDER BY call_id)
    WHERE task = 'summary' AND error_text IS NULL AND reply_text IS NOT NULL
  ) WHERE rn = 1
)
SELECT coalesce(s.collection, c.collection) AS collection, coalesce(s.name, c.name) AS name,
  CASE WHEN s.name IS NOT NULL THEN s.summary ELSE c.summary END AS summary,
  CASE WHEN s.name IS NOT NULL THEN s.model ELSE c.model END AS model,
  CASE WHEN s.name IS NOT NULL THEN s.created_at ELSE c.created_at END AS created_at,
  CASE WHEN s.name IS NOT NULL THEN 'store' ELSE 'call' END AS source
FROM s FULL OUTER JOIN c ON s.collection = c.collection AND s.name = c.name
"""

MODEL_FAILURE_COUNTS_SQL = f"""
SELECT provider, error_class, count(*) AS failures, max(requested_at) AS last_failure FROM (
  SELECT provider, requested_at, {_CLASS} AS error_class
  FROM (SELECT DISTINCT ON (call_id) * FROM model_calls ORDER BY call_id) WHERE error_text IS NOT NULL
) GROUP BY provider, error_class
"""
