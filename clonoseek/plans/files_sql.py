"""DuckDB reference query for the file delivery log."""

DELIVERY_LOG = """
WITH compared AS (
    SELECT *, lag(payload IGNORE NULLS) OVER by_file AS previous, row_number() OVER by_file AS turn
    FROM source_files WINDOW by_file AS (PARTITION BY source_key, file_name ORDER BY fetched_at, delivery_id)),
judged AS (
    SELECT *, CASE WHEN payload IS NULL THEN 'failed' WHEN previous IS NULL THEN 'new'
                   WHEN payload = previous THEN 'unchanged' ELSE 'changed' END AS status
    FROM compared)
SELECT delivery_id, source_key, file_name, status, sha256(payload) AS sha256, octet_length(payload) AS size_bytes,
       turn IS NOT DISTINCT FROM max(turn) FILTER (status IN ('new', 'changed'))
           OVER (PARTITION BY source_key, file_name) AS is_current
FROM judged"""
