"""DuckDB statement that states the final key-value store contents (tables under their own names)."""

KV_UPSERT_STATE_SQL = """
SELECT DISTINCT w.key, w.value, w.write_id
FROM kv_writes w
JOIN (SELECT key, max(write_id) AS write_id FROM kv_writes WHERE value IS NOT NULL GROUP BY key) m
  ON w.key = m.key AND w.write_id = m.write_id
WHERE w.value IS NOT NULL
"""
