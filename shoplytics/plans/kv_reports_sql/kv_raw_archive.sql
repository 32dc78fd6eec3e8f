-- Every non-NULL message payload, once per message (DuckDB).
SELECT value FROM kv_messages WHERE value IS NOT NULL
