-- Message times as UTC minute keys (DuckDB).
SELECT msg_id, strftime(ts AT TIME ZONE 'UTC', '%Y%m%d%H%M') AS minute_key FROM kv_messages
