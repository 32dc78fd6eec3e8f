-- First delivery of each group of copied messages (DuckDB).
SELECT msg_id, topic, kpartition, msg_offset, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, kpartition, ts, value ORDER BY msg_offset) AS rn FROM kv_messages
) x WHERE rn = 1
