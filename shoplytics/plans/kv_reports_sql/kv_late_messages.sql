-- Messages older than an earlier message of their topic partition (DuckDB).
WITH m AS (
    SELECT *, max(ts) OVER (PARTITION BY topic, kpartition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts
    FROM kv_messages
)
SELECT msg_id, topic, kpartition, msg_offset, ts, max_prior_ts,
       (epoch_us(max_prior_ts) - epoch_us(ts)) / 1000000.0 AS lag_s
FROM m WHERE epoch_us(max_prior_ts) - epoch_us(ts) > 0
