-- The ten sessions with the most rows (DuckDB).
WITH per AS (
    SELECT session_id, count(*) AS rows, count(DISTINCT ds) AS dates,
           count(DISTINCT CASE WHEN length(shop_id) > 0 THEN shop_id END) AS shops
    FROM traffic_log GROUP BY session_id
)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, session_id) AS INTEGER) AS rank, session_id, rows, dates, shops,
       rows / (SELECT count(*) FROM traffic_log) AS share
FROM per ORDER BY rows DESC, session_id LIMIT 10
