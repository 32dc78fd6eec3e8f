-- Distinct views, carts and orders of each shop and tracked hour (DuckDB).
SELECT date_trunc('hour', tm) AS hour_start, shop_id, count(DISTINCT nullif(tracker_id, '')) AS views,
       count(DISTINCT nullif(cart_page_track_id, '')) AS carts, count(DISTINCT nullif(ordr_code, '')) AS orders
FROM (SELECT *, try_strptime(CASE WHEN regexp_full_match(track_tm, '[0-9]{12}') THEN track_tm END, '%Y%m%d%H%M') AS tm FROM traffic_log)
WHERE tm IS NOT NULL AND shop_id <> ''
GROUP BY ALL
