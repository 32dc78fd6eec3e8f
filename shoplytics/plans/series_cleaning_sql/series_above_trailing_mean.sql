-- Readings strictly above the mean of their up to three predecessors (DuckDB).
WITH m AS (
    SELECT series_id, shop_id, seq, pv,
           coalesce(avg(pv) OVER (PARTITION BY shop_id ORDER BY seq ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0.0) AS tm
    FROM shop_metric_series
)
SELECT series_id, shop_id, seq, pv,
       CASE WHEN pv IS NULL THEN NULL WHEN isnan(pv) OR isnan(tm) THEN FALSE ELSE pv > tm END AS above
FROM m
