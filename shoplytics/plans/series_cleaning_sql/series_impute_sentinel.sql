-- Sentinel readings replaced by the mean of the last three valid ones (DuckDB).
WITH s AS (
    SELECT *, (pv IS NOT NULL AND pv <> -1.0) AS valid FROM shop_metric_series
),
c AS (
    SELECT *, sum(CASE WHEN valid THEN 1 ELSE 0 END) OVER (PARTITION BY shop_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS n
    FROM s
)
SELECT series_id, shop_id, seq, pv,
       CASE WHEN valid THEN pv
            ELSE coalesce(avg(CASE WHEN valid THEN pv END) OVER (PARTITION BY shop_id ORDER BY n RANGE BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0)
       END AS pv_filled,
       NOT valid AS imputed
FROM c
