-- Mean of the up to three readings before each one, per shop (DuckDB).
SELECT series_id, shop_id, seq, pv,
       coalesce(avg(pv) OVER (PARTITION BY shop_id ORDER BY seq ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0.0) AS trailing_mean
FROM shop_metric_series
