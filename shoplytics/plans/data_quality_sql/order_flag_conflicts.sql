-- Parent orders whose dates or activity flags disagree (DuckDB).
SELECT parnt_ordr_code, count(*) AS n_rows, count(DISTINCT ds) AS n_dates,
       count(DISTINCT CASE WHEN ordr_activ_flg = 1 THEN ds END) AS active_dates,
       count(DISTINCT CASE WHEN ordr_activ_flg = 0 OR ordr_activ_flg IS NULL THEN ds END) AS inactive_dates
FROM order_dim GROUP BY parnt_ordr_code
HAVING count(DISTINCT ds) > 1 OR count(DISTINCT coalesce(CAST(ordr_activ_flg AS VARCHAR), 'null')) > 1
