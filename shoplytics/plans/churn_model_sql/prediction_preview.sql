-- The first 200 customers with rule-made predictions (DuckDB).
SELECT cust_id, coalesce(CAST(loss_3mon_flag AS DOUBLE), 0.0) AS label,
       CASE WHEN last_ordr_days > 90 THEN 1.0 ELSE 0.0 END AS prediction
FROM churn_features ORDER BY cust_id LIMIT 200
