-- The 10,000 customers with the smallest ids (DuckDB).
SELECT cust_id, loss_3mon_flag FROM churn_features ORDER BY cust_id LIMIT 10000
