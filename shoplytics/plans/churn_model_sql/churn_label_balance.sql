-- Rows and share per churn label value (DuckDB).
SELECT loss_3mon_flag, count(*) AS rows, count(*) / (SELECT count(*) FROM churn_features) AS share
FROM churn_features GROUP BY loss_3mon_flag
