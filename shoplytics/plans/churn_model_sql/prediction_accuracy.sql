-- Accuracy of the last-order rule against the churn label (DuckDB).
WITH s AS (
    SELECT coalesce(CAST(loss_3mon_flag AS DOUBLE), 0.0) AS label,
           CASE WHEN last_ordr_days > 90 THEN 1.0 ELSE 0.0 END AS prediction
    FROM churn_features
)
SELECT count(*) AS n, avg(CASE WHEN CAST(trunc(label) AS INTEGER) = CAST(trunc(prediction) AS INTEGER) THEN 1.0 ELSE 0.0 END) AS accuracy FROM s
