-- Per-feature NULL, unreadable and finite-value counts with min, max and mean (DuckDB).
-- Hexadecimal literals do not occur in the two text columns.
SELECT 'buy_days' AS feature, count(*) FILTER (WHERE buy_days IS NULL) AS n_null,
       count(*) FILTER (WHERE buy_days IS NOT NULL AND NOT coalesce(isfinite(CAST(buy_days AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(buy_days AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(buy_days AS DOUBLE)) THEN CAST(buy_days AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(buy_days AS DOUBLE)) THEN CAST(buy_days AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(buy_days AS DOUBLE)) THEN CAST(buy_days AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'first_ordr_days' AS feature, count(*) FILTER (WHERE first_ordr_days IS NULL) AS n_null,
       count(*) FILTER (WHERE first_ordr_days IS NOT NULL AND NOT coalesce(isfinite(CAST(first_ordr_days AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(first_ordr_days AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(first_ordr_days AS DOUBLE)) THEN CAST(first_ordr_days AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(first_ordr_days AS DOUBLE)) THEN CAST(first_ordr_days AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(first_ordr_days AS DOUBLE)) THEN CAST(first_ordr_days AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'creat_days' AS feature, count(*) FILTER (WHERE creat_days IS NULL) AS n_null,
       count(*) FILTER (WHERE creat_days IS NOT NULL AND NOT coalesce(isfinite(CAST(creat_days AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(creat_days AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(creat_days AS DOUBLE)) THEN CAST(creat_days AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(creat_days AS DOUBLE)) THEN CAST(creat_days AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(creat_days AS DOUBLE)) THEN CAST(creat_days AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'phone_flag' AS feature, count(*) FILTER (WHERE phone_flag IS NULL) AS n_null,
       count(*) FILTER (WHERE phone_flag IS NOT NULL AND NOT coalesce(isfinite(CAST(phone_flag AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(phone_flag AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(phone_flag AS DOUBLE)) THEN CAST(phone_flag AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(phone_flag AS DOUBLE)) THEN CAST(phone_flag AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(phone_flag AS DOUBLE)) THEN CAST(phone_flag AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'last_ordr_days' AS feature, count(*) FILTER (WHERE last_ordr_days IS NULL) AS n_null,
       count(*) FILTER (WHERE last_ordr_days IS NOT NULL AND NOT coalesce(isfinite(CAST(last_ordr_days AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(last_ordr_days AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(last_ordr_days AS DOUBLE)) THEN CAST(last_ordr_days AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(last_ordr_days AS DOUBLE)) THEN CAST(last_ordr_days AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(last_ordr_days AS DOUBLE)) THEN CAST(last_ordr_days AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'shanghai_flag' AS feature, count(*) FILTER (WHERE shanghai_flag IS NULL) AS n_null,
       count(*) FILTER (WHERE shanghai_flag IS NOT NULL AND NOT coalesce(isfinite(CAST(shanghai_flag AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(shanghai_flag AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(shanghai_flag AS DOUBLE)) THEN CAST(shanghai_flag AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(shanghai_flag AS DOUBLE)) THEN CAST(shanghai_flag AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(shanghai_flag AS DOUBLE)) THEN CAST(shanghai_flag AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'pm_wght' AS feature, count(*) FILTER (WHERE pm_wght IS NULL) AS n_null,
       count(*) FILTER (WHERE pm_wght IS NOT NULL AND NOT coalesce(isfinite(CAST(pm_wght AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(pm_wght AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(pm_wght AS DOUBLE)) THEN CAST(pm_wght AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(pm_wght AS DOUBLE)) THEN CAST(pm_wght AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(pm_wght AS DOUBLE)) THEN CAST(pm_wght AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'shpmt_amt' AS feature, count(*) FILTER (WHERE shpmt_amt IS NULL) AS n_null,
       count(*) FILTER (WHERE shpmt_amt IS NOT NULL AND NOT coalesce(isfinite(CASE WHEN regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) AS DOUBLE) WHEN regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) AS DOUBLE) END), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CASE WHEN regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) AS DOUBLE) WHEN regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) AS DOUBLE) END), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CASE WHEN regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) AS DOUBLE) WHEN regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) AS DOUBLE) END) THEN CASE WHEN regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) AS DOUBLE) WHEN regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) AS DOUBLE) END END) AS min_v, max(CASE WHEN isfinite(CASE WHEN regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) AS DOUBLE) WHEN regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) AS DOUBLE) END) THEN CASE WHEN regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) AS DOUBLE) WHEN regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) AS DOUBLE) END END) AS max_v,
       avg(CASE WHEN isfinite(CASE WHEN regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) AS DOUBLE) WHEN regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) AS DOUBLE) END) THEN CASE WHEN regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) AS DOUBLE) WHEN regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) AS DOUBLE) END END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'mphone_flag' AS feature, count(*) FILTER (WHERE mphone_flag IS NULL) AS n_null,
       count(*) FILTER (WHERE mphone_flag IS NOT NULL AND NOT coalesce(isfinite(CAST(mphone_flag AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(mphone_flag AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(mphone_flag AS DOUBLE)) THEN CAST(mphone_flag AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(mphone_flag AS DOUBLE)) THEN CAST(mphone_flag AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(mphone_flag AS DOUBLE)) THEN CAST(mphone_flag AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'import_milk_flag' AS feature, count(*) FILTER (WHERE import_milk_flag IS NULL) AS n_null,
       count(*) FILTER (WHERE import_milk_flag IS NOT NULL AND NOT coalesce(isfinite(CAST(import_milk_flag AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(import_milk_flag AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(import_milk_flag AS DOUBLE)) THEN CAST(import_milk_flag AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(import_milk_flag AS DOUBLE)) THEN CAST(import_milk_flag AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(import_milk_flag AS DOUBLE)) THEN CAST(import_milk_flag AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'ordr_num_y' AS feature, count(*) FILTER (WHERE ordr_num_y IS NULL) AS n_null,
       count(*) FILTER (WHERE ordr_num_y IS NOT NULL AND NOT coalesce(isfinite(CAST(ordr_num_y AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(ordr_num_y AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(ordr_num_y AS DOUBLE)) THEN CAST(ordr_num_y AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(ordr_num_y AS DOUBLE)) THEN CAST(ordr_num_y AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(ordr_num_y AS DOUBLE)) THEN CAST(ordr_num_y AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'categ_lvl3_num_y' AS feature, count(*) FILTER (WHERE categ_lvl3_num_y IS NULL) AS n_null,
       count(*) FILTER (WHERE categ_lvl3_num_y IS NOT NULL AND NOT coalesce(isfinite(CAST(categ_lvl3_num_y AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(categ_lvl3_num_y AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(categ_lvl3_num_y AS DOUBLE)) THEN CAST(categ_lvl3_num_y AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(categ_lvl3_num_y AS DOUBLE)) THEN CAST(categ_lvl3_num_y AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(categ_lvl3_num_y AS DOUBLE)) THEN CAST(categ_lvl3_num_y AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'sku_num_y' AS feature, count(*) FILTER (WHERE sku_num_y IS NULL) AS n_null,
       count(*) FILTER (WHERE sku_num_y IS NOT NULL AND NOT coalesce(isfinite(CAST(sku_num_y AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(sku_num_y AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(sku_num_y AS DOUBLE)) THEN CAST(sku_num_y AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(sku_num_y AS DOUBLE)) THEN CAST(sku_num_y AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(sku_num_y AS DOUBLE)) THEN CAST(sku_num_y AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'pm_num_y' AS feature, count(*) FILTER (WHERE pm_num_y IS NULL) AS n_null,
       count(*) FILTER (WHERE pm_num_y IS NOT NULL AND NOT coalesce(isfinite(CAST(pm_num_y AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(pm_num_y AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(pm_num_y AS DOUBLE)) THEN CAST(pm_num_y AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(pm_num_y AS DOUBLE)) THEN CAST(pm_num_y AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(pm_num_y AS DOUBLE)) THEN CAST(pm_num_y AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'discount_pct_y' AS feature, count(*) FILTER (WHERE discount_pct_y IS NULL) AS n_null,
       count(*) FILTER (WHERE discount_pct_y IS NOT NULL AND NOT coalesce(isfinite(CASE WHEN regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) AS DOUBLE) WHEN regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) AS DOUBLE) END), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CASE WHEN regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) AS DOUBLE) WHEN regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) AS DOUBLE) END), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CASE WHEN regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) AS DOUBLE) WHEN regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) AS DOUBLE) END) THEN CASE WHEN regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) AS DOUBLE) WHEN regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) AS DOUBLE) END END) AS min_v, max(CASE WHEN isfinite(CASE WHEN regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) AS DOUBLE) WHEN regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) AS DOUBLE) END) THEN CASE WHEN regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) AS DOUBLE) WHEN regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) AS DOUBLE) END END) AS max_v,
       avg(CASE WHEN isfinite(CASE WHEN regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) AS DOUBLE) WHEN regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) AS DOUBLE) END) THEN CASE WHEN regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) AS DOUBLE) WHEN regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) AS DOUBLE) END END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'shpmt_amt_y' AS feature, count(*) FILTER (WHERE shpmt_amt_y IS NULL) AS n_null,
       count(*) FILTER (WHERE shpmt_amt_y IS NOT NULL AND NOT coalesce(isfinite(CAST(shpmt_amt_y AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(shpmt_amt_y AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(shpmt_amt_y AS DOUBLE)) THEN CAST(shpmt_amt_y AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(shpmt_amt_y AS DOUBLE)) THEN CAST(shpmt_amt_y AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(shpmt_amt_y AS DOUBLE)) THEN CAST(shpmt_amt_y AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'import_food_ordr_y' AS feature, count(*) FILTER (WHERE import_food_ordr_y IS NULL) AS n_null,
       count(*) FILTER (WHERE import_food_ordr_y IS NOT NULL AND NOT coalesce(isfinite(CAST(import_food_ordr_y AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(import_food_ordr_y AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(import_food_ordr_y AS DOUBLE)) THEN CAST(import_food_ordr_y AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(import_food_ordr_y AS DOUBLE)) THEN CAST(import_food_ordr_y AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(import_food_ordr_y AS DOUBLE)) THEN CAST(import_food_ordr_y AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'kitch_bath_ordr_y' AS feature, count(*) FILTER (WHERE kitch_bath_ordr_y IS NULL) AS n_null,
       count(*) FILTER (WHERE kitch_bath_ordr_y IS NOT NULL AND NOT coalesce(isfinite(CAST(kitch_bath_ordr_y AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(kitch_bath_ordr_y AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(kitch_bath_ordr_y AS DOUBLE)) THEN CAST(kitch_bath_ordr_y AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(kitch_bath_ordr_y AS DOUBLE)) THEN CAST(kitch_bath_ordr_y AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(kitch_bath_ordr_y AS DOUBLE)) THEN CAST(kitch_bath_ordr_y AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'kitch_bath_pct_y' AS feature, count(*) FILTER (WHERE kitch_bath_pct_y IS NULL) AS n_null,
       count(*) FILTER (WHERE kitch_bath_pct_y IS NOT NULL AND NOT coalesce(isfinite(CAST(kitch_bath_pct_y AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(kitch_bath_pct_y AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(kitch_bath_pct_y AS DOUBLE)) THEN CAST(kitch_bath_pct_y AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(kitch_bath_pct_y AS DOUBLE)) THEN CAST(kitch_bath_pct_y AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(kitch_bath_pct_y AS DOUBLE)) THEN CAST(kitch_bath_pct_y AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'clothes_pct_y' AS feature, count(*) FILTER (WHERE clothes_pct_y IS NULL) AS n_null,
       count(*) FILTER (WHERE clothes_pct_y IS NOT NULL AND NOT coalesce(isfinite(CAST(clothes_pct_y AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(clothes_pct_y AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(clothes_pct_y AS DOUBLE)) THEN CAST(clothes_pct_y AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(clothes_pct_y AS DOUBLE)) THEN CAST(clothes_pct_y AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(clothes_pct_y AS DOUBLE)) THEN CAST(clothes_pct_y AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'visit_day_num' AS feature, count(*) FILTER (WHERE visit_day_num IS NULL) AS n_null,
       count(*) FILTER (WHERE visit_day_num IS NOT NULL AND NOT coalesce(isfinite(CAST(visit_day_num AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(visit_day_num AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(visit_day_num AS DOUBLE)) THEN CAST(visit_day_num AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(visit_day_num AS DOUBLE)) THEN CAST(visit_day_num AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(visit_day_num AS DOUBLE)) THEN CAST(visit_day_num AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'elpsed_time' AS feature, count(*) FILTER (WHERE elpsed_time IS NULL) AS n_null,
       count(*) FILTER (WHERE elpsed_time IS NOT NULL AND NOT coalesce(isfinite(CAST(elpsed_time AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(elpsed_time AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(elpsed_time AS DOUBLE)) THEN CAST(elpsed_time AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(elpsed_time AS DOUBLE)) THEN CAST(elpsed_time AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(elpsed_time AS DOUBLE)) THEN CAST(elpsed_time AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'categ_page_pv' AS feature, count(*) FILTER (WHERE categ_page_pv IS NULL) AS n_null,
       count(*) FILTER (WHERE categ_page_pv IS NOT NULL AND NOT coalesce(isfinite(CAST(categ_page_pv AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(categ_page_pv AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(categ_page_pv AS DOUBLE)) THEN CAST(categ_page_pv AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(categ_page_pv AS DOUBLE)) THEN CAST(categ_page_pv AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(categ_page_pv AS DOUBLE)) THEN CAST(categ_page_pv AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'colct_shop_num' AS feature, count(*) FILTER (WHERE colct_shop_num IS NULL) AS n_null,
       count(*) FILTER (WHERE colct_shop_num IS NOT NULL AND NOT coalesce(isfinite(CAST(colct_shop_num AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(colct_shop_num AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(colct_shop_num AS DOUBLE)) THEN CAST(colct_shop_num AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(colct_shop_num AS DOUBLE)) THEN CAST(colct_shop_num AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(colct_shop_num AS DOUBLE)) THEN CAST(colct_shop_num AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'non_foods_categ_num' AS feature, count(*) FILTER (WHERE non_foods_categ_num IS NULL) AS n_null,
       count(*) FILTER (WHERE non_foods_categ_num IS NOT NULL AND NOT coalesce(isfinite(CAST(non_foods_categ_num AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(non_foods_categ_num AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(non_foods_categ_num AS DOUBLE)) THEN CAST(non_foods_categ_num AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(non_foods_categ_num AS DOUBLE)) THEN CAST(non_foods_categ_num AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(non_foods_categ_num AS DOUBLE)) THEN CAST(non_foods_categ_num AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'non_foods_kw_num' AS feature, count(*) FILTER (WHERE non_foods_kw_num IS NULL) AS n_null,
       count(*) FILTER (WHERE non_foods_kw_num IS NOT NULL AND NOT coalesce(isfinite(CAST(non_foods_kw_num AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(non_foods_kw_num AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(non_foods_kw_num AS DOUBLE)) THEN CAST(non_foods_kw_num AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(non_foods_kw_num AS DOUBLE)) THEN CAST(non_foods_kw_num AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(non_foods_kw_num AS DOUBLE)) THEN CAST(non_foods_kw_num AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'foods_categ_num' AS feature, count(*) FILTER (WHERE foods_categ_num IS NULL) AS n_null,
       count(*) FILTER (WHERE foods_categ_num IS NOT NULL AND NOT coalesce(isfinite(CAST(foods_categ_num AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(foods_categ_num AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(foods_categ_num AS DOUBLE)) THEN CAST(foods_categ_num AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(foods_categ_num AS DOUBLE)) THEN CAST(foods_categ_num AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(foods_categ_num AS DOUBLE)) THEN CAST(foods_categ_num AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'sku_vis_num_p3' AS feature, count(*) FILTER (WHERE sku_vis_num_p3 IS NULL) AS n_null,
       count(*) FILTER (WHERE sku_vis_num_p3 IS NOT NULL AND NOT coalesce(isfinite(CAST(sku_vis_num_p3 AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(sku_vis_num_p3 AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(sku_vis_num_p3 AS DOUBLE)) THEN CAST(sku_vis_num_p3 AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(sku_vis_num_p3 AS DOUBLE)) THEN CAST(sku_vis_num_p3 AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(sku_vis_num_p3 AS DOUBLE)) THEN CAST(sku_vis_num_p3 AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'ordr_num_p3' AS feature, count(*) FILTER (WHERE ordr_num_p3 IS NULL) AS n_null,
       count(*) FILTER (WHERE ordr_num_p3 IS NOT NULL AND NOT coalesce(isfinite(CAST(ordr_num_p3 AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(ordr_num_p3 AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(ordr_num_p3 AS DOUBLE)) THEN CAST(ordr_num_p3 AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(ordr_num_p3 AS DOUBLE)) THEN CAST(ordr_num_p3 AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(ordr_num_p3 AS DOUBLE)) THEN CAST(ordr_num_p3 AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'ordr_num_p2' AS feature, count(*) FILTER (WHERE ordr_num_p2 IS NULL) AS n_null,
       count(*) FILTER (WHERE ordr_num_p2 IS NOT NULL AND NOT coalesce(isfinite(CAST(ordr_num_p2 AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(ordr_num_p2 AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(ordr_num_p2 AS DOUBLE)) THEN CAST(ordr_num_p2 AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(ordr_num_p2 AS DOUBLE)) THEN CAST(ordr_num_p2 AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(ordr_num_p2 AS DOUBLE)) THEN CAST(ordr_num_p2 AS DOUBLE) END) AS mean_v
FROM churn_features
UNION ALL
SELECT 'ordr_num_p1' AS feature, count(*) FILTER (WHERE ordr_num_p1 IS NULL) AS n_null,
       count(*) FILTER (WHERE ordr_num_p1 IS NOT NULL AND NOT coalesce(isfinite(CAST(ordr_num_p1 AS DOUBLE)), FALSE)) AS n_bad,
       count(*) FILTER (WHERE coalesce(isfinite(CAST(ordr_num_p1 AS DOUBLE)), FALSE)) AS n_ok,
       min(CASE WHEN isfinite(CAST(ordr_num_p1 AS DOUBLE)) THEN CAST(ordr_num_p1 AS DOUBLE) END) AS min_v, max(CASE WHEN isfinite(CAST(ordr_num_p1 AS DOUBLE)) THEN CAST(ordr_num_p1 AS DOUBLE) END) AS max_v,
       avg(CASE WHEN isfinite(CAST(ordr_num_p1 AS DOUBLE)) THEN CAST(ordr_num_p1 AS DOUBLE) END) AS mean_v
FROM churn_features
