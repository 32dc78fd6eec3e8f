-- Each customer as a numeric label and 31 feature values; unreadable cells give 0.0 (DuckDB).
-- Hexadecimal literals do not occur in the two text columns; NaN and Infinity give 0.0 either way.
SELECT cust_id,
       CASE WHEN isfinite(CAST(loss_3mon_flag AS DOUBLE)) THEN CAST(loss_3mon_flag AS DOUBLE) ELSE 0.0 END AS label,
       [
        CASE WHEN isfinite(CAST(buy_days AS DOUBLE)) THEN CAST(buy_days AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(first_ordr_days AS DOUBLE)) THEN CAST(first_ordr_days AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(creat_days AS DOUBLE)) THEN CAST(creat_days AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(phone_flag AS DOUBLE)) THEN CAST(phone_flag AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(last_ordr_days AS DOUBLE)) THEN CAST(last_ordr_days AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(shanghai_flag AS DOUBLE)) THEN CAST(shanghai_flag AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(pm_wght AS DOUBLE)) THEN CAST(pm_wght AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CASE WHEN regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) AS DOUBLE) END) THEN CASE WHEN regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(shpmt_amt, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) AS DOUBLE) END ELSE 0.0 END,
        CASE WHEN isfinite(CAST(mphone_flag AS DOUBLE)) THEN CAST(mphone_flag AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(import_milk_flag AS DOUBLE)) THEN CAST(import_milk_flag AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(ordr_num_y AS DOUBLE)) THEN CAST(ordr_num_y AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(categ_lvl3_num_y AS DOUBLE)) THEN CAST(categ_lvl3_num_y AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(sku_num_y AS DOUBLE)) THEN CAST(sku_num_y AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(pm_num_y AS DOUBLE)) THEN CAST(pm_num_y AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CASE WHEN regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) AS DOUBLE) END) THEN CASE WHEN regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) <> '' THEN TRY_CAST(regexp_extract(discount_pct_y, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) AS DOUBLE) END ELSE 0.0 END,
        CASE WHEN isfinite(CAST(shpmt_amt_y AS DOUBLE)) THEN CAST(shpmt_amt_y AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(import_food_ordr_y AS DOUBLE)) THEN CAST(import_food_ordr_y AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(kitch_bath_ordr_y AS DOUBLE)) THEN CAST(kitch_bath_ordr_y AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(kitch_bath_pct_y AS DOUBLE)) THEN CAST(kitch_bath_pct_y AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(clothes_pct_y AS DOUBLE)) THEN CAST(clothes_pct_y AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(visit_day_num AS DOUBLE)) THEN CAST(visit_day_num AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(elpsed_time AS DOUBLE)) THEN CAST(elpsed_time AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(categ_page_pv AS DOUBLE)) THEN CAST(categ_page_pv AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(colct_shop_num AS DOUBLE)) THEN CAST(colct_shop_num AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(non_foods_categ_num AS DOUBLE)) THEN CAST(non_foods_categ_num AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(non_foods_kw_num AS DOUBLE)) THEN CAST(non_foods_kw_num AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(foods_categ_num AS DOUBLE)) THEN CAST(foods_categ_num AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(sku_vis_num_p3 AS DOUBLE)) THEN CAST(sku_vis_num_p3 AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(ordr_num_p3 AS DOUBLE)) THEN CAST(ordr_num_p3 AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(ordr_num_p2 AS DOUBLE)) THEN CAST(ordr_num_p2 AS DOUBLE) ELSE 0.0 END,
        CASE WHEN isfinite(CAST(ordr_num_p1 AS DOUBLE)) THEN CAST(ordr_num_p1 AS DOUBLE) ELSE 0.0 END
       ] AS features
FROM churn_features
