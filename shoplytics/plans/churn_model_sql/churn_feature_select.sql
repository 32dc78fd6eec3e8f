-- The 31 features and the label, every row, unchanged (DuckDB).
SELECT buy_days, first_ordr_days, creat_days, phone_flag, last_ordr_days, shanghai_flag, pm_wght, shpmt_amt, mphone_flag, import_milk_flag, ordr_num_y, categ_lvl3_num_y, sku_num_y, pm_num_y, discount_pct_y, shpmt_amt_y, import_food_ordr_y, kitch_bath_ordr_y, kitch_bath_pct_y, clothes_pct_y, visit_day_num, elpsed_time, categ_page_pv, colct_shop_num, non_foods_categ_num, non_foods_kw_num, foods_categ_num, sku_vis_num_p3, ordr_num_p3, ordr_num_p2, ordr_num_p1, loss_3mon_flag
FROM churn_features
