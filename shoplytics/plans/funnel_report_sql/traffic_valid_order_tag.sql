-- Each page view once, with its order code when that order is active that day (DuckDB).
WITH act AS (SELECT DISTINCT ds, parnt_ordr_code FROM order_dim WHERE ordr_activ_flg = 1)
SELECT t.ds, t.session_id, t.shop_id, t.page_type_id, t.ref_page_type_id, t.nav_page_type_id,
       t.tracker_id, t.cart_page_track_id, t.ordr_code, t.track_tm, act.parnt_ordr_code AS valid_code
FROM traffic_log t LEFT JOIN act ON t.ds = act.ds AND t.ordr_code = act.parnt_ordr_code
