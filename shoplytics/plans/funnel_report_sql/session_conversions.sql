-- Profile A carts, orders and valid orders per shop session on 2015-06-01 (DuckDB).
WITH v AS (
    SELECT ds, session_id, shop_id, cart_page_track_id, ordr_code,
           TRY_CAST(regexp_extract(page_type_id, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS p,
           TRY_CAST(regexp_extract(ref_page_type_id, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS r,
           TRY_CAST(regexp_extract(nav_page_type_id, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS n
    FROM traffic_log
    WHERE ds = '2015-06-01' AND shop_id IS NOT NULL AND length(shop_id) > 0
),
act AS (SELECT DISTINCT ds, parnt_ordr_code FROM order_dim WHERE ordr_activ_flg = 1 AND ds = '2015-06-01'),
kept AS (
    SELECT v.*, act.parnt_ordr_code AS vcode
    FROM v LEFT JOIN act ON v.ds = act.ds AND v.ordr_code = act.parnt_ordr_code
    WHERE p IN (16, 223, 224, 221, 222, 225) OR r IN (16, 223, 224, 221, 222, 225) OR n IN (16, 223, 224, 221, 222, 225)
)
SELECT ds, session_id, shop_id,
       count(DISTINCT CASE WHEN n IN (16, 223, 224, 221, 222, 225) THEN NULLIF(cart_page_track_id, '') END) AS cart_pv,
       count(DISTINCT CASE WHEN n IN (16, 223, 224, 221, 222, 225) THEN NULLIF(ordr_code, '') END) AS order_num,
       count(DISTINCT CASE WHEN n IN (16, 223, 224, 221, 222, 225) THEN vcode END) AS vaild_order_num
FROM kept GROUP BY ds, session_id, shop_id
