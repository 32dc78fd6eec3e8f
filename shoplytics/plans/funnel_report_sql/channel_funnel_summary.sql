-- All-dates report rows rolled up by date, platform and channel (DuckDB).
WITH typed AS (
    SELECT *,
           TRY_CAST(regexp_extract(page_type_id, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS p,
           TRY_CAST(regexp_extract(ref_page_type_id, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS r,
           TRY_CAST(regexp_extract(nav_page_type_id, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS n,
           NULLIF(tracker_id, '') AS tid
    FROM traffic_log
    WHERE shop_id IS NOT NULL AND length(shop_id) > 0
),
act AS (SELECT DISTINCT ds, parnt_ordr_code FROM order_dim WHERE ordr_activ_flg = 1),
va AS (
    SELECT typed.*, act.parnt_ordr_code AS vcode
    FROM typed LEFT JOIN act ON typed.ds = act.ds AND typed.ordr_code = act.parnt_ordr_code
    WHERE p IN (16, 223, 224, 221, 222, 225) OR r IN (16, 223, 224, 221, 222, 225) OR n IN (16, 223, 224, 221, 222, 225)
),
vb AS (
    SELECT typed.*, act.parnt_ordr_code AS vcode
    FROM typed LEFT JOIN act ON typed.ds = act.ds AND typed.ordr_code = act.parnt_ordr_code
    WHERE p IN (314, 315, 316, 354, 355) OR r IN (314, 315, 316, 354, 355) OR n IN (314, 315, 316, 354, 355)
),
m AS (
SELECT 'A' AS profile, ds, session_id, shop_id,
       count(DISTINCT CASE WHEN p = 16 THEN tid END) AS hp_pv,
       count(DISTINCT CASE WHEN r = 16 AND p IN (16, 223, 224, 221, 222, 225, 15, 123, 295) THEN tid END) AS hp_2,
       count(DISTINCT CASE WHEN r = 16 AND p IN (15, 123, 295) THEN tid END) AS hp_dtl,
       count(DISTINCT CASE WHEN r IN (16, 223, 224, 221, 222, 225) AND p IN (15, 123, 295) THEN tid END) AS dtl_pv,
       CAST(0 AS BIGINT) AS dtl_2,
       count(DISTINCT CASE WHEN p IN (223, 224) THEN tid END) AS ud_pv,
       count(DISTINCT CASE WHEN r IN (223, 224) AND p IN (16, 223, 224, 221, 222, 225, 15, 123, 295) THEN tid END) AS ud_2,
       count(DISTINCT CASE WHEN r IN (223, 224) AND p IN (15, 123, 295) THEN tid END) AS ud_dtl,
       count(DISTINCT CASE WHEN p IN (221, 222) THEN tid END) AS cls_pv,
       count(DISTINCT CASE WHEN r IN (221, 222) AND p IN (16, 223, 224, 221, 222, 225, 15, 123, 295) THEN tid END) AS cls_2,
       count(DISTINCT CASE WHEN r IN (221, 222) AND p IN (15, 123, 295) THEN tid END) AS cls_dtl,
       count(DISTINCT CASE WHEN n IN (16, 223, 224, 221, 222, 225) THEN NULLIF(cart_page_track_id, '') END) AS cart_pv,
       count(DISTINCT CASE WHEN n IN (16, 223, 224, 221, 222, 225) THEN NULLIF(ordr_code, '') END) AS order_num,
       count(DISTINCT CASE WHEN n IN (16, 223, 224, 221, 222, 225) THEN vcode END) AS vaild_order_num
FROM va GROUP BY ds, session_id, shop_id
UNION ALL
SELECT 'B' AS profile, ds, session_id, shop_id,
       count(DISTINCT CASE WHEN p = 314 THEN tid END) AS hp_pv,
       count(DISTINCT CASE WHEN r = 314 AND p IN (314, 315, 316, 354, 355, 104, 107, 319, 272) THEN tid END) AS hp_2,
       count(DISTINCT CASE WHEN r = 314 AND p IN (104, 107, 319, 272) THEN tid END) AS hp_dtl,
       count(DISTINCT CASE WHEN r IN (314, 315, 316, 354, 355) AND p IN (104, 107, 319, 272) THEN tid END) AS dtl_pv,
       CAST(0 AS BIGINT) AS dtl_2,
       CAST(0 AS BIGINT) AS ud_pv,
       CAST(0 AS BIGINT) AS ud_2,
       CAST(0 AS BIGINT) AS ud_dtl,
       count(DISTINCT CASE WHEN p IN (315, 316, 354, 355) THEN tid END) AS cls_pv,
       count(DISTINCT CASE WHEN r IN (315, 316, 354, 355) AND p IN (314, 315, 316, 354, 355, 104, 107, 319, 272) THEN tid END) AS cls_2,
       count(DISTINCT CASE WHEN r IN (315, 316, 354, 355) AND p IN (104, 107, 319, 272, 354, 355) THEN tid END) AS cls_dtl,
       count(DISTINCT CASE WHEN n IN (314, 315, 316, 354, 355) THEN NULLIF(cart_page_track_id, '') END) AS cart_pv,
       count(DISTINCT CASE WHEN n IN (314, 315, 316, 354, 355) THEN NULLIF(ordr_code, '') END) AS order_num,
       count(DISTINCT CASE WHEN n IN (314, 315, 316, 354, 355) THEN vcode END) AS vaild_order_num
FROM vb GROUP BY ds, session_id, shop_id

),
r AS (SELECT m.*, c.pltfm_id, c.chanl_id FROM m JOIN session_channel c ON m.session_id = c.session_id AND m.shop_id = c.shop_id)
SELECT ds, pltfm_id, chanl_id, count(*) AS report_rows, count(DISTINCT (session_id, shop_id)) AS sessions,
       CAST(sum(order_num) AS BIGINT) AS order_num, CAST(sum(vaild_order_num) AS BIGINT) AS vaild_order_num
FROM r GROUP BY ds, pltfm_id, chanl_id
