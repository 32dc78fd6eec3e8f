-- Page types as integers and their classes under both profiles (DuckDB).
WITH t AS (
    SELECT *,
           TRY_CAST(regexp_extract(page_type_id, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS page_int,
           TRY_CAST(regexp_extract(ref_page_type_id, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS ref_int,
           TRY_CAST(regexp_extract(nav_page_type_id, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS nav_int
    FROM traffic_log
)
SELECT ds, session_id, shop_id, page_type_id, ref_page_type_id, nav_page_type_id, tracker_id,
       cart_page_track_id, ordr_code, track_tm, page_int, ref_int, nav_int,
       CASE WHEN page_int = 16 THEN 'HOME' WHEN page_int IN (223, 224) THEN 'UD' WHEN page_int IN (221, 222) THEN 'CLS'
            WHEN page_int IN (15, 123, 295) THEN 'DETAIL' WHEN page_int = 225 THEN 'SHOP' END AS page_class_a,
       CASE WHEN ref_int = 16 THEN 'HOME' WHEN ref_int IN (223, 224) THEN 'UD' WHEN ref_int IN (221, 222) THEN 'CLS'
            WHEN ref_int IN (15, 123, 295) THEN 'DETAIL' WHEN ref_int = 225 THEN 'SHOP' END AS ref_class_a,
       CASE WHEN nav_int = 16 THEN 'HOME' WHEN nav_int IN (223, 224) THEN 'UD' WHEN nav_int IN (221, 222) THEN 'CLS'
            WHEN nav_int IN (15, 123, 295) THEN 'DETAIL' WHEN nav_int = 225 THEN 'SHOP' END AS nav_class_a,
       CASE WHEN page_int = 314 THEN 'HOME' WHEN page_int IN (315, 316, 354, 355) THEN 'CLS'
            WHEN page_int IN (104, 107, 319, 272) THEN 'DETAIL' END AS page_class_b,
       CASE WHEN ref_int = 314 THEN 'HOME' WHEN ref_int IN (315, 316, 354, 355) THEN 'CLS'
            WHEN ref_int IN (104, 107, 319, 272) THEN 'DETAIL' END AS ref_class_b,
       CASE WHEN nav_int = 314 THEN 'HOME' WHEN nav_int IN (315, 316, 354, 355) THEN 'CLS'
            WHEN nav_int IN (104, 107, 319, 272) THEN 'DETAIL' END AS nav_class_b
FROM t
