-- Profile A page-to-page moves per shop session on 2015-06-01 (DuckDB).
WITH v AS (
    SELECT ds, session_id, shop_id, NULLIF(tracker_id, '') AS tid,
           TRY_CAST(regexp_extract(page_type_id, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS p,
           TRY_CAST(regexp_extract(ref_page_type_id, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS r,
           TRY_CAST(regexp_extract(nav_page_type_id, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS n
    FROM traffic_log
    WHERE ds = '2015-06-01' AND shop_id IS NOT NULL AND length(shop_id) > 0
)
SELECT ds, session_id, shop_id,
       count(DISTINCT CASE WHEN r = 16 AND p IN (16, 223, 224, 221, 222, 225, 15, 123, 295) THEN tid END) AS hp_2,
       count(DISTINCT CASE WHEN r = 16 AND p IN (15, 123, 295) THEN tid END) AS hp_dtl,
       count(DISTINCT CASE WHEN r IN (16, 223, 224, 221, 222, 225) AND p IN (15, 123, 295) THEN tid END) AS dtl_pv,
       count(DISTINCT CASE WHEN r IN (223, 224) AND p IN (16, 223, 224, 221, 222, 225, 15, 123, 295) THEN tid END) AS ud_2,
       count(DISTINCT CASE WHEN r IN (223, 224) AND p IN (15, 123, 295) THEN tid END) AS ud_dtl,
       count(DISTINCT CASE WHEN r IN (221, 222) AND p IN (16, 223, 224, 221, 222, 225, 15, 123, 295) THEN tid END) AS cls_2,
       count(DISTINCT CASE WHEN r IN (221, 222) AND p IN (15, 123, 295) THEN tid END) AS cls_dtl
FROM v
WHERE p IN (16, 223, 224, 221, 222, 225) OR r IN (16, 223, 224, 221, 222, 225) OR n IN (16, 223, 224, 221, 222, 225)
GROUP BY ds, session_id, shop_id
