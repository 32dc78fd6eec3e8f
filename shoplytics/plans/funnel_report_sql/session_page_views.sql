-- Profile A page views per shop session on 2015-06-01 (DuckDB).
WITH v AS (
    SELECT ds, session_id, shop_id, NULLIF(tracker_id, '') AS tid,
           TRY_CAST(regexp_extract(page_type_id, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS p,
           TRY_CAST(regexp_extract(ref_page_type_id, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS r,
           TRY_CAST(regexp_extract(nav_page_type_id, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS n
    FROM traffic_log
    WHERE ds = '2015-06-01' AND shop_id IS NOT NULL AND length(shop_id) > 0
)
SELECT ds, session_id, shop_id,
       count(DISTINCT CASE WHEN p = 16 THEN tid END) AS hp_pv,
       count(DISTINCT CASE WHEN p IN (223, 224) THEN tid END) AS ud_pv,
       count(DISTINCT CASE WHEN p IN (221, 222) THEN tid END) AS cls_pv
FROM v
WHERE p IN (16, 223, 224, 221, 222, 225) OR r IN (16, 223, 224, 221, 222, 225) OR n IN (16, 223, 224, 221, 222, 225)
GROUP BY ds, session_id, shop_id
