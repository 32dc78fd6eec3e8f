-- Profile A page views in real shops on 2015-06-01, rows unchanged (DuckDB).
SELECT ds, session_id, shop_id, page_type_id, ref_page_type_id, nav_page_type_id,
       tracker_id, cart_page_track_id, ordr_code, track_tm
FROM traffic_log
WHERE ds = '2015-06-01' AND shop_id IS NOT NULL AND length(shop_id) > 0
  AND (TRY_CAST(regexp_extract(page_type_id, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IN (16, 223, 224, 221, 222, 225)
    OR TRY_CAST(regexp_extract(ref_page_type_id, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IN (16, 223, 224, 221, 222, 225)
    OR TRY_CAST(regexp_extract(nav_page_type_id, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IN (16, 223, 224, 221, 222, 225))
