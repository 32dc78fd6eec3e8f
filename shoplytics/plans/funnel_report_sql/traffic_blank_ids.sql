-- Traffic with empty tracker, cart and order ids as NULL (DuckDB).
SELECT ds, session_id, shop_id, page_type_id, ref_page_type_id, nav_page_type_id,
       NULLIF(tracker_id, '') AS tracker_id, NULLIF(cart_page_track_id, '') AS cart_page_track_id,
       NULLIF(ordr_code, '') AS ordr_code, track_tm
FROM traffic_log
