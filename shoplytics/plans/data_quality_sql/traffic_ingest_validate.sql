-- Traffic rows failing a load rule, with the first failed rule (DuckDB).
WITH t AS (
    SELECT *,
           CASE WHEN shop_id IS NULL OR shop_id = '' THEN 'shop'
                WHEN TRY_CAST(regexp_extract(page_type_id, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL THEN 'page_type'
                WHEN NOT coalesce(regexp_matches(track_tm, '^[0-9]{12}$') AND TRY_STRPTIME(track_tm, '%Y%m%d%H%M') IS NOT NULL, FALSE) THEN 'track_tm'
           END AS reason
    FROM traffic_log
)
SELECT ds, session_id, shop_id, page_type_id, ref_page_type_id, nav_page_type_id, tracker_id,
       cart_page_track_id, ordr_code, track_tm, reason
FROM t WHERE reason IS NOT NULL
