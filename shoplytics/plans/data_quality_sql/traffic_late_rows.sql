-- Rows with a real minute key dated differently from their partition (DuckDB).
WITH t AS (
    SELECT *, strftime(TRY_STRPTIME(track_tm, '%Y%m%d%H%M'), '%Y-%m-%d') AS track_date
    FROM traffic_log
    WHERE regexp_matches(track_tm, '^[0-9]{12}$')
)
SELECT ds, session_id, shop_id, page_type_id, ref_page_type_id, nav_page_type_id, tracker_id,
       cart_page_track_id, ordr_code, track_tm, track_date,
       CAST(date_diff('day', CAST(track_date AS DATE), CAST(ds AS DATE)) AS INTEGER) AS days_late
FROM t WHERE track_date IS NOT NULL AND track_date <> ds
