-- Daily data-quality counts of raw traffic (DuckDB).
WITH t AS (
    SELECT *,
           coalesce(regexp_matches(track_tm, '^[0-9]{12}$') AND TRY_STRPTIME(track_tm, '%Y%m%d%H%M') IS NOT NULL, FALSE) AS tm_ok,
           strftime(TRY_STRPTIME(track_tm, '%Y%m%d%H%M'), '%Y-%m-%d') AS track_date
    FROM traffic_log
),
d AS (SELECT ds, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM traffic_log) x GROUP BY ds),
agg AS (
    SELECT ds,
           count(*) AS rows,
           count(*) FILTER (WHERE shop_id = '') AS blank_shop,
           count(*) FILTER (WHERE shop_id IS NULL) AS null_shop,
           count(*) FILTER (WHERE page_type_id IS NOT NULL AND page_type_id <> ''
               AND TRY_CAST(regexp_extract(page_type_id, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) IS NULL) AS bad_page_type,
           count(*) FILTER (WHERE tracker_id IS NULL OR tracker_id = '') AS blank_tracker,
           count(*) FILTER (WHERE NOT tm_ok) AS bad_track_tm,
           count(*) FILTER (WHERE tm_ok AND track_date <> ds) AS late_rows
    FROM t GROUP BY ds
)
SELECT agg.ds, rows, rows - distinct_rows AS repeat_rows, blank_shop, null_shop, bad_page_type,
       blank_tracker, bad_track_tm, late_rows
FROM agg JOIN d ON agg.ds IS NOT DISTINCT FROM d.ds
