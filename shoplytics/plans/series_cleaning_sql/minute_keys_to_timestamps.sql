-- Minute keys to instants with month and day roll-over (DuckDB).
WITH p AS (
    SELECT series_id, stat_minute,
           CASE WHEN regexp_matches(stat_minute, '^[0-9]{12}') THEN
               TRY_CAST(substr(stat_minute, 1, 4) AS INTEGER) * 12 + TRY_CAST(substr(stat_minute, 5, 2) AS INTEGER) - 1
           END AS months,
           TRY_CAST(substr(stat_minute, 7, 2) AS BIGINT) AS d,
           TRY_CAST(substr(stat_minute, 9, 2) AS BIGINT) AS h,
           TRY_CAST(substr(stat_minute, 11, 2) AS BIGINT) AS mi
    FROM shop_metric_series
),
e AS (
    SELECT series_id, stat_minute,
           CASE WHEN months IS NOT NULL THEN
               date_diff('day', DATE '1970-01-01', make_date(CAST(floor(months / 12) AS BIGINT), CAST(months % 12 + 1 AS BIGINT), 1)) * 86400
               + (d - 1) * 86400 + h * 3600 + mi * 60
           END AS epoch_s
    FROM p
)
SELECT series_id, stat_minute, make_timestamp(epoch_s * 1000000) AS stat_ts, epoch_s FROM e
