-- The cleaned series: amounts, minute keys, imputed readings and spikes (DuckDB).
WITH s AS (
    SELECT *, (pv IS NOT NULL AND pv <> -1.0) AS valid FROM shop_metric_series
),
c AS (
    SELECT *, sum(CASE WHEN valid THEN 1 ELSE 0 END) OVER (PARTITION BY shop_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS n
    FROM s
),
f AS (
    SELECT *,
           CASE WHEN valid THEN pv
                ELSE coalesce(avg(CASE WHEN valid THEN pv END) OVER (PARTITION BY shop_id ORDER BY n RANGE BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0)
           END AS pv_filled
    FROM c
),
g AS (
    SELECT *, coalesce(avg(pv_filled) OVER (PARTITION BY shop_id ORDER BY seq ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0.0) AS recent,
           CASE WHEN regexp_matches(stat_minute, '^[0-9]{12}') THEN
               TRY_CAST(substr(stat_minute, 1, 4) AS INTEGER) * 12 + TRY_CAST(substr(stat_minute, 5, 2) AS INTEGER) - 1
           END AS months
    FROM f
)
SELECT series_id, shop_id, seq,
       a.amt,
       make_timestamp((date_diff('day', DATE '1970-01-01', make_date(CAST(floor(months / 12) AS BIGINT), CAST(months % 12 + 1 AS BIGINT), 1)) * 86400
           + (TRY_CAST(substr(stat_minute, 7, 2) AS BIGINT) - 1) * 86400 + TRY_CAST(substr(stat_minute, 9, 2) AS BIGINT) * 3600
           + TRY_CAST(substr(stat_minute, 11, 2) AS BIGINT) * 60) * 1000000) AS stat_ts,
       pv_filled, NOT valid AS imputed,
       CASE WHEN isnan(pv_filled) OR isnan(recent) THEN FALSE ELSE pv_filled > recent END AS spike
FROM g JOIN (
WITH r AS (
    SELECT series_id, amt_text,
           regexp_extract(amt_text, '^[\x00-\x20]*([+-]?(NaN|Infinity))[\x00-\x20]*$', 1) AS special,
           regexp_extract(amt_text, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1) AS dec,
           regexp_extract(amt_text, '^[\x00-\x20]*([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?[\x00-\x20]*$',
                          ['sign', 'ip', 'fp', 'ex']) AS hx
    FROM shop_metric_series
),
v AS (
    SELECT series_id, amt_text,
           CASE WHEN special <> '' THEN TRY_CAST(special AS DOUBLE)
                WHEN dec <> '' THEN TRY_CAST(dec AS DOUBLE)
                WHEN length(hx.ip) + length(hx.fp) > 0 THEN
                    (CASE WHEN hx.sign = '-' THEN -1.0 ELSE 1.0 END)
                    * (coalesce(TRY_CAST('0x' || hx.ip AS BIGINT), 0)
                       + coalesce(TRY_CAST('0x' || hx.fp AS BIGINT) / pow(16, length(hx.fp)), 0))
                    * pow(2, TRY_CAST(hx.ex AS INTEGER))
           END AS x
    FROM r
)
SELECT series_id, amt_text, coalesce(x, 0.0) AS amt FROM v
) a USING (series_id)
