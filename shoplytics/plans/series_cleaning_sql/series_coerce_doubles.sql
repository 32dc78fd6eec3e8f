-- Amount text read as double in Java literal syntax, default 0.0 (DuckDB).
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
