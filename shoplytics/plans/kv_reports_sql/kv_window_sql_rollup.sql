-- Per window, the pairs_a pairs at or above the window's mean value, per key and in all (DuckDB).
WITH tok AS (
    SELECT msg_id, topic, ts, unnest(toks) AS token, unnest(generate_series(1, len(toks))) AS pos
    FROM (SELECT *, list_filter(string_split_regex(value, '[ \t\n\r\x0B\f]+'), lambda x: contains(x, ',')) AS toks FROM kv_messages) m
),
pairs AS (
    SELECT msg_id, CAST(pos AS INTEGER) AS pos, topic, ts, split_part(token, ',', 1) AS k,
           CAST(CASE WHEN regexp_matches(split_part(token, ',', 2), '^[+-]?[0-9]+$')
                     THEN TRY_CAST(split_part(token, ',', 2) AS INTEGER) END AS BIGINT) AS v
    FROM tok
),
w AS (SELECT unnest(range((epoch_us(ts) // 2000000 + 1) * 2000000, (epoch_us(ts) + 60000000) // 2000000 * 2000000 + 1, 2000000)) AS e, k, v FROM pairs WHERE v IS NOT NULL AND topic = 'pairs_a')
SELECT make_timestamp(e) AS window_end, k, count(*) AS pairs, CAST(sum(v) AS BIGINT) AS total
FROM w JOIN (SELECT e AS m, avg(v) AS mean FROM w GROUP BY e) ON e = m
WHERE v >= mean GROUP BY GROUPING SETS ((e, k), (e))
