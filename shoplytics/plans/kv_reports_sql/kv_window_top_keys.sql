-- The three keys with most pairs per topic and window (DuckDB).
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
w AS (SELECT unnest(range((epoch_us(ts) // 2000000 + 1) * 2000000, (epoch_us(ts) + 60000000) // 2000000 * 2000000 + 1, 2000000)) AS e, topic, k, v FROM pairs WHERE v IS NOT NULL),
c AS (SELECT e, topic, k, count(*) AS pairs, CAST(sum(v) AS BIGINT) AS total FROM w GROUP BY e, topic, k),
r AS (SELECT *, row_number() OVER (PARTITION BY e, topic ORDER BY pairs DESC, k) AS rank FROM c)
SELECT make_timestamp(e) AS window_end, topic, CAST(rank AS INTEGER) AS rank, k, pairs, total FROM r WHERE rank <= 3
