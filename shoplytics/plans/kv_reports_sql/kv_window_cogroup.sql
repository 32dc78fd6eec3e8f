-- Both topics' values per key and window end; left 60 s, right 4 s, slide 2 s (DuckDB).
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
l AS (SELECT unnest(range((epoch_us(ts) // 2000000 + 1) * 2000000, (epoch_us(ts) + 60000000) // 2000000 * 2000000 + 1, 2000000)) AS e, k, v FROM pairs WHERE v IS NOT NULL AND topic = 'pairs_a'),
r AS (SELECT unnest(range((epoch_us(ts) // 2000000 + 1) * 2000000, (epoch_us(ts) + 4000000) // 2000000 * 2000000 + 1, 2000000)) AS e, k, v
      FROM pairs WHERE v IS NOT NULL AND topic = 'pairs_b'),
u AS (SELECT e, k, v, 'L' AS side FROM l UNION ALL SELECT e, k, v, 'R' AS side FROM r)
SELECT make_timestamp(e) AS window_end, k,
       list_sort(coalesce(list(v) FILTER (WHERE side = 'L'), [])) AS left_values,
       list_sort(coalesce(list(v) FILTER (WHERE side = 'R'), [])) AS right_values
FROM u GROUP BY e, k
