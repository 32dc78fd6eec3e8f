-- Per-window key totals and maxima rendered as comma-joined lines (DuckDB).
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
w AS (SELECT unnest(range((epoch_us(ts) // 2000000 + 1) * 2000000, (epoch_us(ts) + 60000000) // 2000000 * 2000000 + 1, 2000000)) AS e, k, v FROM pairs WHERE v IS NOT NULL AND topic = 'pairs_a'),
r AS (SELECT e, k, sum(v) AS total, max(v) AS top FROM w GROUP BY e, k)
SELECT make_timestamp(e) AS window_end,
       concat_ws(',', coalesce(k, 'null'), coalesce(CAST(CAST(total AS BIGINT) AS VARCHAR), 'null'), coalesce(CAST(top AS VARCHAR), 'null')) AS line
FROM r
