-- Well-formed key/value tokens of every message (DuckDB).
WITH tok AS (
    SELECT msg_id, topic, ts, unnest(toks) AS token, unnest(generate_series(1, len(toks))) AS pos
    FROM (SELECT *, list_filter(string_split_regex(value, '[ \t\n\r\x0B\f]+'), lambda x: contains(x, ',')) AS toks FROM kv_messages) m
),
pairs AS (
    SELECT msg_id, CAST(pos AS INTEGER) AS pos, topic, ts, split_part(token, ',', 1) AS k,
           CAST(CASE WHEN regexp_matches(split_part(token, ',', 2), '^[+-]?[0-9]+$')
                     THEN TRY_CAST(split_part(token, ',', 2) AS INTEGER) END AS BIGINT) AS v
    FROM tok
)
SELECT msg_id, pos, topic, ts, k, v FROM pairs WHERE v IS NOT NULL
