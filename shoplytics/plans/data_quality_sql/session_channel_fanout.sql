-- Shop sessions with more than one channel row (DuckDB).
SELECT session_id, shop_id, count(*) AS n_rows,
       count(DISTINCT (pltfm_id, refer_page_id, chanl_id)) AS n_variants
FROM session_channel GROUP BY session_id, shop_id HAVING count(*) >= 2
