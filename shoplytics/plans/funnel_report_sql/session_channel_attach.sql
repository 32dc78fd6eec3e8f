-- Shop sessions seen in traffic with every matching channel row (DuckDB).
WITH s AS (
    SELECT DISTINCT ds, session_id, shop_id FROM traffic_log
    WHERE shop_id IS NOT NULL AND length(shop_id) > 0
)
SELECT s.ds, s.session_id, s.shop_id, c.pltfm_id, c.refer_page_id, c.chanl_id
FROM s JOIN session_channel c ON s.session_id = c.session_id AND s.shop_id = c.shop_id
