WITH child AS (
    SELECT DISTINCT ds, parnt_ordr_code, ordr_code, pay_amt FROM order_dim
    WHERE ordr_activ_flg = 1 AND parnt_ordr_code <> ''
), paid AS (
    SELECT ds, parnt_ordr_code AS code, coalesce(sum(pay_amt), 0) AS amount FROM child GROUP BY ALL
), seen AS (
    SELECT DISTINCT t.ds, c.pltfm_id, c.chanl_id, p.code, p.amount
    FROM traffic_log t
    JOIN paid p ON p.ds = t.ds AND p.code = t.ordr_code
    JOIN session_channel c ON c.session_id = t.session_id AND c.shop_id = t.shop_id
    WHERE t.shop_id <> ''
)
SELECT ds, pltfm_id, chanl_id, count(*) AS orders, sum(amount) AS amount FROM seen GROUP BY ALL
