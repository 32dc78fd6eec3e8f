-- Distinct parent order codes active on each date (DuckDB).
SELECT DISTINCT ds, parnt_ordr_code FROM order_dim WHERE ordr_activ_flg = 1
