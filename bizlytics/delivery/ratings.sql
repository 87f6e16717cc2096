-- A rating '1'..'5' per delivered trip row from the MD5 of '42:<order_id>'.
SELECT r.order_id, r.runner_id, CAST(1 + CAST(('0x' || substr(md5('42:' || CAST(r.order_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 5 AS VARCHAR) AS rating
FROM runner_orders r
WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'
