-- Mean minutes from an order's first line to pickup, per runner, each distinct trip once.
WITH t AS (
  SELECT DISTINCT * FROM runner_orders r WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'
), f AS (
  SELECT order_id, MIN(order_time) AS ordered FROM customer_orders GROUP BY order_id
)
SELECT t.runner_id, AVG(CAST(trunc((epoch_us(CASE WHEN regexp_full_match(t.pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(t.pickup_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(t.pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(t.pickup_time, '%Y-%m-%dT%H:%M') END) - epoch_us(f.ordered)) / 1000000) AS BIGINT) / 60.0) AS avg_minutes
FROM t LEFT JOIN f ON t.order_id = f.order_id
GROUP BY t.runner_id
