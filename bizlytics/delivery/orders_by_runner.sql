-- Delivered trip rows per runner.
SELECT r.runner_id, COUNT(*) AS orders_delivered
FROM runner_orders r
WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'
GROUP BY r.runner_id
