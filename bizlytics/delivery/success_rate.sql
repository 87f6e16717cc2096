-- Delivered share of each runner's trip rows as a whole percent.
SELECT r.runner_id,
       CAST((200 * COUNT(*) FILTER (WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null') + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(10,2))
         AS successful_delivery_percentage
FROM runner_orders r
GROUP BY r.runner_id
