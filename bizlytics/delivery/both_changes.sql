-- Delivered pizzas with both an exclusion and an extra.
SELECT COUNT(*) AS pizza_count
FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null' AND c.pizza_id IS NOT NULL AND (c.exclusions IS NOT NULL AND c.exclusions NOT IN ('', 'null')) AND (c.extras IS NOT NULL AND c.extras NOT IN ('', 'null'))
