-- Lines paired with delivered trip rows, per pizza id.
SELECT c.pizza_id, COUNT(*) AS pizzas_delivered
FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'
GROUP BY c.pizza_id
