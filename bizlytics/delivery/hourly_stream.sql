-- Final state of the streamed hourly counts: lines, pizzas and distinct orders per hour of order time.
SELECT date_trunc('hour', order_time) AS window_start, COUNT(*) AS lines, COUNT(pizza_id) AS pizzas,
       COUNT(DISTINCT order_id) AS orders
FROM customer_orders
WHERE order_time IS NOT NULL
GROUP BY 1
