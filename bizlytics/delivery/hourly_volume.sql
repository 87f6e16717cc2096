-- Pizzas per hour of day.
SELECT CAST(hour(order_time) AS INTEGER) AS day_hour, COUNT(pizza_id) AS pizza_count
FROM customer_orders
GROUP BY 1
