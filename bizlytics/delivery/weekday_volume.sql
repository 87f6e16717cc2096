-- Pizzas per weekday, Sunday 0.
SELECT CAST(dayofweek(order_time) AS INTEGER) AS day_of_week, COUNT(pizza_id) AS pizza_count
FROM customer_orders
GROUP BY 1
