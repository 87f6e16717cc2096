-- Pizzas ordered, delivered or not.
SELECT COUNT(pizza_id) AS total_pizzas_ordered FROM customer_orders
