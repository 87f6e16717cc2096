-- The order with the most pizzas, ties to the smallest order id.
SELECT order_id, COUNT(pizza_id) AS pizzas_ordered
FROM customer_orders
GROUP BY order_id
ORDER BY pizzas_ordered DESC, order_id
LIMIT 1
