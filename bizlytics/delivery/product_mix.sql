-- Lines of the vegetarian (2) and meat (1) pizza per customer, known pizzas only.
SELECT c.customer_id,
       COUNT(*) FILTER (WHERE c.pizza_id = 2) AS vegetarian,
       COUNT(*) FILTER (WHERE c.pizza_id = 1) AS meatlovers
FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
GROUP BY c.customer_id
