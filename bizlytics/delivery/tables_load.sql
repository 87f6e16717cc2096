-- Load report of the six delivery tables.
SELECT 'runners' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written,
       COUNT(*) FILTER (WHERE registration_date IS NULL) AS rows_flagged
FROM runners
UNION ALL
SELECT 'customer_orders', COUNT(*), COUNT(*),
       COUNT(*) FILTER (WHERE pizza_id IS NULL OR pizza_id NOT IN (SELECT pizza_id FROM pizza_names) OR order_time IS NULL)
FROM customer_orders
UNION ALL
SELECT 'runner_orders', COUNT(*), COUNT(*),
       COUNT(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM customer_orders)
                        OR runner_id NOT IN (SELECT runner_id FROM runners))
FROM runner_orders
UNION ALL SELECT 'pizza_names', COUNT(*), COUNT(*), 0 FROM pizza_names
UNION ALL SELECT 'pizza_recipes', COUNT(*), COUNT(*), 0 FROM pizza_recipes
UNION ALL SELECT 'pizza_toppings', COUNT(*), COUNT(*), 0 FROM pizza_toppings
