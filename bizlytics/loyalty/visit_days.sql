-- Distinct non-null order dates per customer, unmatched sales included.
SELECT customer_id, COUNT(DISTINCT order_date) AS days_visited
FROM dish_sales
GROUP BY customer_id
