-- Customers with at least 1% of all sale rows, with exact row counts.
SELECT customer_id, COUNT(*) AS rows
FROM dish_sales
GROUP BY customer_id
HAVING COUNT(*) * 100 >= (SELECT COUNT(*) FROM dish_sales)
