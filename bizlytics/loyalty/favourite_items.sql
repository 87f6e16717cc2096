-- Each customer's most bought product names, ties kept.
WITH c AS (
  SELECT s.customer_id, m.product_name, COUNT(*) AS n
  FROM dish_sales s JOIN menu m ON s.product_id = m.product_id
  GROUP BY s.customer_id, m.product_name
)
SELECT customer_id, product_name
FROM c
WHERE n = (SELECT MAX(n) FROM c AS c2 WHERE c2.customer_id = c.customer_id)
