-- The most bought product name, ties to the name first in byte order.
SELECT m.product_name, COUNT(*) AS purchase_count
FROM dish_sales s JOIN menu m ON s.product_id = m.product_id
GROUP BY m.product_name
ORDER BY purchase_count DESC, m.product_name ASC
LIMIT 1
