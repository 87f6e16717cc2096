-- Total price of each customer's sales that match a menu row.
SELECT s.customer_id, CAST(SUM(m.price) AS BIGINT) AS total_amount_spent
FROM dish_sales s JOIN menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
