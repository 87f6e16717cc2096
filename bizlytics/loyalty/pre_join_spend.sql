-- Units and spend over pairs of a matched sale and a later member row.
SELECT s.customer_id, COUNT(*) AS total_items, CAST(SUM(m.price) AS BIGINT) AS total_amount
FROM dish_sales s
JOIN menu m ON s.product_id = m.product_id
JOIN members j ON s.customer_id = j.customer_id AND s.order_date < j.join_date
GROUP BY s.customer_id
