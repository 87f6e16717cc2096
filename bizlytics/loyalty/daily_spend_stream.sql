-- Final state of the streamed daily totals: units and spend per (order date, customer) over matched sales.
SELECT s.order_date, s.customer_id, COUNT(*) AS units, CAST(SUM(m.price) AS BIGINT) AS spend
FROM dish_sales s JOIN menu m ON s.product_id = m.product_id
WHERE s.order_date IS NOT NULL
GROUP BY s.order_date, s.customer_id
