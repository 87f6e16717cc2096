-- One profile row per customer: units, spend, visit days, points, membership.
WITH s AS (
  SELECT s.customer_id, s.order_date, m.product_id AS matched_id, m.product_name, m.price
  FROM dish_sales s LEFT JOIN menu m ON s.product_id = m.product_id
), j AS (
  SELECT customer_id, MIN(join_date) AS first_join_date FROM members GROUP BY customer_id
)
SELECT s.customer_id,
       COUNT(s.matched_id) AS units,
       CAST(SUM(s.price) AS BIGINT) AS spend,
       COUNT(DISTINCT s.order_date) AS visit_days,
       CAST(SUM(CASE WHEN s.product_name = 'sushi' THEN s.price * 20 ELSE s.price * 10 END) AS BIGINT) AS points,
       j.customer_id IS NOT NULL AS is_member,
       j.first_join_date
FROM s LEFT JOIN j ON s.customer_id = j.customer_id
GROUP BY s.customer_id, j.customer_id, j.first_join_date
