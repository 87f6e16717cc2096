-- Each member's purchases in the 30 days before joining and in the 30 days from then on.
WITH j AS (
  SELECT customer_id, MIN(join_date) AS d FROM members GROUP BY customer_id HAVING MIN(join_date) IS NOT NULL
), s AS (
  SELECT j.customer_id, j.d, m.product_id, m.price, s.order_date < j.d AS early
  FROM j LEFT JOIN (dish_sales s JOIN menu m ON s.product_id = m.product_id)
    ON s.customer_id = j.customer_id AND s.order_date BETWEEN j.d - 30 AND j.d + 29
), g AS (
  SELECT customer_id, d, COUNT(product_id) FILTER (early) AS ub, COALESCE(SUM(price) FILTER (early), 0) AS sb,
         COUNT(product_id) FILTER (NOT early) AS ua, COALESCE(SUM(price) FILTER (NOT early), 0) AS sa
  FROM s GROUP BY customer_id, d
)
SELECT customer_id, d AS join_date, ub AS units_before, CAST(sb AS BIGINT) AS spend_before, ua AS units_after,
       CAST(sa AS BIGINT) AS spend_after, CAST(sa - sb AS BIGINT) AS spend_change
FROM g
