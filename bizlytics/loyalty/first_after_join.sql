-- Earliest matched purchase strictly after a join date; date ties to the smallest product id.
WITH p AS (
  SELECT s.customer_id, s.order_date, s.product_id, m.product_name
  FROM dish_sales s
  JOIN menu m ON s.product_id = m.product_id
  JOIN members j ON s.customer_id = j.customer_id AND j.join_date < s.order_date
), r AS (
  SELECT customer_id, product_name,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date, product_id) AS rn
  FROM p
)
SELECT customer_id, product_name FROM r WHERE rn = 1
