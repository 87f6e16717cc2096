-- Every matched unit bought on the customer's earliest order date.
WITH m AS (
  SELECT s.customer_id, s.order_date, m.product_name
  FROM dish_sales s JOIN menu m ON s.product_id = m.product_id
), f AS (
  SELECT customer_id, MIN(order_date) AS first_date FROM m GROUP BY customer_id
)
SELECT m.customer_id, m.product_name
FROM m JOIN f ON m.customer_id = f.customer_id AND m.order_date IS NOT DISTINCT FROM f.first_date
