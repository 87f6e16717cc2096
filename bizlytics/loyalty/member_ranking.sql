-- The member ledger with a date rank of the Y rows within each customer.
WITH l AS (
  SELECT s.customer_id, s.order_date, m.product_name, m.price,
         CASE WHEN j.join_date <= s.order_date THEN 'Y' ELSE 'N' END AS member
  FROM dish_sales s
  JOIN menu m ON s.product_id = m.product_id
  LEFT JOIN members j ON s.customer_id = j.customer_id
)
SELECT customer_id, order_date, product_name, price, member,
       CAST(CASE WHEN member = 'Y'
                 THEN RANK() OVER (PARTITION BY customer_id, member ORDER BY order_date) END AS INTEGER) AS ranking
FROM l
