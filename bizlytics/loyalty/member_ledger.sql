-- Every matched sale per member row of its customer, flagged Y from the join date on.
SELECT s.customer_id, s.order_date, m.product_name, m.price,
       CASE WHEN j.join_date <= s.order_date THEN 'Y' ELSE 'N' END AS member
FROM dish_sales s
JOIN menu m ON s.product_id = m.product_id
LEFT JOIN members j ON s.customer_id = j.customer_id
