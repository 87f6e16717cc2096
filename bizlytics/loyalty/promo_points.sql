-- January points of members: double in the first week from the join day, else double only for sushi.
SELECT s.customer_id,
       CAST(SUM(CASE
         WHEN j.join_date IS NOT NULL AND s.order_date BETWEEN j.join_date AND j.join_date + 6 THEN m.price * 20
         WHEN m.product_name = 'sushi' THEN m.price * 20
         ELSE m.price * 10 END) AS BIGINT) AS points
FROM dish_sales s
JOIN menu m ON s.product_id = m.product_id
JOIN members j ON s.customer_id = j.customer_id
WHERE month(s.order_date) = 1
GROUP BY s.customer_id
