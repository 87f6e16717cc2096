-- Ten points per unit of price, twenty for the dish named exactly 'sushi'.
SELECT s.customer_id,
       CAST(SUM(CASE WHEN m.product_name = 'sushi' THEN m.price * 20 ELSE m.price * 10 END) AS BIGINT) AS points
FROM dish_sales s JOIN menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
