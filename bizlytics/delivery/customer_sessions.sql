-- Sessions of each customer's order times split by gaps of more than 30 minutes.
WITH t AS (
  SELECT DISTINCT customer_id, order_time FROM customer_orders WHERE order_time IS NOT NULL
), g AS (
  SELECT customer_id, order_time,
         CASE WHEN LAG(order_time) OVER w IS NULL
                OR epoch_us(order_time) - epoch_us(LAG(order_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
  FROM t WINDOW w AS (PARTITION BY customer_id ORDER BY order_time)
), k AS (
  SELECT customer_id, order_time,
         SUM(s) OVER (PARTITION BY customer_id ORDER BY order_time ROWS UNBOUNDED PRECEDING) AS sid
  FROM g
), b AS (
  SELECT customer_id, sid, MIN(order_time) AS session_start FROM k GROUP BY customer_id, sid
), m AS (
  SELECT k.customer_id, k.order_time, b.session_start FROM k JOIN b ON k.customer_id = b.customer_id AND k.sid = b.sid
)
SELECT m.customer_id, m.session_start, MAX(c.order_time) AS session_end,
       COUNT(DISTINCT c.order_id) AS orders, COUNT(c.pizza_id) AS pizzas
FROM customer_orders c JOIN m ON c.customer_id = m.customer_id AND c.order_time = m.order_time
GROUP BY m.customer_id, m.session_start
