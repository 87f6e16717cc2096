-- Per order date: orders, pizzas, delivered orders and their revenue.
WITH l AS (
  SELECT order_id, CAST(order_time AS DATE) AS d, pizza_id FROM customer_orders WHERE order_time IS NOT NULL
), dv AS (
  SELECT DISTINCT r.order_id FROM runner_orders r WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'
)
SELECT l.d AS order_date,
       COUNT(DISTINCT l.order_id) AS orders,
       COUNT(l.pizza_id) AS pizzas,
       COUNT(DISTINCT CASE WHEN dv.order_id IS NOT NULL THEN l.order_id END) AS delivered_orders,
       CAST(COALESCE(SUM(CASE WHEN dv.order_id IS NOT NULL AND l.pizza_id IS NOT NULL
                              THEN CASE WHEN l.pizza_id = 1 THEN 12 ELSE 10 END END), 0) AS BIGINT) AS delivered_revenue
FROM l LEFT JOIN dv ON l.order_id = dv.order_id
GROUP BY l.d
