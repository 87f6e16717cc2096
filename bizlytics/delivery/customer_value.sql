-- Per customer: delivered orders and pizzas, revenue with extras, average basket and mean days between orders.
WITH o AS (
  SELECT order_id, customer_id,
         COUNT(pizza_id) AS pizzas,
         SUM(CASE WHEN pizza_id IS NULL THEN 0 WHEN pizza_id = 1 THEN 12 ELSE 10 END
             + CASE WHEN (extras IS NOT NULL AND extras NOT IN ('', 'null'))
                    THEN len(list_filter(list_transform(string_split(extras, ','), lambda p: trim(p)),
                                         lambda p: regexp_full_match(p, '[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL))
                    ELSE 0 END) AS revenue,
         CAST(MIN(order_time) AS DATE) AS day
  FROM customer_orders
  GROUP BY order_id, customer_id
), d AS (
  SELECT * FROM o
  WHERE order_id IN (SELECT order_id FROM runner_orders WHERE pickup_time IS NOT NULL AND pickup_time <> 'null')
), c AS (
  SELECT customer_id, COUNT(*) AS n, CAST(SUM(pizzas) AS BIGINT) AS delivered_pizzas, CAST(SUM(revenue) AS BIGINT) AS revenue,
         MIN(day) AS first_order_date, MAX(day) AS last_order_date, COUNT(day) AS dated
  FROM d GROUP BY customer_id
)
SELECT customer_id, n AS delivered_orders, delivered_pizzas, revenue,
       CAST(CASE WHEN revenue IS NULL THEN NULL
                 WHEN revenue >= 0 THEN (200 * revenue + n) // (2 * n)
                 ELSE -((200 * abs(revenue) + n) // (2 * n)) END / 100.0 AS DECIMAL(20,2)) AS avg_basket,
       first_order_date, last_order_date,
       CAST(CASE WHEN dated < 2 THEN NULL
                 ELSE (200 * (last_order_date - first_order_date) + (dated - 1)) // (2 * (dated - 1)) END / 100.0
            AS DECIMAL(20,2)) AS avg_days_between_orders
FROM c
