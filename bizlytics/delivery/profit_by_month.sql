-- Monthly takings of delivered orders, less ingredients and courier pay, each worked out order by order.
WITH k AS (
  SELECT order_id,
         SUM(COALESCE(CASE WHEN regexp_full_match(trim(distance), '([0-9]+(\.[0-9]+)?) *([kK][mM])?')
                           THEN CAST(CAST(regexp_extract(trim(distance), '^([0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(12,2)) AS DECIMAL(10,2)) END, 0)) * 0.30 AS pay
  FROM (SELECT DISTINCT * FROM runner_orders) WHERE pickup_time IS NOT NULL AND pickup_time <> 'null' GROUP BY order_id
), o AS (
  SELECT k.order_id, k.pay, CAST(date_trunc('month', MIN(l.order_time)) AS DATE) AS month
  FROM k LEFT JOIN customer_orders l ON l.order_id = k.order_id GROUP BY k.order_id, k.pay
), g AS (
  SELECT order_id, pizza_id, COUNT(*) AS nl FROM customer_orders GROUP BY order_id, pizza_id
), x AS (
  SELECT order_id, pizza_id, CAST(piece AS BIGINT) AS id
  FROM (SELECT order_id, pizza_id, unnest(list_filter(list_transform(string_split(extras, ','), lambda p: trim(p)), lambda p: regexp_full_match(p, '[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL)) AS piece FROM customer_orders WHERE (extras IS NOT NULL AND extras NOT IN ('', 'null')))
), ex AS (
  SELECT DISTINCT order_id, pizza_id, CAST(piece AS BIGINT) AS id
  FROM (SELECT order_id, pizza_id, unnest(list_filter(list_transform(string_split(exclusions, ','), lambda p: trim(p)), lambda p: regexp_full_match(p, '[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL)) AS piece FROM customer_orders WHERE (exclusions IS NOT NULL AND exclusions NOT IN ('', 'null')))
), r AS (
  SELECT pizza_id, TRY_CAST(trim(piece) AS BIGINT) AS id
  FROM (SELECT pizza_id, unnest(string_split(toppings, ',')) AS piece FROM pizza_recipes)
), bag AS (
  SELECT g.order_id, r.id, g.nl AS n
  FROM g JOIN r ON g.pizza_id = r.pizza_id
  WHERE r.id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ex WHERE ex.order_id = g.order_id
                    AND ex.pizza_id IS NOT DISTINCT FROM g.pizza_id AND ex.id = r.id)
  UNION ALL
  SELECT order_id, id, 1 AS n FROM x
), f AS (
  SELECT b.order_id, SUM(b.n * c.unit_cost) AS cost
  FROM bag b JOIN pizza_toppings t ON t.topping_id = b.id JOIN topping_costs c ON c.topping_id = b.id GROUP BY b.order_id
), s AS (
  SELECT l.order_id, SUM(CASE WHEN n.pizza_id IS NULL THEN 0 WHEN l.pizza_id = 1 THEN 12 ELSE 10 END) AS base
  FROM customer_orders l LEFT JOIN pizza_names n ON n.pizza_id = l.pizza_id GROUP BY l.order_id
), e AS (
  SELECT order_id, COUNT(*) AS extras FROM x GROUP BY order_id
), m AS (
  SELECT o.month, COUNT(*) AS orders, SUM(COALESCE(s.base, 0) + COALESCE(e.extras, 0)) AS revenue, SUM(COALESCE(f.cost, 0)) AS cost, SUM(o.pay) AS pay
  FROM o LEFT JOIN s ON s.order_id = o.order_id LEFT JOIN e ON e.order_id = o.order_id LEFT JOIN f ON f.order_id = o.order_id
  GROUP BY o.month
)
SELECT month AS order_month, orders, CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(cost AS DECIMAL(20,2)) AS food_cost,
       CAST(pay AS DECIMAL(20,4)) AS courier_pay, CAST(revenue - cost - pay AS DECIMAL(20,4)) AS profit
FROM m
