-- Food cost of delivered pizzas per order date, once per delivered trip row.
WITH k AS (
  SELECT order_id, COUNT(*) AS k FROM runner_orders WHERE pickup_time IS NOT NULL AND pickup_time <> 'null' GROUP BY order_id
), o AS (
  SELECT l.order_id, CAST(MIN(l.order_time) AS DATE) AS day, COUNT(l.pizza_id) * MAX(k.k) AS pizzas, MAX(k.k) AS k
  FROM customer_orders l JOIN k ON l.order_id = k.order_id GROUP BY l.order_id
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
  SELECT o.day, SUM(b.n * o.k * c.unit_cost) AS cost, SUM(CASE WHEN c.unit_cost IS NULL THEN b.n * o.k ELSE 0 END) AS unpriced
  FROM bag b JOIN o ON b.order_id = o.order_id JOIN pizza_toppings t ON t.topping_id = b.id
  LEFT JOIN topping_costs c ON c.topping_id = b.id GROUP BY o.day
), d AS (
  SELECT day, SUM(pizzas) AS pizzas FROM o GROUP BY day
)
SELECT d.day AS order_date, CAST(d.pizzas AS BIGINT) AS pizzas, CAST(COALESCE(f.cost, 0) AS DECIMAL(20,2)) AS food_cost,
       CAST(COALESCE(f.unpriced, 0) AS BIGINT) AS unpriced,
       CASE WHEN d.pizzas > 0 THEN CAST(COALESCE(f.cost, 0) AS DOUBLE) / d.pizzas END AS cost_per_pizza
FROM d LEFT JOIN f ON d.day IS NOT DISTINCT FROM f.day
