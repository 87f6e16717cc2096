-- Ingredient entries of delivered orders, once per delivered trip row.
WITH k AS (
  SELECT r.order_id, COUNT(*) AS k FROM runner_orders r WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null' GROUP BY r.order_id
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
)
SELECT t.topping_name, CAST(SUM(b.n * k.k) AS BIGINT) AS n
FROM bag b JOIN k ON b.order_id = k.order_id JOIN pizza_toppings t ON t.topping_id = b.id
GROUP BY t.topping_name
