-- Per (order, pizza name): the ingredient list after pooled exclusions and extras.
WITH l AS (
  SELECT c.order_id, c.pizza_id, n.pizza_name, c.exclusions, c.extras
  FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
), x AS (
  SELECT order_id, pizza_id, CAST(piece AS BIGINT) AS id
  FROM (SELECT order_id, pizza_id, unnest(list_filter(list_transform(string_split(extras, ','), lambda p: trim(p)), lambda p: regexp_full_match(p, '[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL)) AS piece FROM l WHERE (extras IS NOT NULL AND extras NOT IN ('', 'null')))
), e AS (
  SELECT order_id, pizza_id, CAST(piece AS BIGINT) AS id
  FROM (SELECT order_id, pizza_id, unnest(list_filter(list_transform(string_split(exclusions, ','), lambda p: trim(p)), lambda p: regexp_full_match(p, '[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL)) AS piece FROM l WHERE (exclusions IS NOT NULL AND exclusions NOT IN ('', 'null')))
), g AS (
  SELECT order_id, pizza_id, pizza_name, COUNT(*) AS nl FROM l GROUP BY order_id, pizza_id, pizza_name
), ex AS (
  SELECT DISTINCT order_id, pizza_id, id FROM e
), r AS (
  SELECT pizza_id, TRY_CAST(trim(piece) AS BIGINT) AS id
  FROM (SELECT pizza_id, unnest(string_split(toppings, ',')) AS piece FROM pizza_recipes)
), bag AS (
  SELECT g.order_id, g.pizza_name, r.id, g.nl AS n
  FROM g JOIN r ON g.pizza_id = r.pizza_id
  WHERE r.id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ex WHERE ex.order_id = g.order_id AND ex.pizza_id = g.pizza_id AND ex.id = r.id)
  UNION ALL
  SELECT g.order_id, g.pizza_name, x.id, 1 AS n
  FROM x JOIN g ON x.order_id = g.order_id AND x.pizza_id = g.pizza_id
), named AS (
  SELECT b.order_id, b.pizza_name, t.topping_name, SUM(b.n) AS n
  FROM bag b JOIN pizza_toppings t ON t.topping_id = b.id
  GROUP BY b.order_id, b.pizza_name, t.topping_name
), lists AS (
  SELECT order_id, pizza_name,
         string_agg(CASE WHEN n > 1 THEN CAST(n AS VARCHAR) || 'X ' || topping_name ELSE topping_name END, ', '
                    ORDER BY lower(topping_name), topping_name) AS s
  FROM named GROUP BY order_id, pizza_name
)
SELECT p.order_id, p.pizza_name || ': ' || COALESCE(lists.s, '') AS ingredient_list
FROM (SELECT DISTINCT order_id, pizza_name FROM g) p
LEFT JOIN lists ON p.order_id = lists.order_id AND p.pizza_name = lists.pizza_name
