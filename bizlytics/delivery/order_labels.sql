-- 'Name - Extra a, b - Exclude c' per ordered pizza, modifiers pooled per (order, pizza).
WITH l AS (
  SELECT c.order_id, c.pizza_id, n.pizza_name, c.exclusions, c.extras
  FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
), x AS (
  SELECT order_id, pizza_id, CAST(piece AS BIGINT) AS id
  FROM (SELECT order_id, pizza_id, unnest(list_filter(list_transform(string_split(extras, ','), lambda p: trim(p)), lambda p: regexp_full_match(p, '[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL)) AS piece FROM l WHERE (extras IS NOT NULL AND extras NOT IN ('', 'null')))
), e AS (
  SELECT order_id, pizza_id, CAST(piece AS BIGINT) AS id
  FROM (SELECT order_id, pizza_id, unnest(list_filter(list_transform(string_split(exclusions, ','), lambda p: trim(p)), lambda p: regexp_full_match(p, '[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL)) AS piece FROM l WHERE (exclusions IS NOT NULL AND exclusions NOT IN ('', 'null')))
), xn AS (
  SELECT x.order_id, x.pizza_id,
         string_agg(t.topping_name, ', ' ORDER BY lower(t.topping_name), t.topping_name) AS s
  FROM x JOIN pizza_toppings t ON t.topping_id = x.id
  GROUP BY x.order_id, x.pizza_id
), en0 AS (
  SELECT DISTINCT e.order_id, e.pizza_id, t.topping_name FROM e JOIN pizza_toppings t ON t.topping_id = e.id
), en AS (
  SELECT order_id, pizza_id, string_agg(topping_name, ', ' ORDER BY lower(topping_name), topping_name) AS s
  FROM en0 GROUP BY order_id, pizza_id
)
SELECT DISTINCT l.order_id,
       l.pizza_name
       || CASE WHEN xn.s IS NOT NULL THEN ' - Extra ' || xn.s ELSE '' END
       || CASE WHEN en.s IS NOT NULL THEN ' - Exclude ' || en.s ELSE '' END AS order_item
FROM l
LEFT JOIN xn ON l.order_id = xn.order_id AND l.pizza_id = xn.pizza_id
LEFT JOIN en ON l.order_id = en.order_id AND l.pizza_id = en.pizza_id
