-- Usable order lines with modifier lists as topping id arrays.
WITH k AS (SELECT list(topping_id) AS ids FROM pizza_toppings)
SELECT c.order_id, c.customer_id, c.pizza_id, CASE WHEN (c.exclusions IS NOT NULL AND c.exclusions NOT IN ('', 'null')) THEN list_transform(string_split(c.exclusions, ','), lambda p: TRY_CAST(trim(p) AS BIGINT)) ELSE []::BIGINT[] END AS exclusions, CASE WHEN (c.extras IS NOT NULL AND c.extras NOT IN ('', 'null')) THEN list_transform(string_split(c.extras, ','), lambda p: TRY_CAST(trim(p) AS BIGINT)) ELSE []::BIGINT[] END AS extras, c.order_time
FROM customer_orders c, k
WHERE c.pizza_id IN (SELECT pizza_id FROM pizza_names)
  AND c.order_time IS NOT NULL
  AND (NOT (c.exclusions IS NOT NULL AND c.exclusions NOT IN ('', 'null')) OR list_bool_and(list_transform(string_split(c.exclusions, ','), lambda p: regexp_full_match(trim(p), '[0-9]+') AND COALESCE(list_contains(k.ids, TRY_CAST(trim(p) AS BIGINT)), false))))
  AND (NOT (c.extras IS NOT NULL AND c.extras NOT IN ('', 'null')) OR list_bool_and(list_transform(string_split(c.extras, ','), lambda p: regexp_full_match(trim(p), '[0-9]+') AND COALESCE(list_contains(k.ids, TRY_CAST(trim(p) AS BIGINT)), false))))
