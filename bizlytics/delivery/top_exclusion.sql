-- The most excluded known topping, if excluded at least twice.
WITH p AS (
  SELECT CAST(piece AS BIGINT) AS id
  FROM (SELECT unnest(list_filter(list_transform(string_split(exclusions, ','), lambda p: trim(p)), lambda p: regexp_full_match(p, '[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL)) AS piece FROM customer_orders WHERE (exclusions IS NOT NULL AND exclusions NOT IN ('', 'null')))
)
SELECT t.topping_name
FROM p JOIN pizza_toppings t ON t.topping_id = p.id
GROUP BY p.id, t.topping_name
HAVING COUNT(*) >= 2
ORDER BY COUNT(*) DESC, p.id
LIMIT 1
