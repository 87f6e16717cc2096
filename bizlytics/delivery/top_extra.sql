-- The most added extra (ties to the smallest id), named after the pick.
WITH p AS (
  SELECT CAST(piece AS BIGINT) AS id
  FROM (SELECT unnest(list_filter(list_transform(string_split(extras, ','), lambda p: trim(p)), lambda p: regexp_full_match(p, '[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL)) AS piece FROM customer_orders WHERE (extras IS NOT NULL AND extras NOT IN ('', 'null')))
), c AS (
  SELECT id, COUNT(*) AS n FROM p GROUP BY id ORDER BY n DESC, id LIMIT 1
)
SELECT t.topping_name AS most_added_extra FROM c JOIN pizza_toppings t ON t.topping_id = c.id
