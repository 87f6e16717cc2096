-- Toppings listed at least twice over all recipes.
WITH p AS (
  SELECT TRY_CAST(trim(piece) AS BIGINT) AS id
  FROM (SELECT unnest(string_split(toppings, ',')) AS piece FROM pizza_recipes)
), c AS (
  SELECT id FROM p WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) >= 2
)
SELECT t.topping_name FROM c JOIN pizza_toppings t ON t.topping_id = c.id
