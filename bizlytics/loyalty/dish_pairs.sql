-- Pairs of dishes that share a visit, by joining each visit's dishes to each other.
WITH v AS (
  SELECT DISTINCT s.customer_id, s.order_date, m.product_name AS dish
  FROM dish_sales s JOIN menu m ON s.product_id = m.product_id WHERE s.order_date IS NOT NULL
), n AS (
  SELECT dish, COUNT(*) AS n FROM v GROUP BY dish
), t AS (
  SELECT COUNT(*) AS n FROM (SELECT DISTINCT customer_id, order_date FROM v)
), p AS (
  SELECT a.dish AS dish_a, b.dish AS dish_b, COUNT(*) AS visits
  FROM v a JOIN v b ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.dish < b.dish GROUP BY ALL
)
SELECT p.dish_a, p.dish_b, p.visits, CAST(p.visits AS DOUBLE) * t.n / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM p JOIN n x ON x.dish = p.dish_a JOIN n y ON y.dish = p.dish_b, t
