-- The plan periods of every subscriber.
WITH e AS (
  SELECT s.customer_id, s.start_date AS s, MAX(s.plan_id) AS plan_id
  FROM subscriptions s JOIN plans p ON p.plan_id = s.plan_id WHERE s.start_date IS NOT NULL GROUP BY ALL
), c AS (
  SELECT * FROM (SELECT *, LAG(plan_id) OVER (PARTITION BY customer_id ORDER BY s) AS b FROM e) WHERE b IS DISTINCT FROM plan_id
)
SELECT customer_id, plan_id, s AS valid_from, LEAD(s) OVER (PARTITION BY customer_id ORDER BY s) AS valid_to FROM c
