-- Trial events whose next event is churn, and their share of all customers rounded down.
WITH e AS (
  SELECT p.plan_name,
         LEAD(p.plan_name) OVER (PARTITION BY s.customer_id ORDER BY s.start_date NULLS FIRST, s.plan_id) AS nxt
  FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
), c AS (
  SELECT COUNT(*) FILTER (WHERE plan_name = 'trial' AND nxt = 'churn') AS n FROM e
), t AS (
  SELECT COUNT(DISTINCT customer_id) AS n FROM subscriptions
)
SELECT c.n AS cust_count, CAST((100 * c.n) // t.n AS BIGINT) AS cust_percent FROM c, t
