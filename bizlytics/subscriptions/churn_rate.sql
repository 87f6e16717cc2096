-- Customers who ever churned and their percent of all customers, 1 place half up.
WITH c AS (
  SELECT COUNT(DISTINCT s.customer_id) AS n FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id WHERE p.plan_name = 'churn'
), t AS (
  SELECT COUNT(DISTINCT customer_id) AS n FROM subscriptions
)
SELECT c.n AS cust_count, CAST(((2000 * c.n + t.n) // (2 * t.n)) / 10.0 AS DOUBLE) AS cust_percent
FROM c, t
