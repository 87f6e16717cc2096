-- Plan mix of events ranked second by date within their customer.
WITH r AS (
  SELECT p.plan_name, RANK() OVER (PARTITION BY s.customer_id ORDER BY s.start_date NULLS FIRST) AS rk
  FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
), c AS (
  SELECT plan_name, COUNT(*) AS n FROM r WHERE rk = 2 GROUP BY plan_name
)
SELECT plan_name, n AS cust_count_after_trial,
       CAST(n AS DOUBLE) * 100.0 / CAST(SUM(n) OVER () AS DOUBLE) AS cust_percent_after_trial
FROM c
