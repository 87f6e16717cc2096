-- Customers per plan held on 2020-12-31 (latest valid event), percent 2 places half up.
WITH v AS (
  SELECT DISTINCT s.customer_id, s.plan_id, s.start_date FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id WHERE s.start_date IS NOT NULL AND s.start_date <= DATE '2020-12-31'
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn FROM v
), c AS (
  SELECT p.plan_name, COUNT(*) AS n FROM r JOIN plans p ON r.plan_id = p.plan_id WHERE rn = 1 GROUP BY p.plan_name
)
SELECT plan_name, n AS cust_count,
       CAST(((20000 * n + SUM(n) OVER ()) // (2 * SUM(n) OVER ())) / 100.0 AS DECIMAL(10,2)) AS cust_percent
FROM c
