-- Events up to 2020-12-31 per plan, percent of all events to that date, 2 places half up.
WITH u AS (
  SELECT p.plan_name FROM subscriptions s LEFT JOIN plans p ON s.plan_id = p.plan_id
  WHERE s.start_date <= DATE '2020-12-31'
), t AS (
  SELECT COUNT(*) AS n FROM u
)
SELECT u.plan_name, COUNT(*) AS cust_count,
       CAST(((20000 * COUNT(*) + t.n) // (2 * t.n)) / 100.0 AS DECIMAL(10,2)) AS cust_percent
FROM u, t
WHERE u.plan_name IS NOT NULL
GROUP BY u.plan_name, t.n
