-- Mean days from trial to annual plan over trial x annual pairs, non-converters as 0, truncated.
WITH t AS (SELECT customer_id, start_date FROM subscriptions WHERE plan_id = 0),
a AS (SELECT customer_id, start_date FROM subscriptions WHERE plan_id = 3),
k AS (SELECT COALESCE(a.start_date - t.start_date, 0) AS d FROM t LEFT JOIN a ON t.customer_id = a.customer_id),
s AS (SELECT SUM(d) AS total, COUNT(*) AS n FROM k)
SELECT CAST(CASE WHEN n = 0 THEN NULL WHEN total >= 0 THEN total // n ELSE -((-total) // n) END AS BIGINT)
       AS avg_days_for_annual_plans
FROM s
