-- Mean days from trial to annual plan over pairs with both dates, truncated.
WITH t AS (SELECT customer_id, start_date FROM subscriptions WHERE plan_id = 0),
a AS (SELECT customer_id, start_date FROM subscriptions WHERE plan_id = 3),
k AS (SELECT a.start_date - t.start_date AS d FROM t JOIN a ON t.customer_id = a.customer_id),
s AS (SELECT SUM(d) AS total, COUNT(*) AS n FROM k WHERE d IS NOT NULL)
SELECT CAST(CASE WHEN n = 0 THEN NULL WHEN total >= 0 THEN total // n ELSE -((-total) // n) END AS BIGINT)
       AS avg_days_for_annual_plans
FROM s
