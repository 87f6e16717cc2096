-- Trial x annual pairs per 30-day bucket of days taken, truncated toward zero.
WITH t AS (SELECT customer_id, start_date FROM subscriptions WHERE plan_id = 0),
a AS (SELECT customer_id, start_date FROM subscriptions WHERE plan_id = 3),
p AS (SELECT a.start_date - t.start_date AS d FROM t JOIN a ON t.customer_id = a.customer_id),
b AS (SELECT CASE WHEN d >= 0 THEN d // 30 ELSE -((-d) // 30) END AS b FROM p)
SELECT COALESCE(CAST(b * 30 AS VARCHAR), '') || '-' || COALESCE(CAST(b * 30 + 30 AS VARCHAR), '') || ' days' AS days_period,
       COUNT(*) AS cust_count
FROM b
GROUP BY 1
