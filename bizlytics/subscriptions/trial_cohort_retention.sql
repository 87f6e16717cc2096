-- Share of each monthly trial cohort not churned at each later month end.
WITH v AS (
  SELECT DISTINCT s.customer_id, s.plan_id, s.start_date FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id WHERE s.start_date IS NOT NULL
), cohorts AS (
  SELECT customer_id, CAST(date_trunc('month', MIN(start_date)) AS DATE) AS cohort FROM v WHERE plan_id = 0 GROUP BY customer_id
), hi AS (
  SELECT CAST(date_trunc('month', MAX(start_date)) AS DATE) AS hi FROM v
), sizes AS (
  SELECT cohort, COUNT(*) AS n FROM cohorts GROUP BY cohort
), grid AS (
  SELECT sizes.cohort, sizes.n, CAST(unnest(generate_series(sizes.cohort, hi.hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM sizes, hi
), st AS (
  SELECT g.cohort, g.m, c.customer_id, v.plan_id,
         ROW_NUMBER() OVER (PARTITION BY g.cohort, g.m, c.customer_id ORDER BY v.start_date DESC, v.plan_id DESC) AS rn
  FROM grid g JOIN cohorts c ON c.cohort = g.cohort
  JOIN v ON v.customer_id = c.customer_id AND v.start_date <= last_day(g.m)
), act AS (
  SELECT cohort, m, COUNT(*) AS active FROM st WHERE rn = 1 AND plan_id IN (0, 1, 2, 3) GROUP BY cohort, m
)
SELECT g.cohort AS cohort_month, CAST(datediff('month', g.cohort, g.m) AS INTEGER) AS months_since, g.n AS cohort_size,
       COALESCE(act.active, 0) AS active, CAST(COALESCE(act.active, 0) AS DOUBLE) / g.n AS active_share
FROM grid g LEFT JOIN act ON act.cohort = g.cohort AND act.m = g.m
