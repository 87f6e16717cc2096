-- Revenue recognised per plan and month from the plan each customer holds on each day.
WITH v AS (
  SELECT DISTINCT s.customer_id, s.plan_id, s.start_date
  FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
  WHERE s.start_date IS NOT NULL
), h AS (
  SELECT CAST(date_trunc('month', MAX(start_date)) AS DATE) AS last_month,
         CAST(last_day(MAX(start_date)) + INTERVAL 1 DAY AS DATE) AS horizon,
         CAST(date_trunc('month', MIN(start_date)) AS DATE) AS first_month
  FROM v
), st AS (
  SELECT plan_id, start_date AS s,
         COALESCE(LEAD(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id), (SELECT horizon FROM h)) AS e
  FROM v
), m AS (
  SELECT CAST(ms AS DATE) AS ms
  FROM (SELECT unnest(generate_series((SELECT first_month FROM h), (SELECT last_month FROM h), INTERVAL 1 MONTH)) AS ms)
), o AS (
  SELECT st.plan_id, m.ms,
         least(st.e, CAST(m.ms + INTERVAL 1 MONTH AS DATE)) - greatest(st.s, m.ms) AS days
  FROM st JOIN m ON st.s < CAST(m.ms + INTERVAL 1 MONTH AS DATE) AND st.e > m.ms
), g AS (
  SELECT plan_id, ms, SUM(days) AS d FROM o GROUP BY plan_id, ms HAVING SUM(days) > 0
)
SELECT g.ms AS month_start, g.plan_id, p.plan_name, CAST(g.d AS BIGINT) AS customer_days,
       CAST((2 * CAST(p.price * 100 AS BIGINT) * g.d
             + day(last_day(g.ms)) * (CASE WHEN contains(lower(p.plan_name), 'annual') THEN 12 ELSE 1 END))
            // (2 * day(last_day(g.ms)) * (CASE WHEN contains(lower(p.plan_name), 'annual') THEN 12 ELSE 1 END))
            / 100.0 AS DECIMAL(20,2)) AS recognised_revenue
FROM g JOIN plans p ON g.plan_id = p.plan_id
WHERE p.price IS NOT NULL
