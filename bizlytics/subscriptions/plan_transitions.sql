-- Moves between consecutive valid events with their count and lower median of days.
WITH v AS (
  SELECT DISTINCT s.customer_id, s.plan_id, s.start_date FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id WHERE s.start_date IS NOT NULL
), m AS (
  SELECT plan_id AS f, LEAD(plan_id) OVER w AS t, LEAD(start_date) OVER w - start_date AS d
  FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id)
), r AS (
  SELECT f, t, d, ROW_NUMBER() OVER (PARTITION BY f, t ORDER BY d) AS rn, COUNT(*) OVER (PARTITION BY f, t) AS n
  FROM m WHERE t IS NOT NULL
)
SELECT f AS from_plan_id, t AS to_plan_id, n AS moves, CAST(d AS BIGINT) AS median_days
FROM r WHERE rn = (n + 1) // 2
