-- Final state of the streamed current plans: latest valid event per customer and its valid event count.
WITH v AS (
  SELECT s.customer_id, s.plan_id, s.start_date
  FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
  WHERE s.start_date IS NOT NULL
), r AS (
  SELECT customer_id, plan_id, start_date,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn,
         COUNT(*) OVER (PARTITION BY customer_id) AS events
  FROM v
)
SELECT r.customer_id, r.plan_id, p.plan_name, r.start_date, r.events
FROM r JOIN plans p ON r.plan_id = p.plan_id
WHERE r.rn = 1
