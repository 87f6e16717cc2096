-- Load report of plans and subscriptions.
SELECT 'plans' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written, 0 AS rows_flagged FROM plans
UNION ALL
SELECT 'subscriptions', COUNT(*), COUNT(*),
       COUNT(*) FILTER (WHERE plan_id IS NULL OR plan_id NOT IN (SELECT plan_id FROM plans) OR start_date IS NULL)
FROM subscriptions
