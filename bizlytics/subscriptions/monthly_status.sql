-- Month-end counts of customers by the plan they hold, from the first to the last event month.
WITH v AS (
  SELECT DISTINCT s.customer_id, s.plan_id, s.start_date FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id WHERE s.start_date IS NOT NULL
), cal AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end
  FROM (SELECT unnest(generate_series(CAST(date_trunc('month', MIN(start_date)) AS DATE),
                                      CAST(date_trunc('month', MAX(start_date)) AS DATE), INTERVAL 1 MONTH)) AS m FROM v)
), st AS (
  SELECT c.month_end, v.customer_id, v.plan_id,
         ROW_NUMBER() OVER (PARTITION BY c.month_end, v.customer_id ORDER BY v.start_date DESC, v.plan_id DESC) AS rn
  FROM cal c JOIN v ON v.start_date <= c.month_end
)
SELECT c.month_end,
       COUNT(st.customer_id) FILTER (WHERE st.plan_id = 0) AS trial_customers,
       COUNT(st.customer_id) FILTER (WHERE st.plan_id IN (1, 2, 3)) AS paying_customers,
       COUNT(st.customer_id) FILTER (WHERE st.plan_id = 4) AS churned_customers
FROM cal c LEFT JOIN st ON st.month_end = c.month_end AND st.rn = 1
GROUP BY c.month_end
