-- Month-end recurring revenue and its new, expansion, contraction and churn movements.
WITH v AS (
  SELECT DISTINCT s.customer_id, s.plan_id, s.start_date
  FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
  WHERE s.start_date IS NOT NULL
), cal AS (
  SELECT CAST(ms AS DATE) AS ms
  FROM (SELECT unnest(generate_series(
          (SELECT CAST(date_trunc('month', MIN(start_date)) AS DATE) FROM v),
          (SELECT CAST(date_trunc('month', MAX(start_date)) AS DATE) FROM v), INTERVAL 1 MONTH)) AS ms)
), held AS (
  SELECT customer_id, ms, plan_id FROM (
    SELECT c.ms, v.customer_id, v.plan_id,
           row_number() OVER (PARTITION BY v.customer_id, c.ms ORDER BY v.start_date DESC, v.plan_id DESC) AS rn
    FROM cal c JOIN v ON v.start_date <= last_day(c.ms)
  ) WHERE rn = 1
), amounts AS (
  SELECT h.customer_id, h.ms,
         COALESCE(CAST(CAST(p.price * 100 AS BIGINT) * 12
                       / CASE WHEN contains(lower(p.plan_name), 'annual') THEN 12 ELSE 1 END AS BIGINT), 0) AS now
  FROM held h JOIN plans p ON h.plan_id = p.plan_id
), steps AS (
  SELECT ms, now, COALESCE(LAG(now) OVER (PARTITION BY customer_id ORDER BY ms), 0) AS was FROM amounts
), m AS (
  SELECT ms,
         SUM(now) AS mrr,
         COALESCE(SUM(CASE WHEN was = 0 AND now > 0 THEN now END), 0) AS new_mrr,
         COALESCE(SUM(CASE WHEN was > 0 AND now > was THEN now - was END), 0) AS expansion_mrr,
         COALESCE(SUM(CASE WHEN now > 0 AND now < was THEN was - now END), 0) AS contraction_mrr,
         COALESCE(SUM(CASE WHEN was > 0 AND now = 0 THEN was END), 0) AS churned_mrr,
         COUNT(CASE WHEN now > 0 THEN 1 END) AS paying_customers
  FROM steps GROUP BY ms
)
SELECT last_day(ms) AS month_end,
       CAST((2 * mrr + 12) // 24 / 100.0 AS DECIMAL(20,2)) AS mrr,
       CAST((2 * new_mrr + 12) // 24 / 100.0 AS DECIMAL(20,2)) AS new_mrr,
       CAST((2 * expansion_mrr + 12) // 24 / 100.0 AS DECIMAL(20,2)) AS expansion_mrr,
       CAST((2 * contraction_mrr + 12) // 24 / 100.0 AS DECIMAL(20,2)) AS contraction_mrr,
       CAST((2 * churned_mrr + 12) // 24 / 100.0 AS DECIMAL(20,2)) AS churned_mrr,
       CAST(paying_customers AS BIGINT) AS paying_customers
FROM m
