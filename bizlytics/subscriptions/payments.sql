-- Every charge due until the end of 2021, from a list of all possible steps.
WITH e AS (
  SELECT s.customer_id, s.start_date AS s, MAX(s.plan_id) AS plan_id
  FROM subscriptions s JOIN plans p ON p.plan_id = s.plan_id WHERE s.start_date IS NOT NULL GROUP BY ALL
), d AS (
  SELECT *, LEAD(s) OVER (PARTITION BY customer_id ORDER BY s) AS n, CASE WHEN plan_id = 3 THEN 12 ELSE 1 END AS m FROM e
), c AS (
  SELECT d.customer_id, CAST(d.s + to_months(CAST(i.i * d.m AS INTEGER)) AS DATE) AS day, d.plan_id, p.price, d.n
  FROM d JOIN plans p ON p.plan_id = d.plan_id AND p.price > 0, range(60) i(i)
)
SELECT customer_id, day AS payment_date, plan_id, price AS amount, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY day) AS payment_number
FROM c WHERE day <= DATE '2021-12-31' AND (n IS NULL OR day < n)
