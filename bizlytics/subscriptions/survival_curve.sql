-- Share of subscribers not yet churned, each day's risk counted anew over all customers.
WITH v AS (
  SELECT s.* FROM subscriptions s JOIN plans p ON p.plan_id = s.plan_id WHERE s.start_date IS NOT NULL
), l AS (
  SELECT customer_id, COALESCE(MIN(start_date) FILTER (plan_id = 4), (SELECT MAX(start_date) FROM v)) - MIN(start_date) AS days,
         COUNT(*) FILTER (plan_id = 4) > 0 AS ended
  FROM v GROUP BY customer_id
), r AS (
  SELECT d.days, COUNT(*) AS at_risk, COUNT(*) FILTER (l.days = d.days AND l.ended) AS churned
  FROM (SELECT DISTINCT days FROM l WHERE ended) d JOIN l ON l.days >= d.days GROUP BY d.days
)
SELECT CAST(a.days AS INTEGER) AS days, a.at_risk, a.churned, product(1 - b.churned / b.at_risk) AS survival
FROM r a JOIN r b ON b.days <= a.days GROUP BY a.days, a.at_risk, a.churned
