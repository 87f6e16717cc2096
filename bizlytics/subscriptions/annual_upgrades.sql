-- Annual plan starts in 2020; NULL when 2020 has no joined event.
SELECT CAST(SUM(CASE WHEN s.plan_id = 3 THEN 1 ELSE 0 END) AS BIGINT) AS cust_count
FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
WHERE year(s.start_date) = 2020
