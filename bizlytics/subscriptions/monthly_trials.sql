-- Trial starts per month number, years merged.
SELECT CAST(month(s.start_date) AS INTEGER) AS month_num, COUNT(*) AS monthly_distribution
FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
WHERE p.plan_name = 'trial'
GROUP BY 1
