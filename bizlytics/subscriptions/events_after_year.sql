-- Events dated after 2020 per plan.
SELECT p.plan_name, COUNT(*) AS event_count
FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
WHERE year(s.start_date) > 2020
GROUP BY p.plan_name
