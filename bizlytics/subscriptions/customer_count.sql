-- Distinct customers ever.
SELECT COUNT(DISTINCT customer_id) AS total_customer FROM subscriptions
