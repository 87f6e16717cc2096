-- Pairs of a pro monthly start and a later basic monthly start of one customer, both in 2020.
SELECT COUNT(*) AS cust_count
FROM subscriptions pro
JOIN subscriptions basic ON pro.customer_id = basic.customer_id AND basic.start_date > pro.start_date
WHERE pro.plan_id = 2 AND basic.plan_id = 1 AND year(pro.start_date) = 2020 AND year(basic.start_date) = 2020
