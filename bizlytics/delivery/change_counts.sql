-- Delivered pairs per customer with a modifier, and with both lists spelled empty.
SELECT c.customer_id,
       COUNT(*) FILTER (WHERE (c.exclusions IS NOT NULL AND c.exclusions NOT IN ('', 'null')) OR (c.extras IS NOT NULL AND c.extras NOT IN ('', 'null'))) AS changed,
       COUNT(*) FILTER (WHERE c.exclusions IN ('', 'null') AND c.extras IN ('', 'null')) AS not_changed
FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'
GROUP BY c.customer_id
