-- Revenue of delivered pairs minus 0.30 per km, charged once per pair.
SELECT CAST(SUM(CASE WHEN c.pizza_id = 1 THEN 12 ELSE 10 END)
            - COALESCE(SUM((CASE WHEN regexp_full_match(trim(r.distance), '([0-9]+(\.[0-9]+)?) *([kK][mM])?') THEN CAST(regexp_extract(trim(r.distance), '^([0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(12,2)) END) * 0.30), 0) AS DECIMAL(20,2)) AS left_over_money
FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'
