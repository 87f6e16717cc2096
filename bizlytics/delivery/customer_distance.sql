-- Mean km per customer over delivered pairs, rounded half up to 2 places.
WITH p AS (
  SELECT c.customer_id, CAST((CASE WHEN regexp_full_match(trim(r.distance), '([0-9]+(\.[0-9]+)?) *([kK][mM])?') THEN CAST(regexp_extract(trim(r.distance), '^([0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(12,2)) END) * 100 AS BIGINT) AS cm
  FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
  WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'
)
SELECT customer_id,
       CAST(CASE WHEN COUNT(cm) > 0 THEN ((2 * SUM(cm) + COUNT(cm)) // (2 * COUNT(cm))) / 100.0 END AS DECIMAL(10,2))
         AS avg_distance_travelled
FROM p
GROUP BY customer_id
