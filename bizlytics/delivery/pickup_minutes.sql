-- Minute field of each runner's mean order-to-pickup wait over delivered pairs.
WITH p AS (
  SELECT c.order_id, c.customer_id, c.pizza_id, r.runner_id,
         CAST(trunc((epoch_us(CASE WHEN regexp_full_match(r.pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(r.pickup_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(r.pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(r.pickup_time, '%Y-%m-%dT%H:%M') END) - epoch_us(c.order_time)) / 1000000) AS BIGINT) AS wait
  FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
  WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'
), m AS (
  SELECT runner_id, AVG(wait) AS m FROM p GROUP BY runner_id
)
SELECT runner_id,
       CAST(CASE WHEN m >= 0 THEN CAST(floor(m / 60) AS BIGINT) % 60
                 ELSE -(CAST(floor(-m / 60) AS BIGINT) % 60) END AS INTEGER) AS avg_time
FROM m
