-- Mean of each delivered order's longest wait, by its number of pizza pairs.
WITH p AS (
  SELECT c.order_id, c.customer_id, c.pizza_id, r.runner_id,
         CAST(trunc((epoch_us(CASE WHEN regexp_full_match(r.pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(r.pickup_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(r.pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(r.pickup_time, '%Y-%m-%dT%H:%M') END) - epoch_us(c.order_time)) / 1000000) AS BIGINT) AS wait
  FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
  WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'
), o AS (
  SELECT order_id, COUNT(pizza_id) AS no_of_pizzas, MAX(wait) AS prep FROM p GROUP BY order_id
)
SELECT no_of_pizzas, AVG(prep) AS avg_prep_seconds FROM o GROUP BY no_of_pizzas
